"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markledger.llm.jobs import read_table, run_main_texts
from markledger.llm.main_text import (
    MainTextExtractor,
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    train_token_weights,
)
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)

RNG = random.Random(4)
FIRST, SECOND, THIRD = (" ".join(random_words(RNG, count)) for count in (60, 25, 40))
ARTICLE = f"<h1>The headline</h1>\n<p>{FIRST}</p>\n{{inset}}<p>{SECOND} <a href=/x>a link</a>.<p>{THIRD}</p><p>End.</p>"
EXPECTED = f"The headline\n{FIRST}\n{SECOND} a link.\n{THIRD}\nEnd."
MENU = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(12)) + "</ul>"
)
NOISE = " ".join(["noise"] * 25)

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><dialog><p>{NOISE}</p></dialog><main><article>
        {{article}}<footer>{NOISE}</footer><article><p>{NOISE}</p></article></article></main><aside><article>
        <p>{NOISE * 9}</p></article></aside><form><label>Mail</label><button>Send</button></form>""",
    "classes": f"""<body class="has-sidebar"><div id="topMenu">{MENU}</div><div class="cookie-bar"><p>{NOISE}</p></div>
        <div class="page with-sidebar"><div class="left">{{article}}</div><div id="comments"><p>{NOISE * 9}</p></div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div class="site_footer">{NOISE}</div>""",
    "no hints": f"""<div class="a1">{MENU}</div><div class="b2">We use cookies.</div><div class="c3">{{article}}</div>
        <div class="d4">{f"<div><b>Reader</b><p>{NOISE}</p><a href=#>Answer</a></div>" * 3}</div><div>© Site</div>""",
    "table": f"<table><tr><td>{MENU}<td>{{article}}<td><a href=/buy>Buy now</a><tr><td>All rights reserved</table>",
    "misleading name": f"<div class='content-sidebar-wrap'><div>{{article}}</div><div id=sidebar><p>{NOISE}<p>{NOISE}",
    "teasers": f"<body><div>{{article}}</div><div><article><h3>Also read</h3><p>{NOISE}</p></article></div>",
    "in a form": f"<form><nav>{MENU}</nav><article>{{article}}</article><input value='a > b'></form>",
}
HTML_FRAGMENTS = "< > / = \" ' <p> </p> <li> <td> <tr> <article> <main> <form> </div> <!-- & a".split()
BOILERPLATE_SNIPPETS = [
    "",
    f"<div class='ad'>{MENU}<p>{NOISE}</p></div><script>'<p>'</script><p hidden>{NOISE}</p><!-- <p> -->",
]


@pytest.fixture(scope="module")
def learned(spark, data_root):
    return train_token_weights(read_table(spark, str(data_root / "sf0.01"), "pages"))


@given(st.lists(st.integers(-9, 9), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


@pytest.mark.parametrize("inset", BOILERPLATE_SNIPPETS, ids=["plain", "interrupted"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout, inset):
    page = "<title>Not this</title>" + LAYOUTS[layout].format(
        article=ARTICLE.format(inset=inset)
    )
    assert MainTextExtractor(learned).main_text(page) == EXPECTED
    assert MainTextExtractor(TokenWeights()).main_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a&amp;b &lt;p&gt; &#233;&#x1F600;&eacute; &amp;amp; </p></article>",
            "a&b <p> é😀é &amp;",
        ),
        (
            "<ARTICLE><P>one\n\t two&nbsp; <B>th</B>ree<BR>four 1 < 2",
            "one two three\nfour 1 < 2",
        ),
        (
            "<article><header><h1>Title</h1></header><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            "Title\na\nb\nc\nd",
        ),
        (
            "<h1>Title</h1><div class='entry-content'><p>Body</p></div><p>Other words here</p>",
            "Title\nBody",
        ),
        ("<article><p>cut <svg/>off<a href='x", "cut off"),
        ("<article><p>kept</p><script>never closed <p>lost</p>", "kept"),
        (
            f"<body><div><h1>Site</h1>{MENU}</div><article><h2 id=related-work>Related work</h2>",
            "Related work",
        ),
        (
            "<main><header><h1>Title</h1></header><p>Body text</p></main>",
            "Title\nBody text",
        ),
        (
            f"<body><article><p>a <span class=ad>Buy</span> b</body><p>&#{'9' * 5000};",
            "a b\n\ufffd",
        ),
        ("just words", "just words"),
        (f"<nav>{MENU}</nav><article> </article><footer>{NOISE}</footer>", ""),
        (MENU, ""),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(learned, page, text):
    assert MainTextExtractor(learned).main_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=300)
def test_tolerates_arbitrary_malformed_html(fragments):
    text = MainTextExtractor(TokenWeights()).main_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_learns_layout_from_labelled_pages(spark):
    def make_page(article):
        return f"<div>{article}<address>{NOISE}</address></div>"

    labelled = spark.createDataFrame(
        [(make_page(f"<article><p>{FIRST}</p></article>"),)] * 300, "html string"
    )
    unlabelled = make_page(f"<div><p>{THIRD} {SECOND}</p></div>")
    weights = train_token_weights(labelled)
    assert (
        MainTextExtractor(TokenWeights()).main_text(unlabelled)
        == f"{THIRD} {SECOND}\n{NOISE}"
    )
    assert MainTextExtractor(weights).main_text(unlabelled) == f"{THIRD} {SECOND}"
    assert all(
        (weights.weight(feature) < 0) == feature[1].startswith("<")
        for feature in weights.counts
    )


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<p>twice",
        "<p>twice",
        f"<article>{LONG_TEXT}",
        "<div>" * 20_000 + "deep" + "</b>" * 20_000,
    ]
    df = spark.createDataFrame(
        [(None, page, "old") for page in pages], "url string, html string, text string"
    )
    df = with_clashing_columns(df)
    actual = extract_main_text(df, train_token_weights(df))
    assert actual.columns == df.columns
    assert [row.text for row in actual.collect()] == [
        "",
        "",
        "twice",
        "twice",
        LONG_TEXT,
        "deep",
    ]
    assert (
        extract_main_text(df.limit(0), train_token_weights(df.limit(0))).collect() == []
    )


def extract_expected_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_job_extracts_article_from_each_sample_page(spark, data_root):
    actual = collect_by_id(run_main_texts(spark, str(data_root / "sf0.01")), "page_id")
    texts = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_sample_rows(data_root / "sf0.01", "pages")
    }
    assert {
        page_id: (row["text"], row["n_chars"]) for page_id, row in actual.items()
    } == {page_id: (text, len(text)) for page_id, text in texts.items()}


def test_extracts_held_out_pages_without_semantic_markup(learned, data_root):
    pages = [
        row["html"] for row in read_sample_rows(data_root / "sf0.1", "pages")[-500:]
    ]
    stripped = [
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    extractor = MainTextExtractor(learned)
    assert (
        sum(
            extractor.main_text(page) == extract_expected_text(original)
            for page, original in zip(stripped, pages)
        )
        >= 480
    )
