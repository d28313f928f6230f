"""Test greedy string tiling and benchmark contamination detection against a brute-force reference."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markledger.llm.decontamination import (
    TilingConfig,
    decontaminate,
    find_contamination,
)
from markledger.llm.jobs import run_contaminated_documents
from markledger.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)

ITEM = random_words(random.Random(3), 24)
TOKENS = st.integers(0, 2)


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = [*item, None], [*doc, None], []
    while True:
        best = (0, 0, 0)
        for item_pos, doc_pos in product(range(len(item)), range(len(doc))):
            length = 0
            while (
                item[item_pos + length] is not None
                and item[item_pos + length] == doc[doc_pos + length]
            ):
                length += 1
            if length > best[2]:
                best = (item_pos, doc_pos, length)
        item_pos, doc_pos, length = best
        if length < min_match:
            return sorted(tiles)
        item[item_pos : item_pos + length] = doc[doc_pos : doc_pos + length] = [
            None
        ] * length
        tiles.append(best)


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(TOKENS, max_size=45),
    st.lists(st.none() | TOKENS, max_size=45),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_rolling_hash_tiling_matches_reference(item, doc, min_match):
    doc = doc + item[5:] + doc
    assert greedy_tiles(item, doc, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


def test_detects_reordered_and_reformatted_passages(spark):
    texts = [
        " ".join(ITEM[16:] + ["and"] + ITEM[8:16] + ITEM[:8]),
        "“" + ",\u00a0".join(ITEM).upper() + "”",
        " ".join(ITEM[:12]),
        " ".join(ITEM[:11] * 3),
        " then ".join(" ".join(ITEM[i : i + 4]) for i in range(0, 24, 4)),
        f"{LONG_TEXT} {' '.join(ITEM)}",
    ]
    actual = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [" ".join(ITEM)])
    )
    assert {
        row.doc_id: (row.coverage, [*map(tuple, row.tiles)]) for row in actual.collect()
    } == {
        0: (1, [(0, 17, 8), (8, 9, 8), (16, 0, 8)]),
        1: (1, [(0, 0, 24)]),
        2: (0.5, [(0, 0, 12)]),
        5: (1, [(0, 130_000, 24)]),
    }


@pytest.mark.parametrize("tiling", [TilingConfig(3, 60), TilingConfig(2, 90)])
def test_pruning_preserves_all_matches_with_common_phrases(spark, as_if_large, tiling):
    rng = random.Random(8)
    common_phrase = "which of these is true".split()
    items = [
        common_phrase * (i % 2) + rng.choices("abcde", k=rng.randint(1, 9))
        for i in range(30)
    ]
    docs = [
        rng.choices("abcde", k=rng.randint(0, 50)) + common_phrase * (i % 3)
        for i in range(60)
    ]
    expected = {}
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        tiles = reference_greedy_tiling(item, doc, tiling.min_match)
        if 100 * sum(length for *_, length in tiles) >= tiling.coverage_percent * len(
            item
        ):
            expected[doc_id, item_id] = tiles

    actual = find_contamination(
        documents(spark, map(" ".join, docs)),
        make_benchmark_df(spark, map(" ".join, items)),
        tiling,
    )
    assert 50 < len(expected) < 900
    assert {
        (row.doc_id, row.item_id): [*map(tuple, row.tiles)] for row in actual.collect()
    } == expected


def test_drops_contaminated_rows_and_keeps_clean_edge_cases(spark):
    leaked_text = " ".join(ITEM)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a"),
        (50, "only the id of a leak"),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*clean, (50, leaked_text), (50, leaked_text), (None, leaked_text)]
        )
    )
    items = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "two words"),
            (None, leaked_text),
            (None, leaked_text),
        ],
    )
    actual = decontaminate(docs, with_clashing_columns(items))
    assert actual.dtypes == docs.dtypes
    assert sorted(
        ((row.doc_id, row.text) for row in actual.collect()), key=str
    ) == sorted(clean, key=str)


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [" ".join(ITEM)])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [" ".join(ITEM)]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_job_matches_substring_search_on_sample_data(spark, data_root):
    def read_normalized(table, key):
        rows = read_sample_rows(data_root / "sf0.01", table)
        return [
            (row[key], f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} ")
            for row in rows
        ]

    pairs = product(
        read_normalized("documents", "doc_id"), read_normalized("benchmark", "item_id")
    )
    expected = [
        (doc_id, item_id) for (doc_id, doc), (item_id, item) in pairs if item in doc
    ]
    actual = run_contaminated_documents(spark, str(data_root / "sf0.01")).select(
        "doc_id", "item_id"
    )
    assert expected and sorted(map(tuple, actual.collect())) == sorted(expected)
