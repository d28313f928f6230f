"""Tokenize an HTML page into a sequence of tags and text for main text extraction.

Malformed HTML is tolerated: end tags may be missing or unmatched, and a page may be truncated at any point.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from operator import attrgetter

# HTML elements, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = frozenset(
    "br details dl figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS
_WRAPPER_TAGS = _CONTAINER_TAGS | {"form"}
# The generic equivalents used by pages without semantic sectioning elements.
_SEMANTIC_TO_GENERIC_TAG = dict.fromkeys(
    ["article", "main", "section", *_BOILERPLATE_TAGS], "div"
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in classes, ids and roles that commonly indicate boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup related replies reply search share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
# Prefixes of classes that describe an element's state or topic, such as "has-sidebar".
_STATE_WORDS = frozenset("category has is no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content text".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits. No valid code point is that long.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}

# A headline is included in the article if at most this many words separate them.
MAX_BYLINE_WORDS = 30


@dataclass(slots=True)
class Token:
    """A tag, or the text between two tags.

    Attributes:
        kind: For a tag, a value such as ``<p>``; for text, ``link`` or the enclosing block's name. Boilerplate
            such as a menu or ad is collapsed to one ``<furniture>`` token so that it cannot split an article.
        in_furniture: Whether the token is inside boilerplate that was expanded with ``lay_open``.
    """

    kind: str
    ends_block: bool = False
    text: str = ""
    words: int = 0
    in_furniture: bool = False


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    furniture: str = ""
    in_link: bool = False
    in_article: bool = False
    number: int = 0
    start: int = 0
    end: int = 0
    words_before: int = 0
    words: int = 0


def _iter_tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, name, is_end, attributes)`` for each tag."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        name = (match[2] or "").lower()
        is_end = bool(match[1])
        if name in _RAW_TEXT_TAGS:
            pos = (
                pos
                if is_end or match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            )
            name = ""
        yield text, name, is_end, match[3] or ""
    yield html[pos:], "", False, ""


def _classify_element(name: str, attributes: str, in_article: bool) -> str:
    """Classify an element by its own markup as ``furniture`` (boilerplate), ``article``, ``main`` or ``""``."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        return ""
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return "furniture"
    if name == "main" or values.get("role") == "main":
        return "main"

    # Ignore heading ids, which are usually generated from the heading text.
    keys = (
        ("class", "role", "itemprop")
        if name in _HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    labels = " ".join(values.get(key, "") for key in keys).split()
    labels = [
        [part.lower() for part in _NAME_PART_PATTERN.findall(label)] for label in labels
    ]
    words = {
        word
        for label in labels
        if label and label[0] not in _STATE_WORDS
        for word in label
    }
    if name in _BOILERPLATE_TAGS or name in _WIDGET_TAGS:
        boilerplate_hints = {name, *(words & _BOILERPLATE_WORDS)}
    else:
        boilerplate_hints = words & (
            _BOILERPLATE_WORDS if name in _BLOCK_TAGS else _ADVERT_WORDS
        )
    if in_article or words & _ARTICLE_WORDS:
        boilerplate_hints -= {"header"}
    if boilerplate_hints:
        return "furniture"
    has_body_label = any(
        len(label) == 2 and label[0] in _ARTICLE_WORDS and label[1] in _BODY_WORDS
        for label in labels
    )
    return (
        "article"
        if name == "article" or has_body_label or values.get("role") == "article"
        else ""
    )


class Page:
    """A tokenized page, with the article location inferred from its markup.

    Attributes:
        wrappers: Sequence numbers of elements that look like boilerplate but contain a headline followed by several
            paragraphs. Some sites wrap the whole page in a form, or in an element named after its sidebar.
    """

    @classmethod
    def read(cls, html: str, lay_open: bool = False) -> Page:
        """Parse a page. With ``lay_open``, boilerplate is fully tokenized, as if it were not marked as such."""
        page = cls(html, lay_open, ())
        return (
            cls(html, lay_open, page.wrappers)
            if page.wrappers and not page._headlines
            else page
        )

    def __init__(self, html: str, lay_open: bool, known_wrappers: Container[int]):
        self.wrappers: set[int] = set()
        self._ordinary = known_wrappers
        self._started = self._paragraphs = 0
        self._last_headline = (0, 0)
        self.tokens: list[Token] = []
        self._lay_open = lay_open
        self._current = root = _Element("div")
        root.block = root.container = root
        self._open_names: Counter[str] = Counter()
        self._words = 0
        self._articles: list[_Element] = []
        self._headlines: list[_Element] = []
        self._prose: Counter[_Element] = Counter()

        for text, name, is_end, attributes in _iter_tags(html):
            if text and self._is_read(self._current):
                self._add_text(unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)))
            if name and is_end and name != "br":
                self._end(name)
            elif name:
                self._start(name, attributes)
        while self._current is not root:
            self._close()
        root.end, root.words = len(self.tokens), self._words

    @cached_property
    def declared(self) -> range | None:
        """The token range of the element marked up as the article. Candidates rank by headline, then word count.

        A candidate without a headline is rejected as a teaser if it lies outside a core with a headline and more words.
        """

        def rank_key(element: _Element) -> tuple[bool, int]:
            return self._headline(element) is not None, element.words

        article = max(
            (element for element in self._articles if element.words),
            key=rank_key,
            default=None,
        )
        if article is None:
            return None
        core = self._core_element
        is_teaser = (
            not self._headline(article)
            and core
            and rank_key(core) > (True, article.words)
        )
        return (
            None
            if is_teaser and not core.start <= article.start < core.end
            else self._extent(article)
        )

    @property
    def core(self) -> range:
        """The token range of the container with the most non-link words directly inside it or one level below."""
        return self._extent(self._core_element) if self._core_element else range(0)

    @property
    def _core_element(self) -> _Element | None:
        return max(self._prose, key=self._prose.get, default=None)

    def _extent(self, element: _Element) -> range:
        return range(
            min((self._headline(element) or element).start, element.start), element.end
        )

    def _headline(self, element: _Element) -> _Element | None:
        """Return the headline in or just before an element. A byline may separate them only in a shared wrapper."""
        num_headlines = bisect_left(
            self._headlines, element.end, key=attrgetter("start")
        )
        if not num_headlines:
            return None
        headline = self._headlines[num_headlines - 1]
        wrapper = element.parent
        shares_wrapper = (
            wrapper
            and wrapper.parent
            and wrapper.name != "body"
            and wrapper.start < headline.start
        )
        words_between = element.words_before - headline.words_before - headline.words
        return (
            headline
            if words_between <= (MAX_BYLINE_WORDS if shares_wrapper else 0)
            else None
        )

    def _is_read(self, element: _Element) -> bool:
        return self._lay_open or not element.furniture

    def _add_text(self, text: str) -> None:
        element, parts = self._current, text.split()
        # For writing systems without spaces, count one word per ten characters.
        word_count = max(len(parts), sum(map(len, parts)) // 10)
        kind = (
            "link"
            if element.in_link
            else _SEMANTIC_TO_GENERIC_TAG.get(element.block.name, element.block.name)
        )
        self.tokens.append(
            Token(
                kind, text=text, words=word_count, in_furniture=bool(element.furniture)
            )
        )
        self._words += word_count
        if word_count and not element.in_link:
            self._prose[element.container] += word_count
            if element.container.parent:
                self._prose[element.container.parent.container] += word_count / 2

    def _add_tag(self, name: str, element: _Element) -> None:
        if self._is_read(element):
            kind = (
                _SEMANTIC_TO_GENERIC_TAG.get(name, name)
                if name in _BLOCK_TAGS or name == "a"
                else "inline"
            )
            self.tokens.append(
                Token(
                    f"<{kind}>",
                    name in _BLOCK_TAGS,
                    in_furniture=bool(element.furniture),
                )
            )

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            while (
                open_block := self._current.block.name
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(name, ()):
                self._end(open_block)
        parent = self._current
        role = (
            _classify_element(name, attributes, parent.in_article)
            if attributes or name not in _PARAGRAPH_TAGS
            else ""
        )
        # Treat a nested article as a comment on the outer one.
        if name == "article" and self._open_names["article"]:
            role = "furniture"
        self._started += 1
        self._paragraphs += name == "p"
        if name == "h1":
            self._last_headline = (self._started, self._paragraphs)
        is_content = role == "main" or (
            parent.furniture == "form" and role == "article"
        )
        boilerplate_tag = "" if is_content else parent.furniture
        if (
            role == "furniture"
            and boilerplate_tag in ("", "form")
            and self._started not in self._ordinary
        ):
            boilerplate_tag = name

        self._current = element = _Element(
            name, parent, parent.block, parent.container, boilerplate_tag
        )
        element.in_link = parent.in_link or (
            name == "a" and "href" in attributes.lower()
        )
        element.in_article = parent.in_article or role in ("article", "main")
        element.number, element.start, element.words_before = (
            self._started,
            len(self.tokens),
            self._words,
        )
        if name in _BLOCK_TAGS:
            element.block = element
        if name in _CONTAINER_TAGS or name in _BOILERPLATE_TAGS:
            element.container = element
        self._open_names[name] += 1

        self._add_tag(name, element)
        if not boilerplate_tag:
            if role == "article":
                self._articles.append(element)
            if name == "h1":
                self._headlines.append(element)
        elif not parent.furniture and not self._lay_open:
            self.tokens.append(Token("<furniture>", name in _BLOCK_TAGS))
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and name != "a" and attributes.endswith("/")
        ):
            self._close()

    def _end(self, name: str) -> None:
        if self._open_names[name] and name not in ("body", "html"):
            while self._close() != name:
                pass
        elif name == "p":
            self._add_tag(name, self._current)

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        self._open_names[element.name] -= 1
        if element.name not in _VOID_TAGS:
            self._add_tag(element.name, element)
        element.end, element.words = (
            len(self.tokens),
            self._words - element.words_before,
        )
        headline_number, paragraphs_before = self._last_headline
        contains_article = (
            headline_number > element.number
            and self._paragraphs - paragraphs_before > 1
        )
        if element.furniture and contains_article and element.name in _WRAPPER_TAGS:
            self.wrappers.add(element.number)
        return element.name
