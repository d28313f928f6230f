"""The main text of web pages as a maximum-scoring subsequence, after Pasternack and Roth (2009).

Each token has a chance of belonging to the article, learned from labelled pages. A word scores that chance,
which is positive, and a tag its logarithm, which is negative. The contiguous run of tokens with the highest
sum is the article: it takes in prose, and stops where the markup between words costs more than they bring.

A token's chance depends on its kind and on its zone. A page that declares an article has the zones
``article`` and ``beside``. Any other has ``core``, its wordiest container, and ``rest``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import split_batches
from markledger.llm.frames import map_texts, text_of
from markledger.llm.html_tokens import Page, Token

# The chance of a kind of token that no labelled page shows, by zone, and how many examples outweigh it.
_PRIORS = {"article": 0.98, "beside": 0.02, "core": 0.9, "rest": 0.2}
_PRIOR_TOKENS = 20
_LINK_DISCOUNT = 0.2
# No token is certain, so every tag costs something and none is insurmountable.
_PROBABILITY_EPSILON = 0.01


@dataclass(frozen=True)
class TokenWeights:
    """By zone and kind, how many tokens of the labelled pages were article, and how many there were."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def chance(self, zone: str, kind: str) -> float:
        in_article, seen = self.counts.get((zone, kind), (0, 0))
        prior = _PRIORS[zone] * (_LINK_DISCOUNT if kind == "link" else 1)
        return min(
            max(
                (in_article + _PRIOR_TOKENS * prior) / (seen + _PRIOR_TOKENS),
                _PROBABILITY_EPSILON,
            ),
            1 - _PROBABILITY_EPSILON,
        )

    def weight(self, feature: tuple[str, str]) -> float:
        zone, kind = feature
        return (
            math.log(self.chance(zone, kind))
            if kind.startswith("<")
            else self.chance(zone, kind)
        )


def _extract_features(
    page: Page, declared: range | None
) -> Iterator[tuple[tuple[str, str], int]]:
    """Each token's zone and kind, and how many words or tags it stands for.

    Within the likelier zone all prose is of one kind, since sites set their articles in any kind of block.
    """
    inside, zones = (
        (declared, ("beside", "article")) if declared else (page.core, ("rest", "core"))
    )
    for at, token in enumerate(page.tokens):
        kind = (
            "prose"
            if token.text and token.kind != "link" and at in inside
            else token.kind
        )
        yield (zones[at in inside], kind), token.words if token.text else 1


def _extract_training_examples(
    html: str,
) -> Iterator[tuple[tuple[str, str, bool], int]]:
    """The zone, kind and label of each token, if the page declares its article."""
    if not (page := Page.read(html)).declared:
        return
    for view, declared in (page, page.declared), (Page.read(html, lay_open=True), None):
        article = view.declared
        for at, (feature, size) in enumerate(_extract_features(view, declared)):
            yield (*feature, at in article and not view.tokens[at].in_furniture), size


def train_token_weights(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 10_000
) -> TokenWeights:
    """Learn from the pages that label their own article, by an ``<article>`` element or the like.

    Each such page teaches twice: as it is, and as if it named neither its article nor its furniture. To teach
    the layout of a site that declares nothing, wrap the articles of some of its pages by hand. Other pages and
    null ones are passed over; without any labelled page, the priors apply. One row per zone and kind is
    collected, a few hundred at most.

    Args:
        sample_pages: A larger table is sampled down to about so many pages, as so few weights need no more.
    """
    sample = pages.sample(min(sample_pages / max(pages.count(), 1), 1.0), seed=1)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in split_batches(batches):
            for html in batch["text"].to_pylist():
                for example, size in _extract_training_examples(html):
                    counts[example] += size
        if counts:
            columns = [*zip(*counts), tuple(counts.values())]
            yield pa.record_batch(
                [pa.array(column) for column in columns],
                ["zone", "kind", "label", "size"],
            )

    partial = sample.select(text_of(html_column).alias("text")).mapInArrow(
        count_tokens, "zone string, kind string, label boolean, size bigint"
    )
    totals = partial.groupBy("zone", "kind").agg(
        F.sum(F.col("size") * F.col("label").cast("int")), F.sum("size")
    )
    return TokenWeights(
        {
            (zone, kind): (in_article, seen)
            for zone, kind, in_article, seen in totals.collect()
        }
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """The contiguous run with the highest sum, in one pass; the first of equals, and none if no sum is positive."""
    best = range(0)
    best_sum = 0.0
    start = 0
    running = 0.0
    for at, score in enumerate(scores):
        if running <= 0:
            start, running = at, 0.0
        running += score
        if running > best_sum:
            best, best_sum = range(start, at + 1), running
    return best


def _iter_block_texts(tokens: Sequence[Token], run: range) -> Iterator[str]:
    """The whole text of each block that the run touches."""
    start, stop = run.start, run.stop
    while start and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    parts = []
    for token in [*tokens[start:stop], Token("", ends_block=True)]:
        parts.append(token.text)
        if token.ends_block:
            if block := " ".join("".join(parts).split()):
                yield block
            parts.clear()


class MainTextExtractor:
    """Finds the main text of pages within one task."""

    def __init__(self, weights: TokenWeights):
        self._weight_of = cache(weights.weight)

    def main_text(self, html: str) -> str:
        page = Page.read(html)
        weighted = [
            (self._weight_of(feature), size)
            for feature, size in _extract_features(page, page.declared)
        ]
        run = find_max_subarray(weight * size for weight, size in weighted)
        # The best run of a page without an article consists of words that are unlikely, one and all.
        if not any(
            weight >= 0.5 and size for weight, size in weighted[run.start : run.stop]
        ):
            return ""
        return "\n".join(_iter_block_texts(page.tokens, run))

    def __call__(self, pages: pa.Array) -> pa.Array:
        return pa.array(
            [self.main_text(html) for html in pages.to_pylist()], pa.string()
        )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add ``text``, the article of each whole page with its headline. Nothing is shuffled.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by a
    line feed; ``<br>`` ends a block. A page that is null, empty or without an article gives an empty text.
    Every row is kept, repeated or not, and so is every column but an earlier ``text``.
    """
    return pages.withColumn(
        "text", map_texts(html_column, lambda: MainTextExtractor(weights), "string")
    )
