"""Detect benchmark items in documents using greedy string tiling, even when their passages are reordered.

A *seed* is an n-gram of ``min_match`` words. Every tile consists of seeds shared by an item and a document, so:

1. A single pass over the corpus reduces each document to an *excerpt*: the words covered by seeds that pass a
   Bloom filter of the benchmark seeds. The excerpt is empty for nearly every document.
2. Excerpts are joined to items on seed. The shared seed count gives an upper bound on each pair's coverage.
3. Tiling runs on the candidate pairs that can reach the threshold.

No raw text is shuffled, and the benchmark is broadcast only if it is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, mix64, split_batches, rolling_hashes
from markledger.llm.bloom import broadcast_bloom_filter, might_contain
from markledger.llm.frames import ROW_KEY, select_id_and_text, match_rows, text_hash
from markledger.llm.tiling import Tile, greedy_tiles
from markledger.llm.words import WordSpans, between, window_start_mask
from markledger.operators.joins import HotKeys, lookup
from markledger.sources.scratch import materialize

_TILES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
_TILES_SPARK_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
_EXCERPT_ARRAY_COLUMNS = ("words", "positions", "seeds")


@dataclass(frozen=True)
class TilingConfig:
    """A document matches an item if tiles of at least ``min_match`` words cover ``coverage_percent`` of the item."""

    min_match: int = 5
    coverage_percent: int = 50

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.coverage_percent <= 100:
            raise ValueError(
                "min_match must be at least 1, and coverage_percent from 1 to 100"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per match between a document and a ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``item_words``, ``covered_words``, ``coverage`` and ``tiles``.
    Tile starts are zero-based word offsets. A word is a sequence of letters, digits and combining marks; case and
    punctuation are ignored. Texts are searched in full. Null or empty texts and items shorter than ``min_match``
    words never match. Duplicate rows in either input produce duplicate matches, null ids are preserved, and
    other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(
        select_id_and_text(docs, id_column, text_column), benchmark, config
    ).drop("text_hash")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged.

    Each row is evaluated on its own text, even if its id is null or shared with a different text.
    """
    # Null join keys never match. Any placeholder id is safe, since identical texts get the same result.
    matches = _find_matches(
        select_id_and_text(docs, id_column, text_column).fillna({"doc_id": 0}),
        benchmark,
        config,
    )
    contaminated = materialize(matches.select(*ROW_KEY).distinct(), "contaminated")
    doc_id = F.coalesce(F.col(id_column).cast("bigint"), F.lit(0))
    return match_rows(docs, doc_id, text_column, contaminated, "left_anti")


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, config)
    item_seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("position", "seed")
    )
    excerpts = _extract_excerpts(texts, items, item_seeds, config.min_match)
    pairs = materialize(
        _find_candidate_pairs(excerpts, item_seeds, config.min_match), "pairs"
    )

    with_item = lookup(
        pairs,
        items.select("item", "item_id", "needed", F.col("words").alias("item_text")),
        "item",
    )
    with_excerpt = lookup(
        with_item, excerpts.drop("seeds"), "excerpt", hot=HotKeys(pairs, "excerpt")
    )
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    tile_udf = F.arrow_udf(
        _make_tiler(config.min_match), _TILES_SPARK_TYPE
    ).asNondeterministic()
    tiled = with_excerpt.withColumn(
        "tiles", tile_udf("item_text", "words", "positions")
    )
    covered_words = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
    )
    return tiled.where(covered_words >= F.col("needed")).select(
        *ROW_KEY,
        "item_id",
        F.size("item_text").alias("item_words"),
        covered_words.alias("covered_words"),
        (covered_words / F.size("item_text")).alias("coverage"),
        "tiles",
    )


def _hash_words_and_seeds(
    texts: pa.Array, min_match: int
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the word hashes, the hash of the seed starting at each word, and a mask of the full-length seeds."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    data = RaggedArray.of_bytes(normalized)
    in_word = (
        between(data.values, "a", "z")
        | between(data.values, "0", "9")
        | (data.values > 0x7F)
    )
    words = WordSpans.of(data, in_word).hashes()
    return (
        words,
        RaggedArray(mix64(rolling_hashes(words.values, min_match)), words.offsets),
        window_start_mask(words, min_match),
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Return items with a surrogate key, word and seed hashes, and the covered word count ``needed`` to match."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, seeds, is_full_seed = _hash_words_and_seeds(
                batch["text"], config.min_match
            )
            columns = [
                batch["doc_id"],
                words.to_arrow(),
                seeds.where(is_full_seed).to_arrow(),
            ]
            yield pa.record_batch(columns, ["item_id", "words", "seeds"])

    items = select_id_and_text(benchmark, "item_id", "text").mapInArrow(
        tokenize_batches, "item_id bigint, words array<bigint>, seeds array<bigint>"
    )
    min_words = F.ceil(F.size("words").cast("bigint") * config.coverage_percent / 100)
    keyed = items.where(F.size("seeds") > 0).withColumns(
        {"item": F.monotonically_increasing_id(), "needed": min_words}
    )
    return materialize(keyed, "items")


def _extract_excerpts(
    docs: DataFrame, items: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Extract the words that could be part of a tile, with their positions. Drop documents with too few to match."""
    bloom_filter = broadcast_bloom_filter(item_seeds.select("seed"))
    min_words = items.agg(F.min("needed")).first()[0] or 1

    def build_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, seeds, is_full_seed = _hash_words_and_seeds(batch["text"], min_match)
            is_hit = is_full_seed & might_contain(bloom_filter.value, seeds.values)
            in_seed = np.zeros_like(is_hit)
            in_seed[np.add.outer(np.flatnonzero(is_hit), np.arange(min_match))] = True
            positions = RaggedArray(words.positions, words.offsets)
            columns = [
                col.to_arrow()
                for col in (
                    words.where(in_seed),
                    positions.where(in_seed),
                    seeds.where(is_hit),
                )
            ]
            excerpts = pa.record_batch(
                [*batch.select(ROW_KEY).columns, *columns],
                [*ROW_KEY, *_EXCERPT_ARRAY_COLUMNS],
            )
            yield excerpts.filter(words.sums(in_seed) >= min_words)

    array_ddl = ", ".join(f"{name} array<bigint>" for name in _EXCERPT_ARRAY_COLUMNS)
    excerpts = docs.select("*", text_hash("text")).mapInArrow(
        build_excerpts, f"doc_id bigint, text_hash bigint, {array_ddl}"
    )
    return materialize(
        excerpts.withColumn("excerpt", F.monotonically_increasing_id()), "excerpts"
    )


def _find_candidate_pairs(
    excerpts: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return the (excerpt, item) pairs that share enough seeds to reach the threshold, with no false negatives."""
    doc_seeds = excerpts.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = lookup(
        doc_seeds, _drop_frequent_seeds(item_seeds, min_match), "seed"
    )
    bounds = shared_seeds.groupBy("excerpt", "item", "lacking").agg(
        (F.sum("repeats") * min_match).alias("at_most")
    )
    return bounds.where(F.col("at_most") >= F.col("lacking")).select("excerpt", "item")


def _drop_frequent_seeds(item_seeds: DataFrame, min_match: int) -> DataFrame:
    """Drop each item's most frequent seeds. ``lacking`` counts the words left to cover even if those all match.

    A phrase common to many items would join each of them to every document that contains it. Such seeds are
    dropped only while they cover fewer words than the item requires, so any match must share a remaining seed.
    """
    seed_counts = item_seeds.groupBy("seed").agg(
        F.count_distinct("item").alias("holders")
    )
    common_seeds = materialize(seed_counts.where(F.col("holders") > 1), "common-seeds")
    with_counts = lookup(item_seeds, common_seeds, "seed", "left").fillna(
        {"holders": 1}
    )

    word_position = F.explode(
        F.sequence("position", F.col("position") + min_match - 1)
    ).alias("word")
    by_word = with_counts.select("item", "needed", "holders", word_position).groupBy(
        "item", "needed", "word"
    )
    ranked = by_word.agg(F.max("holders").alias("holders")).withColumn(
        "commoner",
        F.rank().over(Window.partitionBy("item").orderBy(F.desc("holders"))) - 1,
    )
    cutoffs = (
        ranked.where(F.col("commoner") < F.col("needed"))
        .groupBy("item")
        .agg(
            F.min("holders").alias("cutoff"),
            F.min(F.col("needed") - F.col("commoner")).alias("lacking"),
        )
    )
    rare_seeds = with_counts.join(cutoffs, "item").where(
        F.col("holders") <= F.col("cutoff")
    )
    return materialize(
        rare_seeds.groupBy("seed", "item", "lacking").agg(
            F.count("*").alias("repeats")
        ),
        "telling-seeds",
    )


def _make_tiler(min_match: int):
    def compute_tiles(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        items, excerpts, positions = map(
            RaggedArray.of_lists, (items, excerpts, positions)
        )
        results = []
        for row in range(len(items)):
            # Insert a sentinel at each gap so that no tile spans words omitted from the excerpt.
            gaps = np.flatnonzero(np.diff(positions[row]) > 1) + 1
            doc, doc_offsets = np.insert(
                excerpts[row].astype(object), gaps, None
            ), np.insert(positions[row], gaps, -1)
            tiles = greedy_tiles(items[row].tolist(), doc, min_match)
            results.append(
                [
                    (item_start, doc_offsets[doc_start], length)
                    for item_start, doc_start, length in tiles
                ]
            )
        return pa.array(results, _TILES_ARROW_TYPE)

    return compute_tiles
