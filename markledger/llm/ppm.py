"""Score texts by their code length under a pretrained PPM model (Cleary and Witten, 1984).

Each byte is predicted from the longest context in which it was observed. Every longer context encodes an
*escape*, and its observed bytes are *excluded* from the shorter contexts. Escape probabilities use Howard's
method D. A shorter context counts a byte once per longer context that escaped on it (update exclusion), so the
counts are independent of document order. Bytes unseen in every context fall back to a uniform distribution.

The context trie is keyed on the most recent byte first. Its *branches*, the contexts that end in the same
three bytes, are partitioned across shards. Its top levels (``crown``), the contexts of up to two bytes, hold
at most 256 ** 3 counts and are broadcast.

An n-gram (*gram*) packs a context and the next byte into a little-endian integer, with the oldest byte lowest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, eight_byte_windows
from markledger.llm.sharded_counts import (
    CountModel,
    EventSpec,
    ScoringSpec,
    count_events,
    look_up,
    count_by_key,
    decompress_array,
)
from markledger.llm.words import is_space, lower_ascii, window_start_mask

BRANCH_ORDER = 3
MAX_ORDER = 7


def _low_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * num_bytes) - 1)


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return one n-gram per encoded byte.

    A text is encoded as its words, each followed by one space, then a newline as the end marker. Newlines
    also pad the context before the first byte.
    """
    padded = lower_ascii(
        pc.binary_join_element_wise("\n" * order, texts.cast(pa.string()), " \n", "")
    )
    padding_indices = np.add.outer(padded.offsets[:-1], np.arange(-1, order)).ravel()
    space_mask = is_space(padded.values)
    data = np.where(space_mask, np.uint8(ord(" ")), padded.values)
    keep_mask = ~(space_mask & np.roll(space_mask, 1))
    data[padding_indices], keep_mask[padding_indices] = ord("\n"), True
    normalised = RaggedArray(data, padded.offsets).where(keep_mask)
    windows = eight_byte_windows(normalised.values)[
        window_start_mask(normalised, order + 1)
    ]
    return RaggedArray.of_lengths(
        _low_bytes(windows, order + 1), normalised.lengths - order
    )


def _branch_key(grams: np.ndarray, order: int) -> np.ndarray:
    return _low_bytes(grams >> 8 * (order - BRANCH_ORDER), BRANCH_ORDER)


@dataclass(frozen=True)
class _TrieLevel:
    """Trie nodes at one depth.

    For each context, ``kinds`` is the number of distinct bytes observed after it, and ``shadows`` is the
    total count of those bytes in the parent context.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    shadows: np.ndarray


class ContextTrie:
    """A subset of the trie's branches plus the shared top levels, with each level stored as sorted arrays."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        crown: tuple[np.ndarray, np.ndarray],
    ):
        self._levels = []
        for depth in range(order, -1, -1):
            parent = crown if depth == BRANCH_ORDER else count_by_key(grams >> 8)
            context_keys = _low_bytes(grams, depth)
            contexts, num_distinct = count_by_key(context_keys)
            totals, parent_totals = (
                count_by_key(context_keys, weights)[1]
                for weights in (counts, look_up(*parent, grams >> 8))
            )
            self._levels.append(
                _TrieLevel(
                    depth, grams, counts, contexts, totals, num_distinct, parent_totals
                )
            )
            grams, counts = parent

    def log10_chances(self, grams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context.

        For any context, the probabilities of all 256 bytes sum to 1.
        """
        log_probs = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_total = num_excluded = np.zeros(len(grams), np.int64)
        for level in self._levels:
            contexts = _low_bytes(grams, level.order)
            count = look_up(level.grams, level.counts, grams)
            num_distinct = look_up(level.contexts, level.kinds, contexts)
            total = look_up(level.contexts, level.totals, contexts) - excluded_total
            # A context that is unseen, or has only excluded bytes, escapes with probability 1.
            weight = np.where(count > 0, count - 0.5, (num_distinct - num_excluded) / 2)
            log_probs[pending] += np.log10(
                np.where(total > 0, weight / np.maximum(total, 1), 1)
            )

            escaped = count == 0
            excluded_total = look_up(level.contexts, level.shadows, contexts[escaped])
            num_excluded = num_distinct[escaped]
            grams = grams[escaped] >> 8
            pending = pending[escaped]
        log_probs[pending] -= np.log10(256 - num_excluded)
        return log_probs


def train_ppm(
    docs: DataFrame,
    order: int = 5,
    shards: int | None = None,
    text_column: str = "text",
) -> CountModel:
    """Train a PPM model by counting every byte with its preceding ``order`` bytes of context, without pruning.

    With this model, ``score_documents`` returns ``score`` (the text's log10 probability), ``coded_bytes`` and
    the code length in ``bits_per_byte``. Texts are normalised to their words, with A-Z lowercased and one
    space after each, followed by an end marker. A null text is treated as empty, so it has only the end marker.
    Duplicate rows are counted each time. A model trained on empty input uses eight bits per byte.
    """
    if not BRANCH_ORDER <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from {BRANCH_ORDER} to {MAX_ORDER}")
    event_spec = EventSpec(
        partial(_extract_ngrams, order=order), route=partial(_branch_key, order=order)
    )
    counts = count_events(docs, event_spec, shards, text_column)
    top_level_counts = docs.sparkSession.sparkContext.broadcast(
        _collect_top_level_counts(counts.table, order)
    )

    def build_shard_scorer(
        grams: np.ndarray, gram_counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return ContextTrie(
            grams, gram_counts, order, top_level_counts.value
        ).log10_chances

    def aggregate_scores(log_probs: RaggedArray) -> list[np.ndarray]:
        score = log_probs.sums(log_probs.values.astype(np.float64))
        return [score, log_probs.lengths, -score * np.log2(10) / log_probs.lengths]

    output_schema = "score double, coded_bytes bigint, bits_per_byte double"
    return CountModel(
        counts,
        ScoringSpec(build_shard_scorer, np.float32, aggregate_scores, output_schema),
    )


def _collect_top_level_counts(
    table: DataFrame, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the n-grams one level above the branches, with the number of branches each occurs in."""

    def truncate_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for compressed in batch["keys"].to_pylist():
                grams, _ = count_by_key(
                    decompress_array([compressed], np.uint64)
                    >> 8 * (order - BRANCH_ORDER)
                )
                yield pa.record_batch([grams.view(np.int64)], ["gram"])

    branch_grams = (
        table.select("keys").mapInArrow(truncate_ngrams, "gram bigint").distinct()
    )
    top_level_counts = (
        branch_grams.groupBy(F.shiftright("gram", 8).cast("int").alias("gram"))
        .count()
        .toArrow()
    )
    return count_by_key(
        top_level_counts["gram"].to_numpy().astype(np.uint64),
        top_level_counts["count"].to_numpy(),
    )
