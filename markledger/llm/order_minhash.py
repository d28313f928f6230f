"""Order-sensitive document fingerprints (Marçais et al., "Locality-sensitive hashing for the edit distance").

Each k-mer is tagged with its occurrence number so that repeats are counted. Each hash function selects its
lowest-ranked k-mers, which are hashed in text order into one part of the fingerprint. Two texts match on a
part if the same k-mers are selected and appear in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.llm.arrays import (
    mix64,
    odd_multipliers,
    run_start_mask,
    iter_text_slices,
    rolling_hashes,
)
from markledger.llm.frames import text_of

PART_DIGITS = 8
# Long texts are ranked in chunks of this many k-mers to keep the rank matrix small.
CHUNK_SIZE = 4096

# Outside the Unicode range. Pads both ends so that every character appears in the same number of k-mers.
_BOUNDARY_CODE_POINT = 0x110000
_SELECTED_SENTINEL = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings. Fingerprints are comparable only if computed with the same settings.

    Attributes:
        kmer_chars: Number of code points per k-mer.
        tuple_size: Number of k-mers selected by each hash function. A value of 1 ignores order.
        parts: Number of hash functions.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    parts: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.kmer_chars, self.tuple_size, self.parts) < 1:
            raise ValueError("kmer_chars, tuple_size and parts must be at least 1")

    @cached_property
    def multipliers(self) -> np.ndarray:
        return odd_multipliers(self.parts, self.seed)[:, None]

    def kmers(self, text: str) -> np.ndarray:
        """Return the k-mer hashes in text order, padding short texts to at least ``tuple_size`` k-mers."""
        padding = self.kmer_chars - 1
        num_kmers = max(len(text) + padding, self.tuple_size)
        code_points = np.full(num_kmers + padding, _BOUNDARY_CODE_POINT, np.uint64)
        code_points[padding : padding + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        return mix64(rolling_hashes(code_points, self.kmer_chars)[:num_kmers])

    def _lowest(self, ranks: np.ndarray) -> np.ndarray:
        """Return the column indices of each row's ``tuple_size`` lowest ranks. Modifies ``ranks`` in place."""
        rows, selected = np.arange(self.parts), []
        for _ in range(min(self.tuple_size, ranks.shape[1])):
            selected.append(ranks.argmin(axis=1))
            ranks[rows, selected[-1]] = _SELECTED_SENTINEL
        return np.array(selected).T

    def of_text(self, text: str) -> str:
        kmers = self.kmers(text)
        tagged_kmers = mix64(kmers + occurrence_numbers(kmers)).astype(np.uint32)
        chunk_starts = range(0, len(kmers), CHUNK_SIZE)
        positions = np.hstack(
            [
                i + self._lowest(self.multipliers * tagged_kmers[i : i + CHUNK_SIZE])
                for i in chunk_starts
            ]
        )
        if len(chunk_starts) > 1:
            positions = np.take_along_axis(
                positions,
                self._lowest(self.multipliers * tagged_kmers[positions]),
                axis=1,
            )
        parts = np.zeros(self.parts, np.uint64)
        for selected in kmers[np.sort(positions, axis=1)].T:
            parts = mix64(parts + selected)
        return parts.astype(">u4").tobytes().hex()


def occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each hash. The hashes must be well mixed."""
    # Replace the lowest bits with the position so that a single sort orders by hash, then position.
    position_bits = len(hashes).bit_length()
    positions = np.arange(len(hashes), dtype=np.uint64)
    sorted_keys = np.sort(hashes >> position_bits << position_bits | positions)
    occurrences = np.empty_like(positions)
    run_starts = np.maximum.accumulate(
        positions * run_start_mask(sorted_keys >> position_bits)
    )
    occurrences[(sorted_keys & ((1 << position_bits) - 1)).view(np.int64)] = (
        positions - run_starts
    )
    return occurrences


def fingerprints(
    *texts: Column | str, settings: OrderMinHash = OrderMinHash()
) -> Column:
    """Return an array with the fingerprint of each full text, encoded as ``PART_DIGITS`` hex digits per part.

    A fingerprint depends only on the text, so identical texts and duplicate rows get the same one, and results
    are cached across nearby rows. Null is treated as the empty string, which has its own fingerprint.
    """

    def compute(rows: pa.Array) -> pa.Array:
        flat_texts, results = rows.flatten(), []
        for text_slice in iter_text_slices(flat_texts):
            results += map(cache(settings.of_text), flat_texts[text_slice].to_pylist())
        return pa.ListArray.from_arrays(
            range(0, len(results) + 1, num_columns), pa.array(results, pa.string())
        )

    num_columns = len(texts)
    return F.arrow_udf(compute, "array<string>")(F.array(*map(text_of, texts)))


def fingerprint(text: Column | str, settings: OrderMinHash = OrderMinHash()) -> Column:
    return fingerprints(text, settings=settings)[0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching parts in two fingerprints, from 0 to 1, or null if either is null."""
    parts = (
        F.regexp_extract_all(side, F.lit("." * PART_DIGITS), 0)
        for side in (left, right)
    )
    matches = F.array_remove(F.zip_with(*parts, lambda x, y: x == y), False)
    return F.array_size(matches) * PART_DIGITS / F.length(left)
