"""NumPy and Arrow helpers for executor-side code.

Tasks represent a slice of documents as one flat array with offsets. This avoids Python loops over bytes
and words, and makes memory usage scale with the longest document rather than the partition size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of UTF-8 bytes per string. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build one row per Arrow list. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, an array aligned with ``values``."""
        non_empty = self.lengths > 0
        totals = np.zeros(
            len(self), np.int64 if weights.dtype == bool else weights.dtype
        )
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row, in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_run_start)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), to_signed(self.values)
        )


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each of which permutes the 32-bit integers.

    On well-mixed input they act as independent hash functions.
    """
    return mix64(mix64(np.array([seed])) + np.arange(count, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of the ``window_size`` values starting at each position, zero-padding the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(window_size - 1, np.uint64)]
    )
    hashes = padded[: len(values)].copy()
    for offset in range(1, window_size):
        hashes *= _GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(values)]
    return hashes


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer, zero-padding the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices of roughly ``target_size`` in total. Oversized rows are never split."""
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes + 1, dtype=np.int64) // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]
