"""Tokenize a batch of texts into 64-bit hashes of words and word shingles.

The collision probability for any two distinct words or shingles is 2 ** -64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markledger.llm.arrays import RaggedArray, eight_byte_windows, mix64, rolling_hashes

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_ascii(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text, lowercasing only A-Z."""
    return RaggedArray.of_bytes(pc.ascii_lower(texts))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of texts. ``starts`` has one row per text."""

    data: np.ndarray
    starts: RaggedArray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, word_mask: np.ndarray | None = None) -> WordSpans:
        """Find contiguous runs of bytes selected by ``word_mask``. By default, split on ASCII whitespace."""
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:])
        return cls(
            texts.values,
            RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
            ends - starts + 1,
        )

    def hashes(self) -> RaggedArray:
        """Hash the full contents of each word in eight-byte chunks."""
        windows = eight_byte_windows(self.data)
        starts = self.starts.values
        hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)])

        long_word_indices = np.flatnonzero(self.sizes > 8)
        tail_chunk_counts = (self.sizes[long_word_indices] - 1) // 8
        tails = RaggedArray.of_lengths(
            np.repeat(long_word_indices, tail_chunk_counts), tail_chunk_counts
        )
        offsets = 8 * (tails.positions + 1)
        chunks = (
            windows[starts[tails.values] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[tails.values] - offsets, 8)]
        )
        hashes[long_word_indices] += tails.sums(mix64(chunks ^ mix64(offsets)))
        return RaggedArray(
            mix64(hashes + self.sizes.view(np.uint64)), self.starts.offsets
        )


def hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    return WordSpans.of(lower_ascii(texts)).hashes()


def window_start_mask(words: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the positions that start a full window of ``width`` words within one text."""
    mask = np.ones(len(words.values), bool)
    for offset_from_end in range(1, width):
        mask[words.offsets[1:][words.lengths >= offset_from_end] - offset_from_end] = (
            False
        )
    return mask


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. A shorter text yields one shingle, or none if it has no words."""
    hashes = rolling_hashes(words.values, width)
    start_mask = window_start_mask(words, width)
    for row in np.flatnonzero((words.lengths > 0) & (words.lengths < width)):
        hashes[words.offsets[row]] = rolling_hashes(words[row], width)[0]
        start_mask[words.offsets[row]] = True
    return RaggedArray(mix64(hashes), words.offsets).where(start_mask)
