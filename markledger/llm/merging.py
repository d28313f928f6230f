"""Single-word and vectorized merge loops for byte-pair encoding (BPE), and a cache for their results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

MEMO_ENTRIES = 500_000
MAX_CACHE_KEY_LENGTH = 48

# Sentinel for an unused slot in an array of symbols or queue entries.
EMPTY_SLOT = -1


def merge_symbols(word: str, ranks: Mapping[tuple[str, str], int]) -> list[str]:
    """Merge a word's characters into tokens, lowest-ranked pair first, breaking ties from left to right.

    The symbols form a doubly linked list, and a priority queue holds the adjacent pairs that can be merged.
    Entries made stale by a merge stay in the queue and are skipped when popped (lazy deletion), so a word
    of n characters takes O(n log n) time.
    """
    # The empty string never merges. It is the sentinel for both ends of the list, at index -1 and the last index.
    symbols = [*word, ""]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    get_rank = ranks.get
    queue = [
        (rank, pos, pair)
        for pos, pair in enumerate(zip(word, word[1:]))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(queue)
    while queue:
        _, pos, (left, right) = heappop(queue)
        right_pos = next_pos[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        merged = symbols[pos] = left + right
        symbols[right_pos] = ""
        predecessor = prev_pos[pos]
        successor = next_pos[right_pos]
        next_pos[pos], prev_pos[successor] = successor, pos
        if (rank := get_rank(pair := (symbols[predecessor], merged))) is not None:
            heappush(queue, (rank, predecessor, pair))
        if (rank := get_rank(pair := (merged, symbols[successor]))) is not None:
            heappush(queue, (rank, pos, pair))
    return [symbol for symbol in symbols if symbol]


class MergeRules:
    """A vocabulary's merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: list[tuple[int, int, int]], vocab_size: int):
        self.lefts, self.rights, self.outcomes = (
            np.array(rules, np.int32).reshape(-1, 3).T
        )
        self._radix = np.int64(vocab_size + 1 | 1)
        self._pairs = pd.Index(self.lefts * self._radix + self.rights)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer(left_ids * self._radix + right_ids)


def merge_rows(words: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorized ``merge_symbols`` for short words, each a row of ids right-padded with at least one ``EMPTY_SLOT``.

    Each word has its own linked list and priority queue, and every iteration pops the minimum entry for all words.
    The queues are short, so they use a linear scan instead of a heap. Symbols removed by a merge become ``EMPTY_SLOT``.
    """
    width, symbols = words.shape[1], words.flatten()
    positions = np.arange(len(symbols))
    prev_pos = np.roll(positions, 1)
    next_pos = np.roll(positions, -1)

    def encode_entries(pos: np.ndarray) -> np.ndarray:
        """Pack the rank and column of each pair starting at ``pos`` into one integer, negative if it has no rank."""
        return rules.ranks(symbols[pos], symbols[next_pos[pos]]) * width + pos % width

    # Two slots per position: one for its initial pair, and one for the merge that removes its symbol.
    queues = np.full(2 * len(symbols), EMPTY_SLOT, np.int32)
    pair_starts = np.flatnonzero(
        (symbols[:-1] != EMPTY_SLOT) & (symbols[1:] != EMPTY_SLOT)
    )
    queues[2 * pair_starts] = encode_entries(pair_starts)
    # View as unsigned so that negative entries sort last.
    priorities = queues.view(np.uint32).reshape(-1, 2 * width)
    rows = np.arange(len(words))
    while len(rows):
        slots = rows * 2 * width + priorities.take(rows, axis=0).argmin(axis=1)
        slots = slots[queues[slots] >= 0]
        rows, popped, queues[slots] = slots // (2 * width), queues[slots], EMPTY_SLOT
        rank, pos = popped // width, rows * width + popped % width
        is_stale = (symbols[pos] != rules.lefts[rank]) | (
            symbols[next_pos[pos]] != rules.rights[rank]
        )
        valid_indices = np.flatnonzero(~is_stale)
        pos = pos[valid_indices]
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = (
            rules.outcomes[rank[valid_indices]],
            EMPTY_SLOT,
        )
        successor = next_pos[right_pos]
        next_pos[pos], prev_pos[successor] = successor, pos
        queues[np.append(slots[valid_indices], 2 * right_pos + 1)] = encode_entries(
            np.append(prev_pos[pos], pos)
        )
    return symbols.reshape(words.shape)


class BoundedCache(dict):
    """A size-bounded memoization cache for a single-argument function. A hit costs one dictionary lookup."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
