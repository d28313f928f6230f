"""Greedy string tiling with running Karp-Rabin matching (RKR-GST), based on Wise (1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

FIRST_SEARCH_LENGTH = 32

# The base and the prime modulus of the rolling hash.
_BASE = 1_000_003
_MODULUS = (1 << 61) - 1

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of ``min_match`` tokens remains.

    Ties are broken by earliest position in the item, then in the document. None never matches, and tokens
    are marked by replacing them with None.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while True:
        heap = [
            (-length, item_pos, doc_pos)
            for item_pos, doc_pos, length in _find_maximal_matches(
                item, doc, search_length
            )
        ]
        heapify(heap)
        while heap:
            neg_length, item_pos, doc_pos = heappop(heap)
            match = Tile(item_pos, doc_pos, -neg_length)
            for part in _unmarked_parts(item, doc, match):
                if part == match:
                    item[item_pos : item_pos + part.length] = doc[
                        doc_pos : doc_pos + part.length
                    ] = [None] * part.length
                    tiles.append(part)
                elif part.length >= search_length:
                    heappush(heap, (-part.length, part.item_start, part.doc_start))
        if search_length == min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _iter_rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = run_length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        outgoing = tokens[pos - window_size] if run_length >= window_size else 0
        window_hash = (
            window_hash * _BASE + token - outgoing * outgoing_weight
        ) % _MODULUS
        run_length = run_length + 1
        if run_length >= window_size:
            yield pos - window_size + 1, window_hash


def _find_maximal_matches(
    item: Tokens, doc: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield common unmarked runs of at least ``search_length`` tokens that cannot be extended in either direction."""
    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in _iter_rolling_hashes(item, search_length):
        starts_by_hash[window_hash].append(item_pos)
    for doc_pos, window_hash in (
        _iter_rolling_hashes(doc, search_length) if starts_by_hash else ()
    ):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if (
                item_pos
                and doc_pos
                and item[item_pos - 1] is not None
                and item[item_pos - 1] == doc[doc_pos - 1]
            ):
                continue
            length = 0
            max_length = min(len(item) - item_pos, len(doc) - doc_pos)
            while (
                length < max_length
                and (token := item[item_pos + length]) is not None
                and token == doc[doc_pos + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(item_pos, doc_pos, length)


def _unmarked_parts(item: Tokens, doc: Tokens, match: Tile) -> list[Tile]:
    """Return the segments of a match that do not overlap previously marked tiles."""

    def is_unmarked(offset: int) -> bool:
        return (
            item[match.item_start + offset] is not None
            and doc[match.doc_start + offset] is not None
        )

    runs = [
        list(offsets)
        for unmarked, offsets in groupby(range(match.length), is_unmarked)
        if unmarked
    ]
    return [
        Tile(match.item_start + run[0], match.doc_start + run[0], len(run))
        for run in runs
    ]
