"""Exact SentencePiece token counts for every prefix of a text, in one pass.

Truncating a BPE encoding after any token gives the encoding of that prefix, and a token sequence is a valid
encoding if and only if every adjacent pair is. So among the tokens ending at a position, exactly one can follow
the last token of the preceding prefix, and the count at that position is that prefix's count plus one.

Counts are not monotonic: one more character can merge three tokens into one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from markledger.llm.arrays import RaggedArray, run_start_mask
from markledger.llm.frames import map_texts, text_of
from markledger.llm.merging import BoundedCache, merge_symbols

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Characters that tokenize differently if the model normalises text or lacks byte fallback.
_PROBE_TEXT = "  Two\t\nlines ﬁ Ａ e\u0301 \U00020000\U00020001 "
# Sentinel outside the Unicode range, used to separate words.
_SEPARATOR_CODE_POINT = 0x110000
# With fewer unfinished words than this, a Python loop is faster than array operations. The loop runs in chunks.
_MIN_VECTORIZED_WORDS = 256
_CHUNK_SIZE = 1 << 14
# Prime, so that token pairs are distributed evenly across slots.
_PAIR_CACHE_SLOTS = 1_048_573


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's pieces and the merge rank of every pair that forms a piece."""

    pieces: frozenset[str]
    ranks: dict[tuple[str, str], int]

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a BPE model with byte fallback and no normalisation. Raise ``ValueError`` for any other model."""
        model = SentencePieceProcessor(model_file=str(path))
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        ranks = {
            (piece[:split], piece[split:]): rank_by_score[score]
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if (split == 1 or piece[:split] in scores)
            and (split == len(piece) - 1 or piece[split:] in scores)
        }
        vocabulary = cls(frozenset(scores), ranks)
        probe = _PROBE_TEXT + "".join([*scores][::50])
        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        if spans_words or PrefixCounter(vocabulary).counts(probe)[-1] != len(
            model.encode(probe)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves texts as they are"
            )
        return vocabulary


class _ReversePieceTrie:
    """A trie of reversed pieces. Tokens are identified by node id; node 0 is the empty string."""

    def __init__(self, pieces: frozenset[str]):
        suffixes = {
            piece[start:] for piece in pieces for start in range(len(piece) + 1)
        }
        self.spellings = sorted(suffixes.union(*pieces), key=len)
        self.lengths = np.array([*map(len, self.spellings)])
        self.is_piece = np.array([suffix in pieces for suffix in self.spellings])
        node_ids = {suffix: node for node, suffix in enumerate(self.spellings)}
        self._edges = pd.Index(
            [
                node_ids[suffix[1:]] * (_SEPARATOR_CODE_POINT + 1) + ord(suffix[0])
                for suffix in self.spellings[1:]
            ]
        )

    def prepend(
        self, code_points: np.ndarray, nodes: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the nodes reached by prepending one character, or 0 where no piece has that suffix."""
        return (
            self._edges.get_indexer(
                nodes * np.int64(_SEPARATOR_CODE_POINT + 1) + code_points
            )
            + 1
        )

    def ending_at(
        self, code_points: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and token of every multi-character piece that ends at one of ``ends``."""
        matches = []
        nodes = self.prepend(code_points[ends])
        depth = 1
        while len(ends):
            active = np.flatnonzero(nodes)
            ends = ends[active]
            nodes = self.prepend(code_points[ends - depth], nodes[active])
            depth = depth + 1
            terminal = np.flatnonzero(self.is_piece[nodes])
            matches.append((ends[terminal], nodes[terminal]))
        positions, tokens = zip(*matches)
        return np.concatenate(positions), np.concatenate(tokens)


class PrefixCounter:
    """Per-task prefix token counter. No piece spans two words, so it vectorizes over a batch's distinct words."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._finder = _ReversePieceTrie(vocabulary.pieces)
        self._fits = BoundedCache(
            partial(_is_valid_token_pair, self._finder.spellings, vocabulary.ranks)
        )
        self._verdicts = np.zeros(_PAIR_CACHE_SLOTS, np.int64)

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element ``i`` is the token count of ``text[:i]``."""
        return self.tables(pa.array([text]))[0]

    def tables(self, texts: pa.Array) -> RaggedArray:
        """Return the prefix token counts of each text, as in ``counts``."""
        # The model prepends a space to every non-empty text.
        padded = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        words = _words(padded).dictionary_encode()
        deltas = (
            self._steps(words.dictionary)
            .to_arrow()
            .take(words.indices)
            .flatten()
            .to_numpy()
        )
        totals = RaggedArray.of_lengths(
            np.cumsum(deltas, dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )
        starts = totals.offsets[:-1]
        counts = totals.values - np.repeat(
            totals.values[starts] - deltas[starts], totals.lengths
        )
        counts[starts] = 0
        return RaggedArray(counts, totals.offsets)

    def _steps(self, words: pa.Array) -> RaggedArray:
        """Return the change in token count at each character of each word."""
        utf32 = (
            RaggedArray.of_bytes(words).values.tobytes().decode().encode("utf-32-le")
        )
        characters = RaggedArray.of_lengths(
            np.frombuffer(utf32, "<i4"), pc.utf8_length(words).to_numpy()
        )
        code_points = np.insert(
            characters.values, characters.offsets, _SEPARATOR_CODE_POINT
        )
        separators = np.flatnonzero(code_points == _SEPARATOR_CODE_POINT)
        last_tokens = self._last_tokens(code_points, separators)

        utf8_bytes = (
            np.int32(1)
            + (code_points >= 0x80)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        counts = np.where(self._finder.is_piece[last_tokens], 1, utf8_bytes)
        previous = (
            np.arange(len(code_points))
            - np.maximum(self._finder.lengths, 1)[last_tokens]
        )
        counts[separators] = previous[separators] = 0
        # Pointer jumping: each pass doubles the number of tokens traced back from each prefix.
        while previous.any():
            counts += counts[previous]
            previous = previous[previous]
        return RaggedArray(
            np.diff(counts)[code_points[1:] != _SEPARATOR_CODE_POINT],
            characters.offsets,
        )

    def _last_tokens(
        self, code_points: np.ndarray, separators: np.ndarray
    ) -> np.ndarray:
        """Return the last token of every word prefix: the valid piece ending there, or else the last character."""
        trie = self._finder
        last_tokens = self._finder.prepend(code_points)
        ends = separators[:-1] + 1
        is_pending = code_points != _SEPARATOR_CODE_POINT
        while len(ends) >= _MIN_VECTORIZED_WORDS:
            positions, tokens = trie.ending_at(code_points, ends)
            valid = self._fitting(last_tokens[positions - trie.lengths[tokens]], tokens)
            last_tokens[positions[valid]], is_pending[ends] = tokens[valid], False
            ends = ends[is_pending[ends + 1]] + 1

        remaining = np.flatnonzero(is_pending)
        for start in range(0, len(remaining), _CHUNK_SIZE):
            positions, tokens = trie.ending_at(
                code_points, remaining[start : start + _CHUNK_SIZE]
            )
            candidates = np.array(
                [positions, positions - trie.lengths[tokens], tokens]
            )[:, np.argsort(positions)]
            for pos, prev_pos, token in zip(*candidates.tolist()):
                if self._fits[last_tokens.item(prev_pos), token]:
                    last_tokens[pos] = token
        return last_tokens

    def _fitting(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of valid token pairs. Each cache slot stores its latest pair, with validity in the low bit."""
        pairs = prev_tokens * len(self._finder.spellings) + tokens
        slots = pairs % _PAIR_CACHE_SLOTS
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        is_valid = map(
            self._fits.__getitem__,
            zip(prev_tokens[misses].tolist(), tokens[misses].tolist()),
        )
        self._verdicts[slots[misses]] = entries[misses] = pairs[
            misses
        ] << 1 | np.fromiter(is_valid, bool)
        return np.flatnonzero(entries & 1)


def _is_valid_token_pair(
    spellings: list[str], ranks: dict[tuple[str, str], int], pair: tuple[int, int]
) -> bool:
    """Return whether two tokens are the BPE encoding of their concatenated text."""
    left = spellings[pair[0]]
    right = spellings[pair[1]]
    return merge_symbols(left + right, ranks)[-1] == right


def _words(texts: pa.Array) -> pa.Array:
    """Split the texts into one ordered array of words, each with its leading spaces. Texts must be non-empty."""
    data = RaggedArray.of_bytes(texts)
    is_space = data.values == ord(" ")
    is_word_start = is_space & run_start_mask(is_space)
    is_word_start[data.offsets[:-1]] = True
    offsets = np.append(np.flatnonzero(is_word_start), len(is_word_start))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data.values)
    )


def _map_prefix_counts(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text_column: str,
    transform: Callable[[RaggedArray], pa.Array],
    return_type: str,
) -> Column:
    # Broadcast plain containers: pickle references a class by its module, which executors may not have.
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def create_mapper() -> Callable[[pa.Array], pa.Array]:
        counter = PrefixCounter(PieceVocabulary(**broadcast_vocabulary.value))
        return lambda texts: transform(counter.tables(texts))

    return map_texts(text_column, create_mapper, return_type)


def with_prefix_counts(
    docs: DataFrame, vocabulary: PieceVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` (zero-based) is the token count of the first ``i`` code points.

    Store it to use ``tokens_in_prefix`` and ``longest_prefix_within`` later without the model. Null or empty
    text produces ``[0]``. All rows and columns are preserved, except that an existing ``prefix_tokens`` is replaced.
    """
    return docs.withColumn(
        "prefix_tokens",
        _map_prefix_counts(
            docs, vocabulary, text_column, RaggedArray.to_arrow, "array<int>"
        ),
    )


def tokens_in_prefix(prefix_tokens: Column | str, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` code points."""
    return F.get(
        prefix_tokens,
        F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size(prefix_tokens) - 1).cast(
            "int"
        ),
    )


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix with at most ``budget`` tokens; null for a negative budget."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, num_chars: F.when(count <= budget, num_chars)
        )
    )


def with_token_budget(
    docs: DataFrame, vocabulary: PieceVocabulary, limit: int, text_column: str = "text"
) -> DataFrame:
    """Check each full text against a token limit. Prefix counts stay within the task, and nothing is shuffled.

    Adds ``n_tokens`` and ``over_limit``, plus ``fitting_chars``, ``fitting_tokens`` and ``fitting_text`` for the
    longest prefix within the limit. BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as
    plain text. Null text is treated as empty and has no tokens. All rows are preserved, including duplicates;
    existing columns with these five names are replaced.
    """
    if limit < 0:
        raise ValueError("the limit cannot be negative")
    field_names = ["n_tokens", "fitting_chars", "fitting_tokens"]

    def apply_limit(counts: RaggedArray) -> pa.Array:
        within_limit = np.flatnonzero(counts.values <= limit)
        cutoffs = within_limit[np.searchsorted(within_limit, counts.offsets[1:]) - 1]
        fields = [
            counts.values[counts.offsets[1:] - 1],
            cutoffs - counts.offsets[:-1],
            counts.values[cutoffs],
        ]
        return pa.StructArray.from_arrays(
            [field.astype(np.int64) for field in fields], field_names
        )

    stats = _map_prefix_counts(
        docs,
        vocabulary,
        text_column,
        apply_limit,
        ", ".join(f"{name} bigint" for name in field_names),
    )
    return docs.withColumns(
        {
            **{name: stats[name] for name in field_names},
            "over_limit": stats["n_tokens"] > limit,
            "fitting_text": F.left(
                text_of(text_column), stats["fitting_chars"].cast("int")
            ),
        }
    )
