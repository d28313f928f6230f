"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from markledger.llm.arrays import RaggedArray, slice_by_size
from markledger.llm.frames import map_texts
from markledger.llm.merging import EMPTY_SLOT, MergeRules, merge_rows, merge_symbols

# Byte-level pre-tokenization regex, with placeholders for the letter, digit and whitespace classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# The vocabulary maps these bytes to their Latin-1 characters, and all others to code points from U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_TO_CODE_POINT = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}
_BYTE_TO_CHAR = "".join(
    chr(_NON_PRINTABLE_TO_CODE_POINT.get(byte, byte)) for byte in range(0x100)
)
_CODE_POINT_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)
}

# Dimensions of the padded tables used for vectorized merging. Per-word merging is faster for few or long words.
_TABLE_WIDTHS = (8, 16, 32, 64)
_TABLE_ROWS = 1 << 14
_MIN_VECTORIZED_WORDS = 128


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens and merge ranks from a tokenizer file. Memory usage depends on the file, not on the corpus."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        """Load a ``tokenizer.json``. Raise ``ValueError`` if it needs features beyond plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        return cls(
            model["vocab"],
            ranks,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def word_ids(self, word: str) -> list[int]:
        if word in self.added:
            return [self.added[word]]
        tokens = merge_symbols(
            word.encode().decode("latin-1").translate(_BYTE_TO_CHAR), self.ranks
        )
        return [self.ids[token] for token in tokens]

    def merge_rules(self) -> MergeRules:
        ids = self.ids
        pairs = sorted(self.ranks, key=self.ranks.get)
        return MergeRules(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            max(ids.values()) + 1,
        )

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token ID."""
        by_id = {
            i: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1", "ignore")
            for token, i in self.ids.items()
        }
        by_id |= {i: token.encode() for token, i in self.added.items()}
        return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())


@cache
def word_patterns() -> tuple[str, str]:
    """Return the pre-tokenization regex for Basic Multilingual Plane text, and a slower one for any text.

    Python and ``tokenizers`` use different Unicode versions, so the character classes come from ``tokenizers``.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars = code_points.tobytes().decode("utf-32-le", "replace")
    runs = {
        name: [
            run
            for run, _ in pre_tokenizers.Split(
                Regex(regex), "removed", invert=True
            ).pre_tokenize_str(chars)
        ]
        for name, regex in _CHARACTER_CLASSES.items()
    }

    def build_pattern(max_char: str) -> str:
        ranges = {
            name: "".join(
                f"{run[0]}-{run[-1]}" for run in runs[name] if run[0] <= max_char
            )
            for name in runs
        }
        return _WORD_PATTERN.format(**ranges)

    return build_pattern(chr(0xFFFF)), build_pattern(chr(sys.maxunicode))


class Encoder:
    """Encodes texts as token IDs within one task, applying merges once per distinct word in a slice."""

    def __init__(self, vocabulary: ByteVocabulary, patterns: tuple[str, str]):
        self._vocabulary = vocabulary
        self._rules = vocabulary.merge_rules()
        self._id_of_byte = np.array(
            [vocabulary.ids[character] for character in _BYTE_TO_CHAR], np.int32
        )
        self._basic_words, self._any_words = (
            re.compile(pattern).findall for pattern in patterns
        )
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._cut_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._added = pa.array(longest_first, pa.string())

    def encode(self, text: str) -> np.ndarray:
        return self(pa.array([text])).flatten().to_numpy()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pa.array(map(self._words, texts.to_pylist()), pa.list_(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = RaggedArray.of_lists(
            self._merged(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(ids.values, ids.offsets[words.offsets.to_numpy()]).to_arrow()

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into words, treating each added token as a single word."""
        split = self._any_words if _NON_BMP_PATTERN.search(text) else self._basic_words
        words = []
        for i, segment in enumerate(self._cut_at_added(text)):
            words += [segment] if i % 2 else split(segment)
        return words

    def _merged(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, using vectorized merging when enough words have a similar length."""
        sizes = pc.binary_length(words).to_numpy()
        is_mergeable = ~pc.is_in(words, self._added).to_numpy(zero_copy_only=False)
        is_pending = np.ones(len(words), bool)
        indices = []
        ids = []
        for width in _TABLE_WIDTHS:
            bucket_indices = np.flatnonzero(is_pending & is_mergeable & (sizes < width))
            for start in range(
                0, len(bucket_indices) - _MIN_VECTORIZED_WORDS, _TABLE_ROWS
            ):
                indices.append(bucket_indices[start : start + _TABLE_ROWS])
                ids.append(self._side_by_side(words.take(indices[-1]), width))
                is_pending[indices[-1]] = False
        indices.append(np.flatnonzero(is_pending))
        ids.append(
            pa.array(
                map(self._vocabulary.word_ids, words.take(indices[-1]).to_pylist()),
                pa.list_(pa.int32()),
            )
        )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))

    def _side_by_side(self, words: pa.Array, width: int) -> pa.Array:
        word_bytes = RaggedArray.of_bytes(words)
        table = np.full((len(words), width), EMPTY_SLOT, np.int32)
        table[np.arange(width) < word_bytes.lengths[:, None]] = self._id_of_byte[
            word_bytes.values
        ]
        merged = merge_rows(table, self._rules)
        return RaggedArray.of_lengths(
            merged[merged != EMPTY_SLOT], (merged != EMPTY_SLOT).sum(axis=1)
        ).to_arrow()


def encode(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Encode text as token IDs, without truncating, padding or inserting special tokens.

    A special token that appears literally in the text maps to its own ID. Null or empty text produces no tokens.
    """
    return map_texts(text, _make_encoder_factory(vocabulary), "array<int>")


def decode(token_ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode token IDs to text, including special tokens.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    tokens_bc = SparkSession.active().sparkContext.broadcast(vocabulary.token_bytes())
    return F.arrow_udf(
        lambda id_lists: _join_tokens(tokens_bc.value, id_lists), "string"
    )(token_ids)


def encode_and_verify(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Return a struct of ``token_ids`` (as in ``encode``) and ``round_trips`` (whether they decode back to the text).

    This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    make_encoder = _make_encoder_factory(vocabulary)
    tokens_bc = SparkSession.active().sparkContext.broadcast(vocabulary.token_bytes())

    def encode_batch(encoder: Encoder, texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        round_trips = pc.equal(_join_tokens(tokens_bc.value, token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, round_trips], ["token_ids", "round_trips"]
        )

    return map_texts(
        text,
        lambda: partial(encode_batch, make_encoder()),
        "token_ids array<int>, round_trips boolean",
    )


def _make_encoder_factory(vocabulary: ByteVocabulary) -> Callable[[], Encoder]:
    # Broadcast plain containers: broadcasts pickle classes by reference, and executors may not have this module.
    vocabulary_bc = SparkSession.active().sparkContext.broadcast(vars(vocabulary))
    patterns = word_patterns()
    return lambda: Encoder(ByteVocabulary(**vocabulary_bc.value), patterns)


def _join_tokens(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    texts = []
    for row_slice in slice_by_size(id_lists.value_lengths().fill_null(0).to_numpy()):
        ids = RaggedArray.of_lists(id_lists[row_slice])
        ids = ids.where((ids.values >= 0) & (ids.values < len(tokens)))
        token_lists = pa.ListArray.from_arrays(
            ids.offsets, tokens.take(ids.values.astype(np.int32))
        )
        joined = pc.binary_join(token_lists, b"").to_pylist()
        texts.append(
            pa.array([text.decode(errors="replace") for text in joined], pa.string())
        )
    return pa.chunked_array(texts, pa.string()).combine_chunks()
