"""Text quality features that distinguish prose from noise in any whitespace-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from markledger.llm.arrays import RaggedArray, run_start_mask
from markledger.llm.words import WordSpans, between, is_space, shingles

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "capital_bytes",
    "digit_bytes",
    "symbol_bytes",
    "short_words",
    "shouted_words",
    "letterless_words",
    "words_ending_in_symbol",
    "words_ending_in_stop",
    "words_like_previous",
    "repeated_words",
    "repeated_phrases",
)

SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. An empty text produces all zeros.

    Sizes are log-transformed and proportions use the arcsine square root transform, which brings both closer
    to a normal distribution.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_whitespace = is_space(data)
    is_letter = is_upper | between(data, "a", "z") | (data > 0x7F)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(is_letter | is_digit | is_whitespace | is_period_or_comma)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bytes.offsets))

    spans = WordSpans.of(text_bytes, ~is_whitespace)
    words = spans.hashes()
    first_pos = spans.starts.values
    last_pos = first_pos + spans.sizes - 1
    repeats_previous = ~run_start_mask(words.values)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    phrases = shingles(words, PHRASE_WORDS)

    sizes = [
        words.lengths,
        words.sums(spans.sizes) / np.maximum(words.lengths, 1),
        words.lengths / (count_bytes(data == ord("\n")) + 1),
    ]
    word_masks = [
        spans.sizes <= SHORT_WORD_BYTES,
        is_upper[np.minimum(first_pos + 1, last_pos)] & (spans.sizes > 1),
        ~is_letter[first_pos] & ~is_letter[last_pos],
        is_symbol[last_pos],
        is_period_or_comma[last_pos],
        repeats_previous,
    ]
    proportions = [
        *(
            (count_bytes(mask), text_bytes.lengths)
            for mask in (is_upper, is_digit, is_symbol)
        ),
        *((words.sums(mask), words.lengths) for mask in word_masks),
        *(
            (ngrams.lengths - ngrams.distinct().lengths, ngrams.lengths)
            for ngrams in (words, phrases)
        ),
    ]
    arcsine_features = [
        np.arcsin(np.sqrt(count / np.maximum(total, 1))) for count, total in proportions
    ]
    return np.column_stack([*map(np.log1p, sizes), *arcsine_features])
