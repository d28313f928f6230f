"""A unigram (word-frequency) model, used as the baseline for evaluating language models."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray
from markledger.llm.sharded_counts import (
    CountModel,
    EventSpec,
    ScoringSpec,
    count_events,
    look_up,
)
from markledger.llm.words import hash_lowercase_words

_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_lowercase_words(texts)
    return RaggedArray.of_lengths(
        np.insert(words.values, words.offsets[1:], _END_TOKEN), words.lengths + 1
    )


def train_unigrams(
    docs: DataFrame,
    smoothing: float = 0.1,
    shards: int | None = None,
    text_column: str = "text",
) -> CountModel:
    """Train a unigram model on the ASCII-lowercased words of all texts, plus one end token per text.

    Scoring with ``score_documents`` produces ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``base_score``: the log10 probability with additive ``smoothing`` over the vocabulary plus one unknown
    token. Null text is treated as empty and has only the end token. Duplicate rows are counted each time.
    """
    counts = count_events(
        docs, EventSpec(_tokenize, route=lambda keys: keys), shards, text_column
    )
    vocab_size, total_tokens = (
        value or 0 for value in counts.table.agg(F.sum("size"), F.sum("total")).first()
    )

    def summarise(token_counts: RaggedArray) -> list[np.ndarray]:
        log_probs = np.log10(
            (token_counts.values + smoothing)
            / (total_tokens + smoothing * (vocab_size + 1))
        )
        return [
            token_counts.lengths,
            token_counts.sums(token_counts.values > 0),
            np.full(len(token_counts), total_tokens),
            token_counts.sums(log_probs),
        ]

    output_schema = (
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
    )
    return CountModel(
        counts,
        ScoringSpec(
            lambda *shard: partial(look_up, *shard), np.int64, summarise, output_schema
        ),
    )
