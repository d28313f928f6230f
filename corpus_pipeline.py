"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage but the last filters ``docs``
without modifying rows. Null text is treated as empty, text is never truncated, other columns are passed through,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm import bpe
from markledger.llm.decontamination import decontaminate
from markledger.llm.jobs import (
    BYTE_TOKENIZER,
    QUALITY_THRESHOLD,
    read_table,
    tokenizer_path,
    configure_arrow_batch_size,
)
from markledger.llm.near_duplicates import drop_near_duplicates
from markledger.llm.quality import filter_by_quality, train_quality_model
from markledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows and null IDs get no special handling. Without labels, all rows are kept.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (80% similarity on five-word shingles).

    Repeated rows are kept once. Rows with a null ID or no words are not clustered and are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text covers at least half of a benchmark item, in any order, including rows with a null ID."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode back to the text).

    All rows are kept. Existing columns with these three names are overwritten.
    """
    configure_arrow_batch_size(spark)
    encoded = bpe.encode_and_verify(
        "text", bpe.ByteVocabulary.load(tokenizer_path(BYTE_TOKENIZER))
    )
    fields = {name: encoded[name] for name in ("token_ids", "round_trips")}
    return (
        docs.withColumns(fields)
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))
        .drop("text")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
