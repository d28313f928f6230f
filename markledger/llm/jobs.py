"""Corpus processing jobs over a data directory containing ``documents``, ``labels``, ``benchmark`` and ``pages``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm import bpe
from markledger.llm.arrays import RaggedArray
from markledger.llm.decontamination import find_contamination
from markledger.llm.frames import text_of
from markledger.llm.main_text import extract_main_text, train_token_weights
from markledger.llm.near_duplicates import TensoredMinHash, near_duplicate_groups
from markledger.llm.ppm import train_ppm
from markledger.llm.quality import quality_score, train_quality_model
from markledger.llm.sharded_counts import score_documents
from markledger.llm.sharding import assign_shards, shard_for_key
from markledger.llm.token_counts import PieceVocabulary, with_token_budget
from markledger.llm.unigrams import train_unigrams
from markledger.llm.warc import write_archive
from markledger.sources.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.7
SHARDS = 16

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a size. This does not affect results.

    Several copies of each batch are held off-heap, and Spark's default is 16 times as large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether a document is in the given fold. Hashing ``doc_id`` keeps folds stable as the corpus grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights trained on pages that explicitly mark their article."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages_df, train_token_weights(pages_df))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory, then read back the record metadata."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"),
        create_scratch_folder(spark, "archive").path,
    )
    output_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    ]
    return archive.records().select(*output_columns)


def run_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, along with the item, its coverage and the matching tiles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    minhash_config = TensoredMinHash(shingle_words=3, similarity_percent=85)
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash_config
    )


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under unigram and PPM models, both trained on 90% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 10)
    train_df = docs_df.where(~is_held_out)
    scores_df = score_documents(
        docs_df, [train_unigrams(train_df), train_ppm(train_df)]
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on 75% of the labels."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scores_df = docs_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scores_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def run_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by ID, and also compute its shard for ``SHARDS + 1`` shards."""
    text_bytes = text_of("text").cast("binary")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Sorting scans its input twice, so materialize the sizes to avoid rereading the text.
    sharded_df = assign_shards(materialize(sizes_df, "sizes"), "doc_id", SHARDS)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def run_token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in one context window."""
    vocabulary = PieceVocabulary.load(tokenizer_path(PIECE_TOKENIZER))
    token_counts_df = with_token_budget(
        read_table(spark, data_dir, "documents"), vocabulary, CONTEXT_TOKENS
    )
    n_bytes = F.octet_length(text_of("text")).cast("bigint").alias("n_bytes")
    return token_counts_df.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fitting_chars", "fitting_tokens"
    )


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token IDs and decoded text."""
    vocabulary = bpe.ByteVocabulary.load(tokenizer_path(BYTE_TOKENIZER))
    encoded_df = read_table(spark, data_dir, "documents").withColumn(
        "token_ids", bpe.encode("text", vocabulary)
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids = RaggedArray.of_lists(lists)
    return pa.array(
        [hashlib.sha256(ids[row].astype("<u4")).hexdigest() for row in range(len(ids))],
        pa.string(),
    )
