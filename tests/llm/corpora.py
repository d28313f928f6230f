"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.sources.inline import inline_table

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(130_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two WORDS",
    "  spaced   out \n\n text\t",
    "it's they'll WE'RE 3.14 1,000 x²",
    "Ünïcödé İstanbul ß e\u0301 日本語のテキスト 😀👍🏽 \U00020000\U00030000",
    "no\u00a0break\u2003space\u0085next\x1cfile\u200bzero",
    "nul\x00byte \x00 \x7f \ufeff \ufffd",
    "<|endoftext|>a<|endoftext|><|endoftext|> <s> </s> <unk> <0x41> ▁mark▁",
    " " * 70 + "a" * 300 + "=" * 130,
    "again " * 200,
    "again " * 200,
    "x" * 20_000,
    LONG_TEXT,
]

# Column names used internally by operators, for testing name collisions.
CLASHING_NAMES = (
    "row key block size count score shard slot kept _origin _slice _tick".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts assigned sequential IDs from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return inline_table(spark, pairs, "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random words replaced, using a tiny vocabulary so that copies share some edits."""
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = rng.choice(["red", "green"])
    return edited


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}
