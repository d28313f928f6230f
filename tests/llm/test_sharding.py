"""Test rendezvous hashing: key distribution, rebalancing and slot assignment."""

import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from markledger.llm.jobs import run_shard_assignment
from markledger.llm.sharding import assign_shards, find_moved_records, shard_for_key
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)

NUM_KEYS = 60_000


def test_key_distribution_matches_shard_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", {3: 1, 7: 2.5, 11: 0.5}))
        .count()
        .collect()
    )
    assert {
        shard: count / NUM_KEYS for shard, count in counts.items()
    } == pytest.approx({3: 0.25, 7: 0.625, 11: 0.125}, abs=0.01)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 1: 1, 3: 1}, "from_shard", 2, 1 / 4),
        ({0: 3, 1: 1, 2: 1, 3: 1}, "to_shard", 0, 1 / 4),
    ],
)
def test_changing_one_shard_causes_minimal_data_movement(
    spark, after, side, shard, share
):
    moved_counts = dict(
        find_moved_records(spark.range(NUM_KEYS), "id", 4, after)
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == {shard: pytest.approx(share * NUM_KEYS, rel=0.04)}


def test_shard_assignment_is_independent_of_key_type(spark):
    keys = spark.range(500)
    assert keys.where(
        shard_for_key(F.col("id").cast("int"), 9)
        != shard_for_key(F.col("id").cast("string"), 9)
    ).isEmpty()


def test_slots_are_contiguous_and_ordered_with_null_and_skewed_keys(spark, as_if_large):
    rows = (
        [(doc_id, "a") for doc_id in range(400)]
        + [(7, "copy")] * 300
        + [(None, None)] * 5
    )
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, "doc_id", 4)
    assert sorted(sharded_df.columns) == sorted(docs.columns)

    shards = defaultdict(list)
    for row in sharded_df.orderBy("slot").collect():
        assert row["slot"] == len(shards[row["shard"]]) and row["row"] == "row"
        shards[row["shard"]].append(-1 if row["doc_id"] is None else row["doc_id"])
    assert all(keys == sorted(keys) for keys in shards.values())
    assert (
        sum(map(len, shards.values())) == len(rows)
        and sum(len(set(keys)) for keys in shards.values()) == 401
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", 3).collect() == []


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError, match="shard"):
        shard_for_key("id", shards)


def test_job_computes_edge_case_sizes_and_checksums_without_python_udfs(
    spark, tmp_path
):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = run_shard_assignment(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(sharded_df)
    )
    actual = collect_by_id(sharded_df)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        content = (text or "").encode()
        assert (actual[doc_id]["size"], actual[doc_id]["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert actual[doc_id]["grown_shard"] in (actual[doc_id]["shard"], 16)
