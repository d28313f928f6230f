"""Test row matching by join key, using synthetic texts."""

import pytest
from pyspark.sql import functions as F

from markledger.llm import frames
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_non_matching_rows_are_pruned_before_join(spark, as_if_large, monkeypatch, how):
    join_input_counts = []
    original_lookup = frames.lookup

    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(frames, "lookup", lookup_spy)
    docs = spark.range(2000).selectExpr(
        "nullif(id % 1500, 7) AS doc_id", "string(nullif(id % 1500, 20)) AS text"
    )
    is_match = (F.col("doc_id") % 10).eqNullSafe(0)
    keys = docs.where(is_match).select("doc_id", frames.text_hash("text"))
    actual = frames.match_rows(docs, F.col("doc_id"), "text", keys, how)
    assert_same_rows(
        collect_rows(actual),
        collect_rows(docs.where(is_match if how == "left_semi" else ~is_match)),
    )
    assert 200 <= sum(join_input_counts) < 220
