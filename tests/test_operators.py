import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from markledger.operators import constraints, groups, pair_sums
from markledger.operators.components import connected_components
from markledger.operators.joins import HotKeys, lookup, lookup_all
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import row_origin_hash
from markledger.sources.inline import inline_table
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, as_if_large, settings):
    """Return a skewed DataFrame where key 1 and the null key each hold a third of the rows."""
    settings({"spark.sql.shuffle.partitions": "16"})
    key = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 5000 END")
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


class TestLookup:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, spark, skewed, how):
        # The parent's join key has a narrower type and contains duplicates.
        parent_df = spark.range(4000).selectExpr("int(id % 3000) AS key", "id AS value")
        assert_same_rows(
            collect_rows(
                lookup(skewed, parent_df, "key", how)
                .groupBy("key")
                .agg(F.count("*"), F.sum("id"))
            ),
            collect_rows(
                skewed.join(parent_df, "key", how)
                .groupBy("key")
                .agg(F.count("*"), F.sum("id"))
            ),
        )

    def test_spreads_hot_and_null_keys_across_partitions(self, spark, skewed):
        parent_df = spark.range(5000).toDF("key")
        assert largest_partition_fraction(skewed.join(parent_df, "key", "left")) > 0.33
        assert (
            largest_partition_fraction(lookup(skewed, parent_df, "key", "left")) < 0.16
        )

    def test_spreads_duplicate_rows_from_single_partition(self, spark, skewed):
        duplicates_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr("1L AS key")
        assert (
            largest_partition_fraction(
                lookup(duplicates_df, spark.range(5000).toDF("key"), "key")
            )
            < 0.16
        )

    def test_lookup_all_spreads_hot_parent_keys(self, spark, skewed):
        rows = [(1, True), (1, True), (1, False), (2, True), (None, True), (-5, True)]
        df = inline_table(spark, rows, "key bigint, wanted boolean")
        lookup_df = lookup_all(df, skewed, "key", "id", where=F.col("wanted"))
        plain_join_df = df.join(
            skewed, (df.key == skewed.key) & df.wanted, "left"
        ).select(df.key, "wanted", "id")
        assert_same_rows(collect_rows(lookup_df), collect_rows(plain_join_df))
        assert largest_partition_fraction(plain_join_df) > 0.99
        assert largest_partition_fraction(lookup_df) < 0.25

    def test_row_origin_hash_ignores_row_position_after_shuffle(self, spark, skewed):
        parent_df = spark.range(10).toDF("key")
        for unshuffled_df in (
            skewed.where("id > 5"),
            skewed.join(F.broadcast(parent_df), "key"),
        ):
            assert "monotonically_increasing_id" in str(row_origin_hash(unshuffled_df))
        joined_dfs = [
            skewed.join(parent_df, "key"),
            skewed.join(F.broadcast(parent_df), "key", "full"),
        ]
        for shuffled_df in (skewed.repartition("id").where("id > 5"), *joined_dfs):
            assert "spark_partition_id" in str(row_origin_hash(shuffled_df))

    def test_broadcasts_parent_only_below_threshold(self, spark, settings):
        settings({"spark.sql.autoBroadcastJoinThreshold": "10000"})
        df = spark.range(NUM_ROWS)
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup(df, spark.range(1000), "id")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            lookup(df, spark.range(2000), "id")
        )

    def test_rejects_join_types_that_expose_replicated_parent_rows(self, spark):
        with pytest.raises(ValueError, match="full"):
            lookup(spark.range(1), spark.range(1), "id", "full")


class TestGroups:
    def test_totals_and_running_sums_match_brute_force(self, skewed):
        df = skewed.withColumn("amount", F.expr("nullif(id % 7, 0)"))
        assert HotKeys(df, "key").any()
        sums_by_key = defaultdict(lambda: [0] * 11)
        for row_id, key, amount in collect_rows(df):
            sums_by_key[key][row_id % 11] += amount or 0

        running_sums = collect_rows(
            groups.with_running_sums(
                df, "key", F.col("id") % 11, {"amount": F.col("amount")}
            )
        )
        assert sorted(row[0] for row in running_sums) == list(range(NUM_ROWS))
        for row_id, key, _, exclusive, inclusive, total in running_sums:
            sums, position = sums_by_key[key], row_id % 11
            assert (exclusive, inclusive, total) == (
                sum(sums[:position]),
                sum(sums[: position + 1]),
                sum(sums),
            )

        rows_with_totals = collect_rows(
            groups.with_group_totals(df, ["key"], {"total": F.sum("amount")})
        )
        assert len(rows_with_totals) == NUM_ROWS
        assert all(
            (total or 0) == sum(sums_by_key[key])
            for _, key, _, total in rows_with_totals
        )

    def test_cumulative_sums_carry_across_chunks(self, skewed, monkeypatch):
        monkeypatch.setattr(groups, "PIECE_ROWS", 700)
        cumulative_df = groups.with_cumulative_sums(
            skewed, "key", ["id"], {"amount": F.expr("nullif(id % 7, 0)")}
        )
        rows = sorted(collect_rows(cumulative_df))
        totals = defaultdict(int)
        assert len(rows) == NUM_ROWS
        for row_id, key, cumulative_sum, _ in rows:
            totals[key] += row_id % 7
            assert cumulative_sum == totals[key]
        assert all(total == totals[key] for _, key, _, total in rows)
        assert (
            largest_partition_fraction(cumulative_df.where("amount_so_far >= 0")) < 0.1
        )

    def test_hot_groups_do_not_skew_partitions(self, skewed):
        totals_df = groups.with_group_totals(
            skewed, ["key"], {"size": F.count("*")}
        ).where("size > 0")
        assert largest_partition_fraction(totals_df) < 0.1
        assert (
            largest_partition_fraction(groups.repartition_unless_skewed(skewed, "key"))
            < 0.1
        )


class TestNumbering:
    @pytest.mark.parametrize("partitions", [1, 7])
    def test_ids_follow_sort_order_without_gaps(self, spark, as_if_large, partitions):
        words = [f"{letter}{number}" for letter in "aZ😀～ " for number in range(400)]
        df = inline_table(
            spark, [(word,) for word in words], "word string"
        ).repartition(partitions)
        numbered_df = assign_sequential_ids(df, "id", ["word"], after=2**40)
        assert sorted(collect_rows(numbered_df)) == list(
            enumerate(sorted(words), start=2**40 + 1)
        )

    def test_splits_identical_rows_across_tasks(self, skewed):
        numbered_df = assign_sequential_ids(
            skewed.select("key"), "id", [F.asc_nulls_last("key")]
        )
        rows = sorted(collect_rows(numbered_df))
        assert [row_id for row_id, _ in rows] == list(range(1, NUM_ROWS + 1))
        assert {key for _, key in rows[-NUM_ROWS // 3 :]} == {None}
        assert (
            max(
                row["count"]
                for row in numbered_df.groupBy(F.input_file_name()).count().collect()
            )
            < NUM_ROWS / 8
        )

    def test_empty_input(self, spark):
        assert assign_sequential_ids(spark.range(0), "number", ["id"]).collect() == []


class TestConstraints:
    @pytest.fixture
    def rows(self, spark):
        values = [
            (1, "a", 1),
            (1, "a", 1),
            (2, "a", 9),
            (None, None, None),
            (3, None, None),
            (4, "", 1),
        ]
        return inline_table(spark, values, "id int, code string, parent_id int")

    def test_reports_missing_values_per_column(self, rows):
        missing_df = constraints.find_missing_values(rows, ["id", "code"]).select(
            "id", "column_name"
        )
        assert_same_rows(
            missing_df.collect(), [(None, "id"), (None, "code"), (3, "code")]
        )

    def test_nulls_violate_primary_key_but_not_unique_key(self, rows):
        assert_same_rows(
            constraints.find_invalid_primary_keys(rows, "id").collect(),
            [(1, 2), (None, 1)],
        )
        assert_same_rows(
            constraints.find_duplicate_keys(rows, ["code", "parent_id"]).collect(),
            [("a", 1, 2)],
        )

    def test_null_foreign_key_is_not_an_orphan(self, spark, rows):
        parent_df = inline_table(spark, [(1,)], "parent_id int")
        assert collect_rows(constraints.find_orphans(rows, parent_df, "parent_id")) == [
            (2, "a", 9)
        ]


def test_connected_components_match_brute_force_on_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    reachable = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = reachable[left] | reachable[right]
        reachable.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        inline_table(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        actual_df.collect(),
        [(node, min(ids)) for node, ids in reachable.items() if node != min(ids)],
    )


@pytest.mark.parametrize("max_block_items", [512, 6])
def test_pair_sums_match_brute_force(spark, monkeypatch, max_block_items):
    monkeypatch.setattr(pair_sums, "MAX_BLOCK_ITEMS", max_block_items)
    rng = random.Random(5)
    item_ids = [2**40, -3, *range(10)]
    baskets = [
        rng.sample(item_ids, size) for size in [0, 1, 12, *rng.choices(range(6), k=60)]
    ]
    baskets = [
        (items, [rng.choice([0.0, rng.uniform(0, 100)]) for _ in items])
        for items in baskets
    ]

    values_by_pair = defaultdict(list)
    for items, values in baskets:
        for (a, x), (b, y) in itertools.combinations(sorted(zip(items, values)), 2):
            values_by_pair[a, b].append((x, y))
    expected = []
    for pair, values in values_by_pair.items():
        centred = values - np.mean(values, axis=0)
        moments = [
            *np.mean(values, 0),
            *np.min(values, 0),
            *np.max(values, 0),
            *(centred**2).sum(0),
        ]
        expected.append((*pair, len(values), *moments, centred.prod(1).sum()))

    baskets_df = inline_table(
        spark, baskets, "items array<bigint>, levels array<double>"
    ).repartition(2)
    assert_same_rows(
        pair_sums.pair_counts(baskets_df, "items").collect(),
        [row[:3] for row in expected],
    )
    assert_same_rows(
        pair_sums.pair_moments(baskets_df, "items", "levels").collect(), expected
    )
