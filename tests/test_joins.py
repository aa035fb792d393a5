from statistics import median

import pytest
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, when

from feedlens.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup,
    lookup_join,
    find_new_keys,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_with


@pytest.mark.parametrize(
    "length, join", [(10, "BroadcastHashJoin"), (2000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, length, join):
    session = session_with(spark, {BROADCAST_LIMIT_SETTING: "1000"})
    lookup_df = session.range(3).withColumn("text", repeat(lit("x"), length))
    assert join in get_physical_plan(session.range(100).join(lookup(lookup_df), "id"))


@pytest.mark.parametrize("limit", ["-1", "100", "1000", "1000000"])
def test_find_new_keys_is_exact_despite_bitmap_collisions(spark, limit):
    session = session_with(spark, {BROADCAST_LIMIT_SETTING: limit})

    def make_composite_keys(ids_df):
        return ids_df.select("id", when(col("id") % 5 > 0, "x").alias("text"))

    keys_df = make_composite_keys(session.range(0, 1000, 2))
    existing_df = make_composite_keys(session.range(0, 9000, 3))
    expected = [(n, "x" if n % 5 else None) for n in range(0, 1000, 2) if n % 3]
    assert (
        collect_sorted_rows(find_new_keys(keys_df.union(keys_df), existing_df))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_is_balanced_without_broadcast_or_aqe(spark, how):
    session = session_with(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    skewed_key = expr("CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END")
    events_df = session.range(60_000).withColumn("user", skewed_key)
    users_df = session.range(0, 60_000, 2).selectExpr("id AS user", "-id AS trait")
    joined_df = lookup_join(events_df, users_df, ["user"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events_df.join(users_df, "user", how)
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.7 * median(
        partition_sizes
    )
