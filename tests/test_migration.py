"""Tests for reconciling migrated logs with their source. All test data is synthetic."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, when

from feedlens.lineage import materialize
from feedlens.plans.ingest import database_log_migration
from feedlens.sinks import database
from feedlens.sources.tables import CATALOG_PREFIX, read_logs
from tests.datasets import message, view, write_tables
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def target() -> str:
    return f"copy_{uuid4().hex}"


def test_source_and_target_share_aggregations(spark, tmp_path, target, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(database, "materialize", materialize_spy)
    source_dir = write_tables(
        tmp_path, feed_actions=[view(1)], message_actions=[message(1, 2)]
    )
    database_log_migration(spark, source_dir, target=target)
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (4, 4)
    ]


def test_counts_are_exact_for_nulls_duplicates_and_similar_values(
    spark, tmp_path, target
):
    post_ids = [None, None, 0, 2**63 - 1, 2**63 - 2, -1]
    os_values = [None, "", " ", "0", "é", "é"]
    feed = [
        view(1) | {"post_id": post_id, "os": os, "age": None}
        for post_id, os in zip(post_ids, os_values)
    ]
    source_dir = write_tables(tmp_path, feed_actions=feed * 2)
    stats_df = database_log_migration(spark, source_dir, target=target)
    assert set(collect_sorted_rows(stats_df, "log", "row_count")) == {("feed", 12)}
    filtered_df = stats_df.filter(
        col("column_name").isin("age", "os", "post_id", "time")
    )
    assert collect_sorted_rows(
        filtered_df, "column_name", "null_count", "distinct_count"
    ) == [
        ("age", 12, 0),
        ("os", 2, 5),
        ("post_id", 4, 4),
        ("time", 0, 1),
    ]


def test_empty_logs_return_no_column_stats(spark, empty_dir, target):
    assert database_log_migration(spark, empty_dir, target=target).isEmpty()


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda feed_df: feed_df.limit(0), id="lost day"),
        pytest.param(lambda feed_df: feed_df.union(feed_df), id="doubled rows"),
        pytest.param(
            lambda feed_df: feed_df.withColumn("user_id", lit(1)), id="merged values"
        ),
        pytest.param(
            lambda feed_df: feed_df.withColumn(
                "os", when(col("user_id") == 1, col("os"))
            ),
            id="lost text",
        ),
    ],
)
def test_corrupted_copy_raises_mismatch_error(
    spark, tmp_path, target, monkeypatch, damage
):
    def read_logs_with_corruption(spark, data_dir):
        feed_df, messages_df = read_logs(spark, data_dir)
        return (
            damage(feed_df) if data_dir.startswith(CATALOG_PREFIX) else feed_df
        ), messages_df

    monkeypatch.setattr(database, "read_logs", read_logs_with_corruption)
    source_dir = write_tables(tmp_path, feed_actions=[view(1), view(2)])
    with pytest.raises(database.CopyMismatchError):
        database_log_migration(spark, source_dir, target=target)
