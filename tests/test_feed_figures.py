"""Test shuffle and write behavior of daily feed KPI micro-batches. All data is synthetic."""

from datetime import timedelta

import pytest

from feedlens.plans.live import stream_feed_kpis
from feedlens.sinks.tables import Table
from tests.datasets import YESTERDAY_NOON, append_file, like, view, write_tables
from tests.support import (
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    session_with,
)

TWO_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
HIGH_VOLUME_EVENTS = [view(1, post_id=post) for post in range(2500)]


@pytest.fixture(scope="module")
def spark(spark):
    return session_with(spark, TWO_PARTITION_SETTINGS)


def test_large_batch_is_written_without_extra_shuffle(
    spark, tmp_path, output, monkeypatch
):
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df, *args, **kwargs):
        plans[df.columns[-1]] = get_physical_plan(df)
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    stream_feed_kpis(
        spark, write_tables(tmp_path, feed_actions=HIGH_VOLUME_EVENTS), output=output
    )
    events_plan = plans["action"]
    users_plan = plans["user_id"]
    assert "Exchange" not in events_plan and "Aggregate" not in users_plan


def test_small_batch_writes_one_event_file_per_day(spark, tmp_path, output):
    feed = [view(user, YESTERDAY_NOON - timedelta(days=user % 3)) for user in range(90)]
    stream_feed_kpis(spark, write_tables(tmp_path, feed_actions=feed), output=output)
    assert sum("events/" in name for name in list_data_files(output)) == 3


def test_deduplication_across_large_batches_is_null_safe(spark, tmp_path, output):
    edge_cases = [
        view(2, post_id=None),
        view(2, action=None),
        view(2, action=""),
        view(3, action="View"),
    ]
    data_dir = write_tables(
        tmp_path, feed_actions=[*HIGH_VOLUME_EVENTS, *edge_cases, *edge_cases]
    )
    append_file(
        data_dir,
        "feed_actions",
        [*HIGH_VOLUME_EVENTS, *edge_cases, *(like(4, post_id=n) for n in range(2500))],
    )
    append_file(data_dir, "feed_actions", [*edge_cases, like(4)])
    daily_kpis_df = stream_feed_kpis(spark, data_dir, files_per_batch=1, output=output)
    assert collect_sorted_rows(daily_kpis_df, "dau", "events", "views", "likes") == [
        (4, 5004, 2501, 2500)
    ]
