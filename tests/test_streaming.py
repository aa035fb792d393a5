import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens.periods import SLOT
from feedlens.plans import ingest, live
from feedlens.plans.catalog import JOBS
from feedlens.sinks.outbox import Outbox
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import RewrittenLog
from feedlens.streaming.closing import ClosedSlotStore
from tests.datasets import (
    make_edge_case_tables,
    make_feed_events,
    append_file,
    view,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    list_data_files,
    run_selected_jobs,
    collect_sorted_rows,
    session_with,
    get_reference_sql,
)

STREAMING_JOBS = [name for name, job in JOBS.items() if job.__module__ == live.__name__]
JUNE = datetime(2022, 6, 20)
NOON = datetime(2022, 7, 2, 12)
# The logs advance at different rates, and batch boundaries fall inside high-traffic slots.
BATCH_CUTOFFS = {
    "feed_actions": [datetime(2022, 6, 14, 17, 15, 30), datetime(2022, 7, 2, 17, 31)],
    "message_actions": [datetime(2022, 7, 1, 17, 0, 30), datetime(2022, 7, 2, 0, 0, 1)],
}


@pytest.fixture(scope="module")
def spark(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


def delete_last_commits(output: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in output.glob("progress/*/*/commits"):
        batch_ids = [int(path.name) for path in commits_dir.glob("[0-9]*")]
        for path in commits_dir.glob(f"*{max(batch_ids)}*") if batch_ids else ():
            path.unlink()


@pytest.fixture(scope="module")
def in_three_runs(request, spark, tmp_path_factory):
    tables = make_edge_case_tables(seed=2)
    folder = tmp_path_factory.mktemp("streams")

    def check_job(job):
        data = write_tables(folder / job / "data")
        output = folder / job / "output"
        for run in range(3):
            for log, cutoffs in BATCH_CUTOFFS.items():
                start, end = list(pairwise([datetime.min, *cutoffs, datetime.max]))[run]
                append_file(
                    data,
                    log,
                    [r for r in tables[log] if start <= r["ingested_at"] < end],
                )
            if run == 2:
                delete_last_commits(output)
            result_df = JOBS[job](spark, data, output=output)
            assert_matches_sql(result_df, get_reference_sql(job), data)
        if "is_alert" in result_df.columns:
            published = collect_sorted_rows(
                spark.read.parquet(str(output / "outbox")), "key", "as_of"
            )
            assert published and published == collect_sorted_rows(
                result_df.filter("is_alert"), "metric", "slot"
            )

    return run_selected_jobs(request, check_job)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_results_are_unaffected_by_batch_boundaries_restarts_and_replays(
    in_three_runs, job
):
    in_three_runs[job].result()


def test_slot_closes_exactly_at_end_of_grace_period(spark, tmp_path, output):
    microsecond = timedelta(microseconds=1)
    close_time = NOON + 2 * SLOT
    early_event = view(2, NOON, ingested_at=NOON - microsecond)
    late_event = view(3, NOON, ingested_at=close_time)
    on_time_event = view(1, NOON, ingested_at=close_time - microsecond)
    data = write_tables(
        tmp_path,
        feed_actions=[early_event, on_time_event, view(4, close_time - microsecond)],
    )
    assert live.stream_feed_slots(spark, data, output=output).isEmpty()

    append_file(data, "feed_actions", [late_event, view(5, close_time)])
    closed_slots_df = live.stream_feed_slots(spark, data, output=output)
    assert collect_sorted_rows(closed_slots_df, "hm", "feed_users") == [("12:00", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/feed_rows_set_aside"), "user_id"
    ) == [(2,), (3,)]


def test_restart_emits_slots_closed_by_last_batch(spark, tmp_path, output):
    data = write_tables(
        tmp_path, feed_actions=[view(1, NOON), view(1, NOON + 2 * SLOT)]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClosedSlotStore, "close", lambda store: None)
        assert live.stream_feed_slots(spark, data, output=output).isEmpty()
    for _ in range(2):
        assert collect_sorted_rows(
            live.stream_feed_slots(spark, data, output=output), "slot"
        ) == [(NOON,)]


def test_file_arriving_after_slot_closes_is_quarantined(spark, tmp_path, output):
    data = write_tables(
        tmp_path, feed_actions=[view(1, NOON), view(1, NOON + 2 * SLOT)]
    )
    live.stream_feed_slots(spark, data, output=output)
    append_file(data, "feed_actions", [view(2, NOON)] * 2)
    os.utime(max(Path(data).glob("feed_actions.parquet/*")), (1e9, 1e9))
    assert collect_sorted_rows(
        live.stream_feed_slots(spark, data, output=output), "views"
    ) == [(1,)]
    quarantine_df = spark.read.parquet(f"{output}/feed_rows_set_aside")
    assert (
        collect_sorted_rows(quarantine_df, "user_id", "reason")
        == [(2, "slot_closed")] * 2
    )


@pytest.fixture(scope="module")
def newest_file_first(request, spark, tmp_path_factory):
    tables = make_edge_case_tables(seed=4, events=1500)
    data = tmp_path_factory.mktemp("backlog")
    for log in BATCH_CUTOFFS:
        for days in ((2, 3), (30, 1), (14, 15)):
            append_file(
                data, log, [row for row in tables[log] if row["time"].day in days]
            )
    for name in set(tables) - set(BATCH_CUTOFFS):
        append_file(data, name, [])

    def check_job(job):
        assert_matches_sql(
            JOBS[job](spark, data, files_per_batch=1), get_reference_sql(job), data
        )

    return run_selected_jobs(request, check_job)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_out_of_order_backlog_loses_no_rows_in_small_batches(newest_file_first, job):
    newest_file_first[job].result()


@pytest.mark.parametrize("job", sorted(set(STREAMING_JOBS) - {"stream_feed_kpis"}))
def test_stream_rejects_source_rewritten_by_batch_loads(spark, tmp_path, job):
    for log in BATCH_CUTOFFS:
        OutputFolder(spark, tmp_path).table(f"{log}.parquet", "time timestamp")
    with pytest.raises(RewrittenLog):
        JOBS[job](spark, tmp_path)


def test_reload_does_not_double_count_distinct_events(spark, tmp_path, output):
    data = write_tables(tmp_path, feed_actions=[view(1), view(2)])
    loaded_dir = tmp_path / "loaded"
    for _ in range(2):
        ingest.feed_log_load(spark, data, output=loaded_dir)
        assert collect_sorted_rows(
            live.stream_feed_kpis(spark, loaded_dir, output=output), "views"
        ) == [(2,)]
    with pytest.raises(RewrittenLog):
        live.stream_user_ctr(spark, loaded_dir)


@pytest.fixture(scope="module")
def rows_written_for_one_event(request, spark, tmp_path_factory):
    def count_rows_written(job):
        folder = root / job
        data = write_tables(
            folder / "data", feed_actions=[view(n, JUNE) for n in range(5000)]
        )
        JOBS[job](spark, data, output=folder / "output")
        files_before = list_data_files(folder / "output")
        append_file(data, "feed_actions", [view(7, JUNE + SLOT, ingested_at=NOON)])
        assert_matches_sql(
            JOBS[job](spark, data, output=folder / "output"),
            get_reference_sql(job),
            data,
        )
        new_files = list_data_files(folder / "output") - files_before
        return sum(
            pq.read_metadata(folder / "output" / name).num_rows for name in new_files
        )

    root = tmp_path_factory.mktemp("increments")
    return run_selected_jobs(request, count_rows_written)


@pytest.mark.parametrize(
    "job",
    ["stream_user_ctr", "stream_user_day", "stream_feed_kpis", "user_profile_upsert"],
)
def test_small_batch_avoids_full_table_rewrite(rows_written_for_one_event, job):
    assert 1 <= rows_written_for_one_event[job].result() <= 3


def test_restart_recovers_from_incomplete_first_offset_write(spark, tmp_path, output):
    data = write_tables(tmp_path, feed_actions=[view(1)])
    live.stream_user_ctr(spark, data, output=output)
    delete_last_commits(Path(output))
    (offset_file,) = Path(output).glob("progress/*/*/offsets/0")
    offset_file.rename(offset_file.with_name(".0.half-written.tmp"))
    assert collect_sorted_rows(
        live.stream_user_ctr(spark, data, output=output), "views"
    ) == [(1,)]


def test_backlog_can_be_processed_one_file_per_batch(spark, tmp_path, output):
    data = write_tables(tmp_path, feed_actions=[view(1), view(2)])
    append_file(data, "feed_actions", [view(2), view(3)])
    daily_kpis_df = live.stream_feed_kpis(spark, data, files_per_batch=1, output=output)
    assert collect_sorted_rows(daily_kpis_df, "dau", "events") == [(3, 3)]
    assert any(Path(output).glob("progress/feed_kpis/*/commits/1"))


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path, output):
    old_event_time = NOON - timedelta(days=400)
    data = write_tables(tmp_path, feed_actions=[view(1, old_event_time), view(1, NOON)])
    live.stream_user_day(spark, data, output=output)
    files_before = list_data_files(output)
    append_file(data, "feed_actions", [view(1, old_event_time, ingested_at=NOON)])
    user_days_df = live.stream_user_day(spark, data, output=output)
    assert collect_sorted_rows(user_days_df, "event_date", "views") == [
        (old_event_time.date(), 2),
        (NOON.date(), 1),
    ]
    assert all(
        str(old_event_time.date()) in name
        for name in files_before ^ list_data_files(output)
    )


def test_running_job_alerts_on_newly_arrived_files(spark, tmp_path, output):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 180
        while not condition():
            assert not job_future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    outbox_table = Outbox(OutputFolder(spark, output), "team_alerts").messages
    data = write_tables(
        tmp_path, feed_actions=[view(1, NOON + n * SLOT) for n in range(8)]
    )
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            live.stream_alerts, spark, data, every="1 second", output=output
        )
        try:
            wait_until(lambda: any(Path(output).glob("progress/verdicts/*/commits/0")))
            spike = make_feed_events(1, 50, 0, NOON + 8 * SLOT)
            append_file(data, "feed_actions", [*spike, view(1, NOON + 10 * SLOT)])
            wait_until(lambda: outbox_table.read().count())
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert collect_sorted_rows(outbox_table.read(), "key", "as_of") == [
        ("views", NOON + 8 * SLOT)
    ]
