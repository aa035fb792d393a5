"""Test the daily load and both reports against hand-computed results for four users on one day."""

from datetime import date, datetime, timedelta

import pytest

from feedlens.periods import Period
from feedlens.plans import reports, slices
from feedlens.sinks.tables import Table
from feedlens.sources.schemas import MEASURES
from tests.datasets import (
    YESTERDAY_NOON,
    make_feed_events,
    append_file,
    message,
    view,
    write_tables,
)
from tests.support import list_data_files, collect_sorted_rows, collect_single_row

YESTERDAY = YESTERDAY_NOON.date()
SLICE_COLUMNS = ("dimension", "dimension_value", *MEASURES)
USERS = {
    1: ({"gender": 0, "age": 20, "os": "iOS", "source": "ads"}, 4, 1, [2, 2, 9]),
    2: ({"gender": 1, "age": 20, "os": "Android", "source": "organic"}, 2, 0, [1]),
    3: ({"gender": 1, "age": 30, "os": "Android", "source": "ads"}, 0, 0, [1]),
    4: ({"gender": 1, "age": 30, "os": "iOS", "source": "organic"}, 3, 2, []),
}
EXPECTED_SLICES = [
    ("age", "20", 6, 1, 4, 3, 4, 3),
    ("age", "30", 3, 2, 0, 0, 0, 0),
    ("gender", "0", 4, 1, 3, 2, 2, 2),
    ("gender", "1", 5, 2, 1, 1, 2, 1),
    ("os", "Android", 2, 0, 1, 1, 2, 1),
    ("os", "iOS", 7, 3, 3, 2, 2, 2),
]


@pytest.fixture
def day_dir(tmp_path):
    feed, messages = [], []
    for user, (profile, views, likes, receivers) in USERS.items():
        feed += make_feed_events(user, views, likes, **profile)
        messages += [message(user, receiver, **profile) for receiver in receivers]
    return write_tables(tmp_path / "data", feed_actions=feed, message_actions=messages)


def test_daily_slices_exclude_unmatched_users(spark, day_dir):
    assert (
        collect_sorted_rows(slices.daily_slices(spark, day_dir), *SLICE_COLUMNS)
        == EXPECTED_SLICES
    )


def test_dimension_slice_includes_unmatched_users(spark, day_dir):
    by_os_df = slices.dimension_slice(spark, day_dir).filter("dimension = 'os'")
    assert collect_sorted_rows(by_os_df, *SLICE_COLUMNS) == [
        ("os", None, 0, 0, 0, 0, 1, 1),
        ("os", "Android", 2, 0, 2, 2, 2, 1),
        ("os", "iOS", 7, 3, 3, 2, 2, 2),
    ]


def test_reload_removes_duplicates_without_rewriting_other_partitions(
    spark, day_dir, output
):
    append_file(day_dir, "feed_actions", [view(1, datetime(2022, 7, 1))])
    slices.daily_slices(spark, day_dir, run_date=YESTERDAY, output=output)
    previous_day_files = list_data_files(output)
    slices.daily_slices(spark, day_dir, output=output)
    duplicated_df = slices.daily_slices(spark, day_dir, append=True, output=output)
    assert collect_sorted_rows(duplicated_df, *SLICE_COLUMNS) == sorted(
        EXPECTED_SLICES * 2
    )
    assert (
        collect_sorted_rows(
            slices.daily_slices(spark, day_dir, output=output), *SLICE_COLUMNS
        )
        == EXPECTED_SLICES
    )
    assert previous_day_files and previous_day_files < list_data_files(output)


def test_new_partitions_are_visible_in_catalog_table(spark, day_dir, output):
    options = {"catalog_name": "default.loaded_slices", "output": f"{output} of 'x'"}
    for run_date, expected in ((YESTERDAY, []), (date(2022, 7, 3), EXPECTED_SLICES)):
        slices.daily_slices(spark, day_dir, run_date=run_date, **options)
        assert (
            collect_sorted_rows(
                spark.sql("SELECT * FROM loaded_slices"), *SLICE_COLUMNS
            )
            == expected
        )


def test_slices_from_stored_profiles_match_full_recompute(spark, day_dir, output):
    slices.daily_slices(spark, day_dir, remember_profiles=True, output=output)
    old_profile_event = message(1, 2, datetime(2020, 1, 1), age=18)
    append_file(day_dir, "message_actions", [message(1, 2), old_profile_event])
    incremental_df = slices.daily_slices(
        spark, day_dir, remember_profiles=True, output=output
    )
    assert collect_sorted_rows(incremental_df, *SLICE_COLUMNS) == collect_sorted_rows(
        slices.daily_slices(spark, day_dir), *SLICE_COLUMNS
    )
    assert collect_sorted_rows(incremental_df, *SLICE_COLUMNS) != EXPECTED_SLICES


def test_backfill_clears_partitions_with_no_source_events(
    spark, day_dir, empty_dir, output
):
    slices.daily_slices(spark, day_dir, output=output)
    period = Period.of_days(date(2022, 7, 1), YESTERDAY)
    assert slices.slices_backfill(
        spark, empty_dir, period=period, output=output
    ).isEmpty()


def test_upsert_copies_full_history_before_overwriting_partitions(
    spark, day_dir, output
):
    stale_row = {
        "dimension": "os",
        "dimension_value": "stale",
        **dict.fromkeys(MEASURES, 1),
    }
    days = [date(2022, 6, 1), date(2022, 7, 1), YESTERDAY]
    append_file(
        day_dir, "slice_history", [{**stale_row, "event_date": day} for day in days]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "replace_days", lambda *args: None)
        assert slices.slices_upsert(spark, day_dir, output=output).count() == 3
    stale_df = slices.slices_upsert(spark, day_dir, output=output).filter(
        "dimension_value = 'stale'"
    )
    assert collect_sorted_rows(stale_df, "event_date") == [(days[0],)]


def test_feed_report(spark, day_dir, output):
    report = collect_single_row(reports.feed_report(spark, day_dir, output=output))
    assert (
        report["text"]
        == "News feed on 2022-07-02\nDAU: 3\nViews: 9\nLikes: 3\nCTR: 0.33"
    )
    assert (
        collect_single_row(spark.read.parquet(f"{output}/outbox"))["text"]
        == report["text"]
    )
    chart = collect_sorted_rows(
        spark.read.parquet(f"{output}/feed_chart"), "metric", "value"
    )
    assert chart == [("ctr", 1 / 3), ("dau", 3), ("likes", 3), ("views", 9)]


def test_app_report(spark, day_dir, output):
    report = collect_single_row(reports.app_report(spark, day_dir, output=output))
    assert report.pop("day") == YESTERDAY
    assert (
        report.pop("text")
        == collect_single_row(spark.read.parquet(f"{output}/outbox"))["text"]
    )
    metrics = [3, 9, 3, 4, 0.306667, 3, 1.5, 1.333333]
    audience_counts = [1, 2, 2, 1, 2, 1]
    assert list(report.values()) == pytest.approx(metrics + audience_counts, abs=1e-6)
    assert spark.read.parquet(f"{output}/app_chart").count() == 6


def test_reports_handle_previous_day_without_events(spark, day_dir):
    run_date = YESTERDAY + timedelta(days=3)
    feed_report = collect_single_row(
        reports.feed_report(spark, day_dir, run_date=run_date).filter(
            "text IS NOT NULL"
        )
    )
    assert (
        feed_report["text"]
        == "News feed on 2022-07-04\nDAU: 0\nViews: 0\nLikes: 0\nCTR: n/a"
    )
    assert (
        collect_single_row(reports.app_report(spark, day_dir, run_date=run_date))["day"]
        == YESTERDAY
    )


def test_report_is_published_once_per_channel(spark, day_dir, output):
    reports.feed_report(spark, day_dir, channel="first", output=output)
    append_file(day_dir, "feed_actions", [view(5)])
    for channel in ("first", "second"):
        reports.feed_report(spark, day_dir, channel=channel, output=output)
    published = collect_sorted_rows(
        spark.read.parquet(f"{output}/outbox"), "channel", "text"
    )
    assert [(channel, text.splitlines()[1]) for channel, text in published] == [
        ("first", "DAU: 3"),
        ("second", "DAU: 4"),
    ]


def test_daily_run_retries_and_resumes(spark, day_dir, output, monkeypatch):
    original_report = reports.feed_report
    failures = iter(range(4))

    def flaky_report(*args, **kwargs):
        if next(failures, None) is not None:
            raise OSError("a storage failure made up for the test")
        return original_report(*args, **kwargs)

    def run():
        return reports.daily_run_resume(
            spark, day_dir, retries=2, retry_seconds=0, output=output
        )

    monkeypatch.setattr(reports, "feed_report", flaky_report)
    with pytest.raises(ExceptionGroup, match="gave up on feed_report"):
        run()
    completed_files = list_data_files(output)
    assert collect_sorted_rows(run(), "step", "attempts") == [
        ("app_report to team_reports", 1),
        ("daily_slices", 1),
        ("feed_report to team_reports", 2),
    ]
    assert completed_files < list_data_files(output)
    assert spark.read.parquet(f"{output}/outbox").count() == 2
