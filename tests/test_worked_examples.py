"""Check the more complex jobs against hand-computed results on small synthetic datasets."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens.periods import DAY, SLOT
from feedlens.plans.catalog import JOBS
from tests.datasets import (
    AA_NOON,
    AB_NOON,
    YESTERDAY_NOON,
    make_feed_events,
    append_file,
    make_extract,
    like,
    message,
    view,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    session_with,
    collect_single_row,
)

NOON = YESTERDAY_NOON
MINUTE = timedelta(minutes=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def job_run(
    run_id: int, job: str, scheduled_at: datetime, started_at: datetime, channel="team"
) -> dict:
    row = {
        "run_id": run_id,
        "job": job,
        "scheduled_at": scheduled_at,
        "started_at": started_at,
    }
    return {**row, "attempt": 1, "channel": channel}


def test_merged_user_day_pairs_every_attribute_set(run):
    result_df = run(
        "merged_user_day",
        feed_actions=[view(1), like(1), view(1, os=None), view(3)],
        message_actions=[
            *(message(1, receiver, os="Android") for receiver in (2, 2, None)),
            message(1, 2, NOON - 9 * DAY),
            message(2, 1),
            message(3, 1),
        ],
    )
    assert collect_sorted_rows(result_df.drop("event_date", "gender", "age")) == [
        (1, "Android", 1, 0, 2, 1, 2, 2),
        (1, "iOS", 1, 0, 2, 1, 2, 2),
        (1, "iOS", 1, 1, 2, 1, 2, 2),
        (1, "iOS", 1, 1, 2, 1, 2, 2),
        (2, "iOS", 0, 0, 1, 1, 2, 1),
        (3, "iOS", 1, 0, 0, 0, 0, 0),
    ]


def test_app_user_day_rounds_half_to_even_and_excludes_message_only_users(run):
    result_df = run(
        "app_user_day",
        feed_actions=[
            *make_feed_events(1, 8, 1),
            view(1, post_id=None),
            like(2),
            view(4, NOON - 7 * DAY),
        ],
        message_actions=[
            message(1, 2),
            message(1, None),
            message(1, 2, os=None),
            message(3, 1),
        ],
    )
    assert set(collect_sorted_rows(result_df, "day", "month")) == {
        (date(2022, 7, 2), date(2022, 7, 1))
    }
    measures = ["views", "likes", "ctr", "views_per_user", "likes_per_user", "messages"]
    assert collect_sorted_rows(result_df, "user_id", *measures) == [
        (1, 8, 1, 0.12, 9, 1, 1),
        (1, 8, 1, 0.12, 9, 1, 2),
        (2, 0, 1, None, None, 1, 0),
    ]


def test_replay_uses_only_rows_ingested_by_run_start(run):
    last_slot = NOON + 7 * SLOT
    scheduled_at = NOON + 8 * SLOT
    baseline_events = [
        row for n in range(7) for row in make_feed_events(1, n + 1, 0, NOON + n * SLOT)
    ]
    late_events = make_feed_events(
        1, 20, 0, last_slot, ingested_at=scheduled_at + MINUTE
    )
    result_df = run(
        "monitor_replay",
        feed_actions=[*baseline_events, view(1, last_slot), *late_events],
        job_runs=[
            job_run(1, "monitor", last_slot, last_slot),
            job_run(2, "monitor", scheduled_at, scheduled_at),
            job_run(3, "monitor", scheduled_at, scheduled_at + MINUTE),
            job_run(4, "Monitor", scheduled_at, scheduled_at),
        ],
    )
    # For 1 to 7, Q1 = 2.5 and Q3 = 5.5, so IQR = 3. The bounds are Q1 - 4 * IQR and Q3 + 4 * IQR.
    assert collect_sorted_rows(result_df.filter("metric = 'views'").drop("metric")) == [
        (1, last_slot - SLOT, 7, None, None, False),
        (2, last_slot, 1, -9.5, 17.5, False),
        (3, last_slot, 21, -9.5, 17.5, True),
    ]


def test_report_outbox_uses_first_attempt_per_channel(run):
    scheduled_at = datetime(2022, 7, 3, 11)
    result_df = run(
        "feed_report_outbox",
        feed_actions=[
            *make_feed_events(1, 4, 1),
            view(2, ingested_at=scheduled_at + MINUTE),
            view(3, scheduled_at),
        ],
        job_runs=[
            job_run(1, "feed_report", scheduled_at, scheduled_at + MINUTE),
            job_run(3, "feed_report", scheduled_at, scheduled_at),
            job_run(2, "feed_report", scheduled_at, scheduled_at),
            job_run(4, "feed_report", scheduled_at, scheduled_at + MINUTE, "Team"),
            job_run(5, "feed_report", scheduled_at, scheduled_at, None),
            job_run(6, "feed_report", scheduled_at - DAY, scheduled_at),
        ],
    )
    assert collect_sorted_rows(result_df.drop("as_of", "text")) == [
        ("Team", 4, 1, date(2022, 7, 2), 2, 5, 1, 0.2),
        ("team", 2, 3, date(2022, 7, 2), 1, 4, 1, 0.25),
        ("team", 6, 1, date(2022, 7, 1), 0, 0, 0, None),
    ]


def test_spillover_uses_group_assignments_as_of_message_time(run):
    later = NOON + 10 * MINUTE
    exposures = [
        (1, NOON, 1),
        (1, later, 0),
        (1, later, 2),
        (2, NOON, 3),
        (2, later, None),
    ]
    result_df = run(
        "group_message_spillover",
        feed_actions=[
            view(user, time, exp_group=group) for user, time, group in exposures
        ],
        message_actions=[
            message(1, 2, NOON - MINUTE),
            message(1, 2, later - MINUTE),
            *(message(1, receiver, later) for receiver in (2, 2, 1, 9, None)),
        ],
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, 1, 1, 1, 1, 1.0),
        (1, 3, 1, 1, 1, 1, 1.0),
        (2, None, 1, 1, 1, 1, 0.25),
        (2, 2, 1, 1, 1, 1, 0.25),
        (2, 3, 2, 1, 1, 1, 0.5),
    ]


def test_crossovers_break_timestamp_ties_by_group(run):
    history = [(0, 2), (1, 2), (2, 3), (2, 1), (2, 1), (3, None), (2000, 2)]
    feed = [
        view(1, NOON + minutes * MINUTE, exp_group=group) for minutes, group in history
    ]
    result_df = run(
        "group_crossover_users", feed_actions=[*feed, view(2), view(2, exp_group=None)]
    )
    assert collect_sorted_rows(result_df) == [(1, 3, 2, 2, 3, NOON + 2 * MINUTE)]


def test_cube_counts_distinct_users_per_cell(run):
    result_df = run(
        "slice_cube",
        feed_actions=[view(1), like(1, os=None)],
        message_actions=[message(2, 9), message(2, 9, os=None), message(1, None)],
    )
    assert result_df.count() == 12
    assert collect_sorted_rows(
        result_df.filter("dimensions IN ('all', 'os', 'gender,age')").drop("event_date")
    ) == [
        ("all", None, None, None, 2, 1, 1, 3, 1),
        ("gender,age", None, 0, 20, 2, 1, 1, 3, 1),
        ("os", None, None, None, 2, 0, 1, 1, 1),
        ("os", "iOS", None, None, 2, 1, 0, 2, 1),
    ]


def test_weekly_active_users_span_seven_calendar_days(run):
    users_by_day = {1: [1, 2], 7: [2, 3], 8: [3]}
    feed = [
        view(user, datetime(2022, 6, day))
        for day, users in users_by_day.items()
        for user in users
    ]
    result_df = run(
        "feed_kpi_trend", feed_actions=[*feed, like(4, datetime(2022, 6, 9))]
    )
    assert collect_sorted_rows(result_df) == [
        (date(2022, 6, 1), 2, 2, 0, 0.0, 2, None),
        (date(2022, 6, 7), 2, 2, 0, 0.0, 3, None),
        (date(2022, 6, 8), 1, 1, 0, 0.0, 2, 0.5),
        (date(2022, 6, 9), 1, 0, 1, None, 3, None),
    ]


def test_attribute_conflicts_treat_null_as_distinct_value(run):
    result_df = run(
        "attribute_conflicts",
        feed_actions=[view(1), view(1), view(1, os=None), view(2)],
        message_actions=[message(1, 2, NOON + DAY, age=21, os="ios")],
    )
    assert collect_sorted_rows(result_df) == [
        (1, "age", 2, False, 1, 0),
        (1, "os", 3, True, 2, 1),
    ]


def test_pre_period_adjustment_removes_explained_variance(run):
    group_and_likes_by_user = {1: (1, 1, 2), 2: (1, 3, 4), 3: (2, 1, 3), 4: (2, 3, 9)}
    feed = make_feed_events(5, 10, 6, AB_NOON, exp_group=2)
    for user, (
        group,
        pre_period_likes,
        experiment_likes,
    ) in group_and_likes_by_user.items():
        feed += make_feed_events(user, 10, pre_period_likes, AA_NOON, exp_group=None)
        feed += make_feed_events(user, 10, experiment_likes, AB_NOON, exp_group=group)
    result_df = run("ab_pre_period_adjusted", feed_actions=feed)
    # With slope 2 and pre-period mean 0.2, the adjusted arms are (0.4, 0.2) and (0.5, 0.7, 0.6).
    expected = [
        ("raw", 2, 2, 3, 0.3, 0.6, -0.3 / math.sqrt(0.02 / 2 + 0.09 / 3)),
        ("adjusted", 2, 2, 3, 0.3, 0.6, -0.3 / math.sqrt(0.02 / 2 + 0.01 / 3)),
    ]
    assert_rows_equal(collect_sorted_rows(result_df.drop("p_value")), expected)


def test_guardrail_counts_users_without_messages_as_zero(run):
    date_range = {"start_date": NOON.date(), "end_date": NOON.date()}
    result_df = run(
        "messaging_guardrail",
        experiments=[
            {"experiment_id": 1, "kind": "ab", "group_a": 1, "group_b": 2, **date_range}
        ],
        feed_actions=[view(1), view(2), view(3, exp_group=2), view(4, exp_group=2)],
        message_actions=[
            *(message(1, receiver) for receiver in (3, 3, 3, 9, None)),
            message(9, 4),
            message(2, 1, NOON + DAY),
        ],
    )
    expected = [
        ("messages_received", 2, 2, 0.0, 2.0, -2.0),
        ("messages_sent", 2, 2, 2.0, 0.0, 1.0),
        ("users_sent", 2, 2, 1.0, 0.0, 1.0),
    ]
    assert_rows_equal(
        collect_sorted_rows(result_df.drop("experiment_id", "p_value")), expected
    )


def test_extract_audit_assigns_first_matching_status(run):
    header = "time\tuser_id\r\n"
    valid_body = f"{header}a\tb\n\n"
    bodies = [
        None,
        "",
        "Error 503\nretry",
        f"{header}a",
        f"{header}a\n",
        header,
        valid_body,
        valid_body,
    ]
    result_df = run(
        "extract_audit",
        feed_extracts=[
            make_extract(extract_id, body) for extract_id, body in enumerate(bodies)
        ],
        message_extracts=[make_extract(9, valid_body)],
    )
    assert collect_sorted_rows(result_df) == [
        ("feed", 0, 0, 0, "empty", None),
        ("feed", 1, 0, 0, "empty", None),
        ("feed", 2, 1, 0, "no_header", None),
        ("feed", 3, 1, 1, "cut_off", None),
        ("feed", 4, 1, 1, "ragged", None),
        ("feed", 5, 0, 0, "no_rows", None),
        ("feed", 6, 1, 0, "ok", None),
        ("feed", 7, 1, 0, "ok", 6),
        ("messages", 9, 1, 0, "ok", None),
    ]


def test_slots_are_stored_in_order_across_files(spark, tmp_path, output):
    slots = [NOON + n * SLOT for n in range(40)]
    data = write_tables(
        tmp_path, feed_actions=[view(1, slot) for slot in reversed(slots)]
    )
    no_aqe_session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    JOBS["feed_slots"](no_aqe_session, data, output=output)
    files = sorted(Path(output).glob("feed_slots/part-*"))
    stored_slots = [
        slot.as_py() for file in files for slot in pq.read_table(file)["slot"]
    ]
    assert (
        len(files) > 1 and [slot.replace(tzinfo=None) for slot in stored_slots] == slots
    )


def make_single_day_effect(start: datetime, groups: tuple[int, int]) -> list[dict]:
    """Build one day of events with a clear effect, plus a future-dated event from clock skew."""
    feed = [view(99, start + 5 * DAY, ingested_at=start, exp_group=groups[0])]
    for user in range(12):
        feed += make_feed_events(
            user, 10, user % 3 + 2 * (user % 2), start, exp_group=groups[user % 2]
        )
    return feed


def test_early_stopping_is_not_evaluated_for_future_days(run):
    result_df = run(
        "ab_early_stopping",
        feed_actions=make_single_day_effect(datetime(2022, 6, 13), (1, 2)),
    )
    (_, p_value, may_stop), *future_rows = collect_sorted_rows(
        result_df, "through_date", "p_value", "may_stop"
    )
    assert p_value < 0.01 and may_stop is False
    assert [row[1:] for row in future_rows] == [(None, None)] * 6


def test_minimum_detectable_effect_omits_unobserved_durations(run):
    feed = make_single_day_effect(datetime(2022, 6, 6), (2, 3))
    assert (
        collect_sorted_rows(run("minimum_detectable_effect", feed_actions=feed), "days")
        == [(1,)] * 3
    )


def test_latest_day_is_determined_by_feed_log(run):
    feed = [view(1, NOON - 3 * DAY), view(2, NOON - 2 * DAY), view(3, NOON + DAY)]
    result_df = run(
        "latest_user_days", feed_actions=feed, message_actions=[message(2, 1)]
    )
    assert collect_sorted_rows(result_df, "day", "user_id", "messages") == [
        (date(2022, 6, 30), 2, 0)
    ]


def test_gap_of_exactly_30_minutes_does_not_split_session(run):
    start = datetime(2022, 7, 1, 23, 45)
    microsecond = timedelta(microseconds=1)
    middle = start + 30 * MINUTE
    end = start + 60 * MINUTE + microsecond
    result_df = run(
        "user_sessions",
        feed_actions=[
            view(1, datetime(1970, 1, 1)),
            view(1, start),
            like(1, end),
            like(1, end),
        ],
        message_actions=[message(1, 2, middle)],
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, start, middle, 2, 1, 0, 1),
        (1, 2, end, end, 2, 0, 2, 0),
    ]


def test_retention_has_row_for_every_day_since_cohort_start(run):
    cohort_start = NOON - 3 * DAY
    result_df = run(
        "retention_report",
        feed_actions=[
            view(1, cohort_start),
            view(2, cohort_start, source=None),
            view(3, source=None),
        ],
        message_actions=[
            message(2, 3, cohort_start),
            message(2, 3, NOON - DAY, source="organic"),
        ],
    )
    assert collect_sorted_rows(result_df) == [
        (cohort_start.date(), "ads", 0, 2, 2, 2, 1.0),
        (cohort_start.date(), "ads", 1, 2, 0, 1, 0.0),
        (cohort_start.date(), "ads", 2, 2, 1, 1, 0.5),
        (cohort_start.date(), "ads", 3, 2, 0, 0, 0.0),
        (NOON.date(), None, 0, 1, 1, 1, 1.0),
    ]


def test_reach_counts_distinct_viewers_per_post(spark, tmp_path, output):
    feed = [
        view(1, NOON - DAY),
        view(1),
        view(2),
        like(2),
        like(1, post_id=5),
        like(1, post_id=4),
    ]
    data = write_tables(tmp_path, feed_actions=feed)
    result_df = JOBS["post_report"](spark, data, leaders=2, output=output)
    assert collect_sorted_rows(result_df) == [
        (date(2022, 7, 1), 1, 1, 0, 0.0, 1, 1, 1, 1),
        (date(2022, 7, 2), 1, 2, 1, 0.5, 2, 1, 2, 1),
        (date(2022, 7, 2), 4, 0, 1, None, 0, 0, 0, 2),
        (date(2022, 7, 2), 5, 0, 1, None, 0, 0, 0, 3),
    ]
    assert collect_single_row(spark.read.parquet(f"{output}/outbox"))[
        "text"
    ].splitlines() == [
        "Leading posts on 2022-07-02",
        "1. Post 1: 2 views, 1 likes, CTR 0.50, reach 2",
        "2. Post 4: 0 views, 1 likes, CTR n/a, reach 0",
    ]


def test_incident_and_resolution_are_each_published_once(spark, tmp_path, output):
    def collect_incidents(*metrics: str) -> list[tuple]:
        return collect_sorted_rows(
            JOBS["alert_incidents"](spark, tmp_path, metrics=metrics, output=output)
        )

    first_slot, last_slot, resolved_at = (NOON + n * SLOT for n in (7, 9, 12))
    baseline_events = [view(1, NOON + n * SLOT) for n in range(7)]
    append_file(
        tmp_path,
        "feed_actions",
        [*baseline_events, *make_feed_events(1, 9, 1, first_slot), like(1, last_slot)],
    )
    assert collect_incidents("views", "likes") == [
        ("feed", first_slot, last_slot, 3, 1, "likes,views", None)
    ]
    append_file(tmp_path, "feed_actions", [view(1, resolved_at)])
    assert collect_incidents("views", "likes") == [
        ("feed", first_slot, last_slot, 3, 1, "likes,views", resolved_at)
    ]
    append_file(tmp_path, "message_actions", [message(1, 2)])
    assert (
        collect_incidents("messages") == []
        and spark.read.parquet(f"{output}/incidents").count() == 1
    )
    published = collect_sorted_rows(
        spark.read.parquet(f"{output}/outbox"), "kind", "as_of"
    )
    assert published == [("incident", first_slot), ("resolution", first_slot)]
