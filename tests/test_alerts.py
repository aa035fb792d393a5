from datetime import datetime

import pytest

from feedlens.operators.bands import BandRule, judged, with_bands
from feedlens.operators.frames import create_literal_df
from feedlens.operators.series import get_latest_points
from feedlens.periods import SLOT
from feedlens.plans import monitoring
from feedlens.plans.traffic import latest_point
from tests.datasets import make_feed_events, append_file, message, view, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    collect_single_row,
    get_reference_sql,
)

BASELINE_VALUES = [10, 12, 11, 13, 12, 14, 11, 12, 15, 13, 12]
START = datetime(2022, 7, 3, 15)
SPIKE_SLOT = START + len(BASELINE_VALUES) * SLOT


def make_series(spark, **metrics: list[float]):
    points = [
        (name, *point)
        for name, values in metrics.items()
        for point in enumerate(values)
    ]
    return create_literal_df(spark, points, "metric string, slot int, value double")


def write_traffic(base_dir, latest_events: list[dict]) -> str:
    baseline_events = [
        row
        for n, views in enumerate(BASELINE_VALUES)
        for row in make_feed_events(1, views, 0, START + n * SLOT)
    ]
    return write_tables(base_dir / "data", feed_actions=baseline_events + latest_events)


def test_centered_and_causal_bands_match_worked_example(spark):
    points_df = make_series(spark, views=[*BASELINE_VALUES, 40])
    initial_bands = [(5, 18.5), (6.25, 17.5), (16 / 3, 113 / 6), (5.5, 19)]
    centered = [(None, None)] * 4 + initial_bands + [(5.6, 19.1)] * 3 + [(5.75, 19.25)]
    causal = [(None, None)] * 7 + initial_bands + [(5.75, 19.25)]
    for is_centered, bands in ((True, centered), (False, causal)):
        actual = collect_sorted_rows(
            with_bands(points_df, centered=is_centered), "slot", "down", "up"
        )
        assert_rows_equal(actual, [(slot, *band) for slot, band in enumerate(bands)])


def test_alerts_only_when_value_is_strictly_outside_existing_band(spark):
    cases = {
        "above": ([*BASELINE_VALUES, 19.26], "spike"),
        "on_top": ([*BASELINE_VALUES, 19.25], None),
        "on_bottom": ([*BASELINE_VALUES, 5.75], None),
        "below": ([*BASELINE_VALUES, 5.74], "drop"),
        "too_short": ([1] * 6 + [99], None),
        "just_long_enough": ([1] * 7 + [2], "spike"),
        "constant": ([3] * 12, None),
    }
    points_df = make_series(
        spark, **{name: values for name, (values, _) in cases.items()}
    )
    directions = dict(
        collect_sorted_rows(get_latest_points(judged(points_df)), "metric", "direction")
    )
    assert directions == {name: direction for name, (_, direction) in cases.items()}


def test_increase_from_zero_alerts_with_null_ratio(spark):
    result = collect_single_row(
        get_latest_points(judged(make_series(spark, likes=[0] * 7 + [5])))
    )
    assert result["is_alert"] and result["ratio"] is None


@pytest.mark.parametrize("length", [4, 7])
def test_band_depends_only_on_lookback_window(spark, length):
    rule = BandRule(2, length)
    values = [n * n % 23 for n in range(30)]
    points_df = make_series(spark, whole=values, recent=values[-rule.memory - 1 :])
    full_band, recent_band = collect_sorted_rows(
        get_latest_points(judged(points_df, rule=rule)), "down", "up"
    )
    assert full_band == recent_band


def test_alert_is_published_once_with_chart(spark, tmp_path, output):
    data_dir = write_traffic(tmp_path, make_feed_events(1, 40, 0, SPIKE_SLOT))
    for slot_offset in (0, 1, 2):
        monitoring.monitor(
            spark, data_dir, run_time=SPIKE_SLOT + slot_offset * SLOT, output=output
        )
    assert collect_single_row(spark.read.parquet(f"{output}/outbox"))[
        "text"
    ].splitlines() == [
        "Alert: spike in views, 2022-07-03 17:45 UTC",
        "Value: 40.00",
        "Against the previous slot: 333.33%",
        "Expected range: 5.75 to 19.25",
    ]
    chart = collect_sorted_rows(
        spark.read.parquet(f"{output}/alert_charts"), "slot", "value"
    )
    assert [value for _, value in chart] == [*BASELINE_VALUES, 40]


@pytest.mark.parametrize("silent_slot", [None, 5])
def test_anomaly_lookback_spans_empty_slot(spark, tmp_path, silent_slot):
    lags = [lag for lag in range(30) if lag != silent_slot]
    timestamps = [
        SPIKE_SLOT - lag * SLOT for lag in lags for _ in range(lag * lag % 23 + 1)
    ]
    feed = [view(1, ts) for ts in timestamps]
    messages = [message(1, 2, ts) for ts in timestamps]
    data_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    assert_matches_sql(
        monitoring.detect_anomaly(spark, data_dir),
        get_reference_sql("detect_anomaly"),
        data_dir,
    )


def test_backfill_publishes_only_missed_alerts(spark, tmp_path, output):
    data_dir = write_traffic(
        tmp_path,
        make_feed_events(1, 40, 0, SPIKE_SLOT)
        + make_feed_events(1, 90, 0, SPIKE_SLOT + SLOT),
    )
    options = {"run_time": SPIKE_SLOT + 2 * SLOT, "output": output}
    monitoring.monitor(spark, data_dir, **options)
    outbox_df = monitoring.publish_missed_alerts(spark, data_dir, **options)
    assert collect_sorted_rows(outbox_df, "key", "as_of") == [
        ("views", SPIKE_SLOT),
        ("views", SPIKE_SLOT + SLOT),
    ]


def test_total_outage_is_detected_only_with_gap_filling(spark, tmp_path):
    data_dir = write_traffic(tmp_path, [])
    assert monitoring.detect_anomaly(spark, data_dir).filter("is_alert").isEmpty()
    gap_alerts_df = get_latest_points(
        monitoring.monitor_gap_filled(spark, data_dir)
    ).filter("is_alert AND is_gap")
    assert collect_sorted_rows(gap_alerts_df, "metric") == [("feed_users",), ("views",)]


def test_breakdown_attributes_spike_to_segment(spark, tmp_path):
    spike_events = make_feed_events(
        1, BASELINE_VALUES[-1], 0, SPIKE_SLOT
    ) + make_feed_events(1, 28, 0, SPIKE_SLOT, os="Android")
    by_os_df = monitoring.alert_breakdown(
        spark, write_traffic(tmp_path, spike_events)
    ).filter("dimension = 'os'")
    assert collect_sorted_rows(by_os_df, "dimension_value", "share") == [
        ("Android", 1),
        ("iOS", 0),
    ]


def test_monitor_evaluates_selected_metrics_using_only_their_log(spark, tmp_path):
    append_file(tmp_path, "feed_actions", make_feed_events(1, 3, 2, SPIKE_SLOT))
    result_df = monitoring.monitor(spark, tmp_path, metrics=("likes", "feed_users"))
    assert collect_sorted_rows(result_df, "metric", "value") == [
        ("feed_users", 1),
        ("likes", 2),
    ]
    with pytest.raises(ValueError, match="shares"):
        monitoring.monitor(spark, tmp_path, metrics=("likes", "shares"))


def test_latest_point_ignores_future_dated_events(spark, tmp_path):
    future_event = view(2, datetime(2030, 1, 1), ingested_at=SPIKE_SLOT)
    data_dir = write_tables(
        tmp_path,
        feed_actions=[view(1, SPIKE_SLOT - SLOT), view(1, SPIKE_SLOT), future_event],
    )
    points_df = latest_point(spark, data_dir).filter("metric = 'views'")
    assert collect_sorted_rows(points_df, "slot", "value") == [(SPIKE_SLOT, 1)]
