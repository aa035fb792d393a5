"""Traffic per 15-minute slot: the time series used for alerting, and related diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens.operators import series, slots
from feedlens.operators.bands import DEFAULT_RULE
from feedlens.operators.frames import unpivot_metrics, union_by_name
from feedlens.operators.kpis import with_log_name
from feedlens.operators.series import METRIC_KEY
from feedlens.operators.validation import VALID_TIME_RANGE
from feedlens.periods import ALL_TIME, Period, floor_to_slot
from feedlens.plans.defaults import RUN_TIME
from feedlens.plans.inputs import read_events
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed, read_messages, read_table

_LOG_METRICS = {
    "feed_actions": (slots.FEED_METRICS, slots.count_feed_slots),
    "message_actions": (slots.MESSAGE_METRICS, slots.count_message_slots),
}


def _save_series(folder: OutputFolder, name: str, counts: DataFrame) -> DataFrame:
    return folder.save(name, slots.with_slot_labels(counts).orderBy("slot"))


def feed_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Save feed user, view and like counts for each closed 15-minute slot, sorted by time."""
    counts = slots.count_feed_slots(
        read_feed(spark, data_dir, Period(end=floor_to_slot(run_time)))
    )
    return _save_series(OutputFolder(spark, output), "feed_slots", counts)


def message_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Save sender and message counts for each closed 15-minute slot, sorted by time."""
    messages = read_messages(spark, data_dir, Period(end=floor_to_slot(run_time)))
    counts = slots.count_message_slots(messages)
    return _save_series(OutputFolder(spark, output), "message_slots", counts)


def metric_series(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    metrics: tuple[str, ...] = slots.METRICS,
) -> DataFrame:
    """Return the monitored metrics per slot in long format, reading only the logs they need."""
    if not metrics or not set(metrics) <= set(slots.METRICS):
        raise ValueError(f"metrics must be some of {slots.METRICS}, got {metrics}")
    return union_by_name(
        *(
            unpivot_metrics(
                count_slots(read_table(spark, data_dir, log, period)),
                ["slot"],
                selected,
            )
            for log, (log_metrics, count_slots) in _LOG_METRICS.items()
            if (selected := [name for name in log_metrics if name in metrics])
        )
    )


def previous_value(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compare each point of the monitored metrics with the previous point."""
    return series.with_previous(metric_series(spark, data_dir, period=period))


def rolling_quantile(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    share: float = 0.5,
    length: int = DEFAULT_RULE.length,
) -> DataFrame:
    """Add a rolling quantile of the preceding points as a baseline that is robust to spikes."""
    points = metric_series(spark, data_dir, period=period)
    return series.with_rolling_quantiles(points, METRIC_KEY, length, baseline=share)


def centered_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    length: int = DEFAULT_RULE.length,
) -> DataFrame:
    """Add a centered moving average to each metric series as a trend line for charts."""
    trend = series.moving_mean("value", METRIC_KEY, length, centered=True)
    return metric_series(spark, data_dir, period=period).withColumn("trend", trend)


def latest_point(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return each metric's latest point, even if its slot is still open, to show data freshness.

    Rows with an event time after their ingestion time are caused by clock skew and are ignored.
    """
    is_not_future = col("time") <= col("ingested_at")
    points = []
    for log, (metrics, count_slots) in _LOG_METRICS.items():
        events = read_table(spark, data_dir, log, period).filter(is_not_future)
        (max_time,) = events.agg(F.max("time")).toArrow()[0].to_pylist()
        last_slot = read_table(
            spark, data_dir, log, Period(max_time and floor_to_slot(max_time))
        )
        counts = count_slots(last_slot.filter(is_not_future & period.contains("time")))
        points.append(unpivot_metrics(counts, ["slot"], metrics))
    return union_by_name(*points)


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a log has no events, which the band rule alone cannot detect."""
    events = read_events(spark, data_dir, VALID_TIME_RANGE)
    return with_log_name(slots.find_gaps(events, ["is_message"]))


def arrival_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = VALID_TIME_RANGE,
    minutes: tuple[int, ...] = (0, 1, 5, 15, 60, 360, 1440),
) -> DataFrame:
    """Measure each log's completeness ``minutes`` after a slot closes, to tune allowed lateness."""
    events = read_events(spark, data_dir, period)
    return with_log_name(slots.compute_completeness(events, ["is_message"], minutes))
