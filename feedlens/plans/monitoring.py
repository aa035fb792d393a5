"""Monitor five traffic metrics every 15 minutes, with jobs to tune and review the alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lag, when

from feedlens.functions.metrics import is_view
from feedlens.functions.times import event_date
from feedlens.lineage import materialize, materialize_and_measure
from feedlens.operators import slots
from feedlens.operators.bands import (
    DEFAULT_RULE,
    BandRule,
    alert_counts,
    judged,
    with_alert_text,
    with_bands,
)
from feedlens.operators.frames import unpivot_metrics
from feedlens.operators.incidents import (
    incidents,
    format_incident_opened,
    format_incident_resolved,
)
from feedlens.operators.kpis import with_log_name
from feedlens.operators.replay import (
    build_monitor_snapshots,
    get_snapshot_period,
    evaluate_alerts_as_of,
)
from feedlens.operators.series import METRIC_KEY, in_order, get_latest_points
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import ALERT_CHANNEL, RUN_TIME
from feedlens.plans.inputs import read_events
from feedlens.plans.traffic import metric_series
from feedlens.sinks.outbox import Outbox
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed, read_table

SEGMENT_DIMENSIONS = ("os", "country", "source")

_POINT = ("metric", "slot", "value", "down", "up")


def monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    metrics: tuple[str, ...] = slots.METRICS,
    rule: BandRule = DEFAULT_RULE,
    channel: str = ALERT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Evaluate each metric's latest closed slot, and publish a message and a chart for each alert.

    Alerts are deduplicated by metric and slot, so retries and later runs with the same latest slot
    do not republish them. Only the logs for the selected ``metrics`` are required.
    """
    folder = OutputFolder(spark, output)
    outbox = Outbox(folder, channel)
    period = Period.closed_slots_since_yesterday(run_time)
    series = materialize(metric_series(spark, data_dir, period=period, metrics=metrics))
    evaluated_points, stats = materialize_and_measure(
        with_alert_text(get_latest_points(judged(series, rule=rule))),
        alerted=collect_set(when(col("is_alert"), col("metric"))),
    )
    if stats["alerted"]:
        alert_series = series.filter(col("metric").isin(stats["alerted"]))
        alert_slot = (
            F.max("slot").over(Window.partitionBy("metric")).alias("alert_slot")
        )
        charts = with_bands(alert_series, rule=rule, centered=True).select(
            *_POINT, alert_slot
        )
        table = folder.table("alert_charts", charts.schema)
        table.append_new(charts, ["metric", "alert_slot", "slot"])
        outbox.publish_alerts(evaluated_points)
    return evaluated_points.select(*_POINT, "is_alert", "ratio", "text")


def detect_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    metrics: tuple[str, ...] = slots.METRICS,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Dry-run ``monitor``: return its results and supporting statistics without publishing."""
    period = Period.closed_slots_since_yesterday(run_time)
    series = metric_series(spark, data_dir, period=period, metrics=metrics)
    evaluated_points = get_latest_points(judged(series, rule=rule))
    return evaluated_points.select(
        *_POINT, "q25", "q75", "previous", "is_alert", "direction"
    )


def alert_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the alerts and their messages for all closed slots since yesterday."""
    period = Period.closed_slots_since_yesterday(run_time)
    return alert_history(spark, data_dir, period=period, rule=rule)


def publish_missed_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    rule: BandRule = DEFAULT_RULE,
    channel: str = ALERT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Backfill the outbox with alerts missed since yesterday, and return its messages.

    ``monitor`` evaluates only the latest slot, so a skipped run leaves its slot unchecked.
    """
    outbox = Outbox(OutputFolder(spark, output), channel)
    outbox.publish_alerts(alert_rows(spark, data_dir, run_time=run_time, rule=rule))
    return outbox.messages.read()


def iqr_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the series since yesterday with quartiles and centred bands, as in alert charts."""
    series = metric_series(
        spark, data_dir, period=Period.closed_slots_since_yesterday(run_time)
    )
    bands = with_bands(series, rule=rule, centered=True)
    return bands.select("metric", "slot", "value", "q25", "q75", "iqr", "down", "up")


def monitor_gap_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate every slot since yesterday, zero-filling gaps so that outages can trigger alerts."""
    period = Period.closed_slots_since_yesterday(run_time)
    series = slots.fill_gaps(metric_series(spark, data_dir, period=period), period)
    evaluated_points = judged(series, rule=rule)
    return evaluated_points.select(
        "metric", "slot", "value", "is_gap", "down", "up", "is_alert"
    )


def alert_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Backtest the alert rule without lookahead, returning every slot it would have flagged."""
    alerts = judged(metric_series(spark, data_dir, period=period), rule=rule).filter(
        "is_alert"
    )
    return with_alert_text(alerts).select(
        *_POINT, "direction", "ratio", "change", "text"
    )


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: tuple[str, ...] = slots.METRICS,
    rule: BandRule = DEFAULT_RULE,
    channel: str = ALERT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Group each log's consecutive alerting slots into incidents.

    Each incident's opening and resolution messages are published once. Only the logs for the
    selected ``metrics`` are read, and only their stored incidents are overwritten.
    """
    evaluated_points = judged(
        metric_series(spark, data_dir, metrics=metrics), rule=rule
    )
    is_message = col("metric").isin(*slots.MESSAGE_METRICS)
    incidents_df = incidents(
        with_log_name(evaluated_points.withColumn("is_message", is_message))
    )
    log_names = {
        "messages" if metric in slots.MESSAGE_METRICS else "feed" for metric in metrics
    }

    folder = OutputFolder(spark, output)
    table = folder.table("incidents", incidents_df.schema, "log")
    outbox = Outbox(folder, channel)
    table.replace_named(incidents_df, log_names)
    stored_df = table.read(log_names)
    for kind, text in (
        ("incident", format_incident_opened()),
        ("resolution", format_incident_resolved()),
    ):
        outbox.publish(
            stored_df.withColumn("text", text), kind, col("log"), col("first_slot")
        )
    return stored_df


def alert_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Break down each feed alert's change from the previous slot by OS, country and source."""
    feed = read_feed(spark, data_dir, period)
    alerts = (
        judged(
            unpivot_metrics(slots.count_feed_slots(feed), ["slot"], slots.FEED_METRICS),
            rule=rule,
        )
        .withColumn("previous_slot", lag("slot").over(in_order(METRIC_KEY)))
        .filter("is_alert")
    )
    return slots.compute_segment_contributions(feed, alerts, SEGMENT_DIMENSIONS)


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: tuple[int, ...] = (2, 3, 4, 5, 6),
    lengths: tuple[int, ...] = (5, 7, 9, 13),
) -> DataFrame:
    """Count the alerts that each combination of band width and history length would have raised."""
    return alert_counts(metric_series(spark, data_dir), METRIC_KEY, widths, lengths)


def monitor_replay(
    spark: SparkSession, data_dir: str, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Replay each monitor run in ``job_runs`` using only the rows ingested by its start time."""
    runs = read_table(spark, data_dir, "job_runs").filter(col("job") == "monitor")
    snapshots = build_monitor_snapshots(runs)
    events = read_events(spark, data_dir, get_snapshot_period(snapshots))
    return evaluate_alerts_as_of(events, snapshots, rule).select(
        "run_id", *_POINT, "is_alert"
    )


def segment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return feed alerts per OS, country and source, to detect incidents not visible in totals."""
    key_cols = ["dimension", "dimension_value"]
    series = slots.build_segment_series(
        read_feed(spark, data_dir, period), SEGMENT_DIMENSIONS
    )
    return (
        judged(series, [*key_cols, "metric"], rule)
        .filter("is_alert")
        .select(*key_cols, *_POINT)
    )


def user_activity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the days when a user's views spiked or dropped relative to their prior active days."""
    series = (
        read_feed(spark, data_dir, period)
        .groupBy("user_id", event_date("slot"))
        .agg(count_if(is_view()).alias("value"))
    )
    alerts = judged(series, ["user_id"], rule).filter("is_alert")
    rename_map = {"slot": "day", "value": "views", "previous": "previous_views"}
    return alerts.select("user_id", *rename_map, "down", "up").withColumnsRenamed(
        rename_map
    )
