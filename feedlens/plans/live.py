"""Streaming jobs. Each reads new files from a log's folder and returns its output table.

By default a job processes the available files and stops. With a trigger interval in ``every``, such
as ``"1 minute"``, it keeps running. Restarting with the same ``output`` resumes without data loss
or duplicates. ``files_per_batch`` limits how much work must be redone if a job is interrupted while
processing a backlog; it never affects the result.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens.functions.metrics import ctr
from feedlens.operators.bands import DEFAULT_RULE, BandRule
from feedlens.operators.kpis import both_logs
from feedlens.operators.user_days import USER_DAY_KEY, activity, audience
from feedlens.periods import Period
from feedlens.plans.defaults import AB_WEEK, ALERT_CHANNEL
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.schemas import EVENT_KEY, FEED_MEASURES, MEASURES
from feedlens.sources.tables import LOG_TABLES, stream_log
from feedlens.streaming import stores
from feedlens.streaming.closing import (
    FEED_SPEC,
    MESSAGE_SPEC,
    ClosedSlotStore,
    SlotMetricSpec,
    AlertResultStore,
)
from feedlens.streaming.runner import StreamRunner


def _run_closed_slot_stream(
    data_dir: str, kind: SlotMetricSpec, runner: StreamRunner
) -> DataFrame:
    store = ClosedSlotStore(runner.folder, kind)
    read_stream = partial(stream_log, runner.folder.location.spark, data_dir, kind.log)
    runner.run(
        f"closed_{kind.name}_slots", read_stream, store.merge, caught_up=store.close
    )
    return store.slots.read()


def stream_feed_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append feed counts once per 15-minute slot, after a 15-minute grace period.

    Rows ingested after the grace period or before their event time, or whose file arrives after
    their slot has closed, are quarantined in ``feed_rows_set_aside``.
    """
    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    return _run_closed_slot_stream(data_dir, FEED_SPEC, runner)


def stream_closed_message_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append message counts once per 15-minute slot, with no later updates.

    Rows that arrive too late or before their event time go to ``message_rows_set_aside``.
    """
    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    return _run_closed_slot_stream(data_dir, MESSAGE_SPEC, runner)


def stream_message_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain 15-minute message counts, accepting late data until the end of the next day."""

    def read_stream(max_files: int | None) -> DataFrame:
        messages = stream_log(spark, data_dir, "message_actions", max_files)
        return messages.select("time", "user_id", "ingested_at")

    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    store = stores.MessageSlotStore(runner.folder)
    runner.run("live_message_slots", read_stream, store.merge)
    return store.slots.read().drop("day")


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: BandRule = DEFAULT_RULE,
    channel: str = ALERT_CHANNEL,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check both logs for anomalies as each 15-minute slot closes and publish alerts exactly once.

    Each log closes slots based on its own event times, so an idle log doesn't block the other.
    """
    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    alert_store = AlertResultStore(runner.folder, channel, rule)
    feed_store, message_store = (
        ClosedSlotStore(runner.folder, spec) for spec in (FEED_SPEC, MESSAGE_SPEC)
    )

    def read_stream(max_files: int | None) -> DataFrame:
        return both_logs(
            *(stream_log(spark, data_dir, log, max_files) for log in LOG_TABLES)
        )

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        feed_store.merge(events.filter(~col("is_message")), batch_id)
        message_store.merge(events.filter("is_message"), batch_id)

    def close_slots() -> None:
        feed_store.close(alert_store.judge)
        message_store.close(alert_store.judge)

    runner.run("verdicts", read_stream, merge_batch, caught_up=close_slots)
    return alert_store.verdicts.read().drop("day")


def stream_user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = AB_WEEK.start,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update a running experiment's unit table so it can be tested at any time."""

    def read_stream(max_files: int | None) -> DataFrame:
        feed = stream_log(spark, data_dir, "feed_actions", max_files)
        return feed.filter(Period(since).contains("time")).select(
            *unit_key, "time", "action"
        )

    unit_key = ["exp_group", "user_id"]
    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    store = stores.UnitStore(runner.folder)
    runner.run("live_units", read_stream, store.merge)
    units = store.units.read()
    return units.select(
        *unit_key, *FEED_MEASURES, ctr().alias("ctr"), "first_time", "last_time"
    )


def stream_feed_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily feed KPIs, deduplicating events from an at-least-once stream."""

    def read_stream(max_files: int | None) -> DataFrame:
        feed = stream_log(spark, data_dir, "feed_actions", max_files, may_repeat=True)
        return feed.select(*EVENT_KEY)

    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    store = stores.FeedMetricsStore(runner.folder)
    runner.run("feed_kpis", read_stream, store.merge)
    return store.days.read()


def stream_user_day(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a user-day table from both streams, regardless of which a user appears in first."""

    def read_stream(max_files: int | None) -> DataFrame:
        return activity(
            *(stream_log(spark, data_dir, log, max_files) for log in LOG_TABLES)
        )

    runner = StreamRunner(OutputFolder(spark, output), every, files_per_batch)
    store = stores.LiveUserDayStore(runner.folder)
    runner.run("live_user_days", read_stream, store.merge)
    return store.user_days.read().select(
        *USER_DAY_KEY, *MEASURES, audience().alias("audience")
    )
