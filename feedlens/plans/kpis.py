"""Audience and engagement KPIs for the feed and the app as a whole."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from feedlens.functions.metrics import action_counts, ctr
from feedlens.operators import engagement, kpis
from feedlens.operators.frames import union_by_name
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import RUN_DATE
from feedlens.plans.inputs import read_events
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed, read_logs, read_messages
from feedlens.threads import run_concurrently

# Ingestion cutoff for each stage, as an offset from the end of the event day.
STAGES = {"load": timedelta(0), "report": timedelta(hours=11), "final": None}
ACTIVE_USER_WINDOWS = {"dau": 1, "users_7d": 7, "users_30d": 30}


def feed_kpis(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row with DAU, views, likes and pooled CTR for the day before ``run_date``."""
    feed = read_feed(spark, data_dir, Period.days_before(run_date, 1))
    metrics = feed.agg(count_distinct("user_id").alias("dau"), *action_counts())
    return metrics.withColumn("ctr", ctr())


def feed_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs, with exact 7-day active users and the week-over-week DAU ratio."""
    return kpis.compute_feed_trend(read_feed(spark, data_dir))


def feed_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = kpis.DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate views, likes and rates by day, user and user attributes for the app report."""
    return engagement.aggregate_feed(
        read_feed(spark, data_dir, Period.days_before(run_date, days))
    )


def message_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = kpis.DAYS_PER_WEEK
) -> DataFrame:
    """Count messages by day, sender and user attributes for the app report."""
    messages = read_messages(spark, data_dir, Period.days_before(run_date, days))
    return engagement.aggregate_messages(messages)


def app_user_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = kpis.DAYS_PER_WEEK
) -> DataFrame:
    """Left join feed engagement to message engagement on day and user for the app report."""
    return engagement.join_feed_and_message_groups(
        *read_logs(spark, data_dir, Period.days_before(run_date, days))
    )


def app_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = kpis.DAYS_PER_WEEK
) -> DataFrame:
    """Compute the app report's eight KPIs and the distinct user count for each recent day."""
    logs = read_logs(spark, data_dir, Period.days_before(run_date, days))
    return engagement.compute_daily_metrics(*logs).drop(*engagement.AUDIENCES)


def audience_mix(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count daily users by platform, source and service, including message-only users."""
    return kpis.compute_daily_audience(read_events(spark, data_dir, period))


def monthly_kpis(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate both logs by month, country and acquisition source, with exact MAU."""
    return kpis.compute_monthly_kpis(
        read_events(spark, data_dir, period), ["country", "source"]
    )


def report_restatements(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute daily KPIs at the load, report and final stages to show the impact of late data."""
    return kpis.compute_kpis_by_stage(read_events(spark, data_dir, period), STAGES)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per OS from persisted daily sketches.

    Sketches are rebuilt only for ``period``, so a daily run scans a single day of the logs.
    """
    sketches = kpis.build_daily_user_sketches(
        read_events(spark, data_dir, period), ["os"]
    )
    table = OutputFolder(spark, output).table("user_sketches", sketches.schema, "day")
    table.replace_partitions(sketches)
    return kpis.active_users(table.read(), ["os"], ACTIVE_USER_WINDOWS)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find heavy-hitter accounts whose share of events is large enough to skew KPIs and alerts."""
    feed, messages = read_logs(spark, data_dir)
    tasks = {
        "feed": lambda: kpis.find_heavy_hitters(feed, "user_id", percent),
        "sender": lambda: kpis.find_heavy_hitters(messages, "user_id", percent),
        "receiver": lambda: kpis.find_heavy_hitters(messages, "receiver_id", percent),
    }
    results = zip(tasks, run_concurrently(spark, *tasks.values()))
    return union_by_name(
        *(users.select(lit(role).alias("role"), "*") for role, users in results)
    )
