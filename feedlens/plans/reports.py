"""Daily report jobs that publish text to an outbox and write chart data to tables."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_sub, desc, lit, struct, when

from feedlens.functions.text import format_message, format_two_decimals
from feedlens.functions.times import utc_date
from feedlens.lineage import materialize
from feedlens.operators import engagement
from feedlens.operators.frames import create_literal_df
from feedlens.operators.kpis import (
    FEED_KPI_COLUMNS,
    DAYS_PER_WEEK,
    compute_daily_feed_kpis,
)
from feedlens.operators.replay import compute_feed_kpis_as_of, get_snapshot_period
from feedlens.periods import Period
from feedlens.plans.defaults import REPORT_CHANNEL, RUN_DATE
from feedlens.plans.slices import daily_slices
from feedlens.sinks.outbox import Outbox, save_daily_chart
from feedlens.sinks.steps import Step, StepLog
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed, read_logs, read_table

APP_CHART = (
    "dau",
    "views",
    "likes",
    "mean_user_ctr",
    "views_per_user",
    "likes_per_user",
)


def _format_feed_report(day: str) -> Column:
    return format_message(
        concat(lit("News feed on "), col(day).cast("string")),
        {
            "DAU": "dau",
            "Views": "views",
            "Likes": "likes",
            "CTR": format_two_decimals("ctr"),
        },
    )


def _format_app_report() -> Column:
    return format_message(
        concat(lit("Feed and messenger on "), col("day").cast("string")),
        {
            "DAU": "dau",
            "Views": "views",
            "Likes": "likes",
            "Messages": "messages",
            "Mean user CTR": format_two_decimals("mean_user_ctr"),
            "Views per viewer": format_two_decimals("views_per_user"),
            "Likes per liker": format_two_decimals("likes_per_user"),
            "Messages per user": format_two_decimals("messages_per_user"),
            "On Android": "users_android",
            "On iOS": "users_ios",
            "Came organically": "users_organic",
            "Came through ads": "users_ads",
            "Read and wrote": "users_feed_and_messages",
            "Only read": "users_feed_only",
        },
    )


def feed_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = DAYS_PER_WEEK + 1,
    channel: str = REPORT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Publish yesterday's feed figures, and chart them back to the same weekday a week earlier.

    Yesterday is reported even if it had no events. A retry publishes nothing twice.
    """
    folder = OutputFolder(spark, output)
    period = Period.days_before(run_date, days)
    report_date_df = create_literal_df(spark, [(period.last_day,)], "event_date date")
    text_col = when(
        col("event_date") == period.last_day, _format_feed_report("event_date")
    )
    report_df = materialize(
        compute_daily_feed_kpis(read_feed(spark, data_dir, period))
        .join(report_date_df, "event_date", "full")
        .fillna(0, ["dau", "views", "likes"])
        .withColumn("text", text_col)
    )
    daily_kpis_df = report_df.withColumnRenamed("event_date", "day")
    save_daily_chart(folder, "feed_chart", daily_kpis_df, FEED_KPI_COLUMNS, run_date)
    Outbox(folder, channel).publish_report(daily_kpis_df, "feed_report", run_date)
    return report_df


def app_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = DAYS_PER_WEEK,
    channel: str = REPORT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Publish feed and messenger metrics for the latest day with data.

    Also saves the week's chart data. Publishing is idempotent across retries.
    """
    folder = OutputFolder(spark, output)
    logs = read_logs(spark, data_dir, Period.days_before(run_date, days))
    metrics_df = materialize(
        engagement.compute_daily_metrics(*logs).drop("distinct_users")
    )
    report_df = (
        metrics_df.orderBy(desc("day"))
        .limit(1)
        .withColumn("text", _format_app_report())
    )
    save_daily_chart(folder, "app_chart", metrics_df, APP_CHART, run_date)
    Outbox(folder, channel).publish_report(report_df, "app_report", run_date)
    return report_df


def feed_report_outbox(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the feed report once per channel and scheduled time, deduplicating retries.

    Each report uses the earliest attempt in ``job_runs`` and covers the rows that had arrived when
    that attempt started. Published messages are never updated.
    """
    key_columns = ["channel", "as_of"]
    first_attempts_df = materialize(
        read_table(spark, data_dir, "job_runs")
        .filter((col("job") == "feed_report") & col("channel").isNotNull())
        .groupBy("channel", col("scheduled_at").alias("as_of"))
        .agg(
            F.min(struct("started_at", "run_id")).alias("first"),
            count("*").alias("tries"),
        )
        .select(
            *key_columns,
            "first.*",
            "tries",
            date_sub(utc_date("as_of"), 1).alias("day"),
        )
    )
    feed_df = read_feed(spark, data_dir, get_snapshot_period(first_attempts_df))
    messages_df = compute_feed_kpis_as_of(feed_df, first_attempts_df).select(
        *key_columns,
        "run_id",
        "tries",
        col("day").alias("report_date"),
        *FEED_KPI_COLUMNS,
        _format_feed_report("day").alias("text"),
    )
    outbox = OutputFolder(spark, output).table("feed_report_outbox", messages_df.schema)
    outbox.append_new(messages_df, key_columns)
    return outbox.read()


def daily_run_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    channel: str = REPORT_CHANNEL,
    remember_profiles: bool = False,
    retries: int = 10,
    retry_seconds: float = 60.0,
    output: str | None = None,
) -> DataFrame:
    """Run the daily load and both reports, retrying failed steps and skipping completed ones.

    Returns the completed steps for ``run_date``, each with its attempt count and output row count.
    """
    folder = OutputFolder(spark, output)

    def build_step(job: Callable[..., DataFrame], **options: object) -> Step:
        return partial(
            job, spark, data_dir, run_date=run_date, output=folder.path, **options
        )

    steps = {
        "daily_slices": build_step(daily_slices, remember_profiles=remember_profiles),
        f"feed_report to {channel}": build_step(feed_report, channel=channel),
        f"app_report to {channel}": build_step(app_report, channel=channel),
    }
    return StepLog(folder, run_date).finish(
        steps, retries, timedelta(seconds=retry_seconds)
    )
