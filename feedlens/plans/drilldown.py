"""Drill-down queries that return a metric's source rows, using the reporting job's filters."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from feedlens.functions.times import event_date, event_slot, month_start, utc_date
from feedlens.operators.kpis import DAYS_PER_WEEK, with_log_name
from feedlens.operators.slots import with_slot_labels
from feedlens.operators.units import label_arms, build_units
from feedlens.periods import DAY, Period
from feedlens.plans.defaults import AB_GROUPS, AB_WEEK, RUN_DATE, RUN_TIME
from feedlens.plans.inputs import read_events
from feedlens.plans.kpis import app_user_day
from feedlens.sources.tables import read_feed, read_messages


def experiment_events(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Return the feed events in an experiment period, with event date and month columns."""
    events = read_feed(spark, data_dir, period).select(event_date(), "*")
    return events.select(month_start("event_date").alias("month"), "*")


def compared_units(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
) -> DataFrame:
    """Return the users in the two compared groups, with their arm and action counts."""
    return label_arms(build_units(read_feed(spark, data_dir, period)), groups)


def reported_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return messages from the full days before ``run_date``; ``days_ago`` is 1 for yesterday."""
    messages = read_messages(spark, data_dir, Period.days_before(run_date, days))
    return messages.withColumn("days_ago", datediff(lit(run_date), event_date()))


def monitored_events(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the feed and message events counted by an alert run, with their time slots."""
    events = read_events(spark, data_dir, Period.closed_slots_since_yesterday(run_time))
    return with_log_name(with_slot_labels(events.select(event_slot(), "*")))


def audience_members(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "os = 'Android' AND messages > 0",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Filter the app report's user-days by a SQL condition on their attributes or measures."""
    return app_user_day(spark, data_dir, run_date=run_date).filter(condition)


def latest_user_days(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the user-days for the latest date with data, as used in the app report's text."""
    past_week_feed = read_feed(
        spark, data_dir, Period.days_before(run_date, DAYS_PER_WEEK)
    )
    max_date = past_week_feed.agg(utc_date(F.max("time"))).first()[0]
    return app_user_day(
        spark, data_dir, run_date=max_date + DAY if max_date else run_date, days=1
    )
