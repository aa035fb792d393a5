"""Retention, session and post reports. Rows from devices with unset clocks are excluded."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.posts import format_top_posts, post_days
from feedlens.operators.validation import VALID_TIME_RANGE
from feedlens.operators.visits import retention, sessions
from feedlens.periods import DAY, Period, midnight
from feedlens.plans.defaults import REPORT_CHANNEL, RUN_DATE
from feedlens.plans.inputs import read_events
from feedlens.sinks.outbox import Outbox
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed


def retention_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute retention for daily cohorts of new users, by acquisition source.

    ``active_users`` were active exactly ``day_number`` days after their first day, and
    ``remaining_users`` on that day or later. Overwrites the ``retention_cohorts`` table.
    """
    events = read_events(
        spark, data_dir, Period(VALID_TIME_RANGE.start, midnight(run_date))
    )
    return OutputFolder(spark, output).save(
        "retention_cohorts", retention(events, run_date - DAY)
    )


def post_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    leaders: int = 5,
    channel: str = REPORT_CHANNEL,
    output: str | None = None,
) -> DataFrame:
    """Write each post's daily metrics and cumulative reach, and publish yesterday's top posts.

    ``position`` ranks each day's posts by views descending, likes descending, then ID ascending.
    """
    folder = OutputFolder(spark, output)
    period = Period(VALID_TIME_RANGE.start, midnight(run_date))
    daily_metrics = post_days(read_feed(spark, data_dir, period))
    table = folder.table("post_days", daily_metrics.schema, "event_date")
    table.replace_days(daily_metrics, period)
    message = format_top_posts(table.read([run_date - DAY]), leaders)
    Outbox(folder, channel).publish_report(message, "post_report", run_date)
    return table.read_days(period)


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_minutes: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each user's feed and messenger activity, splitting on gaps over ``pause_minutes``.

    A late event can merge two sessions and renumber later ones, so ``sessions`` is fully overwritten.
    """
    events = read_events(spark, data_dir, VALID_TIME_RANGE)
    sessions_df = sessions(events, timedelta(minutes=pause_minutes))
    return OutputFolder(spark, output).save("sessions", sessions_df)
