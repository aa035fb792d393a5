"""Sessionization and cohort retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    lag,
    lead,
    nvl,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from feedlens.functions.metrics import action_counts, totals
from feedlens.functions.times import event_date, shift_timestamp, steps_since_epoch
from feedlens.periods import date_literal


def sessions(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Sessionize each user's events from both logs, splitting on gaps longer than ``timeout``.

    A session boundary can't fall inside a time bucket of length ``timeout``, so events are
    pre-aggregated per bucket. Only the buckets need sorting, however active an account is.
    """
    if timeout < timedelta(seconds=1):
        raise ValueError(f"the pause must be a second or longer, got {timeout}")
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    is_same_session = col("session_start") <= shift_timestamp(
        lag("session_end").over(user_window), timeout
    )
    return (
        events.groupBy("user_id", steps_since_epoch("time", timeout))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            count("*").alias("events"),
            *action_counts(),
            count_if("is_message").alias("messages"),
        )
        .withColumn("starts", when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("starts").over(user_window))
        .groupBy("user_id", "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *totals("events", "views", "likes", "messages"),
        )
    )


def _aggregate_user_history(events: DataFrame) -> DataFrame:
    """Collect each user's active ``days`` and first-touch ``source`` (the maximum on ties)."""
    first_event = F.max(struct(-unix_micros("time"), "source"))
    return (
        events.groupBy("user_id", event_date(), "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(
            first_event["source"].alias("source"),
            collect_set("event_date").alias("days"),
        )
    )


def retention(events: DataFrame, last_day: date) -> DataFrame:
    """Compute daily retention for cohorts defined by first active day and acquisition source."""
    cohort_key = ["cohort_date", "source"]
    day_number = col("day_number")
    cohort_window = Window.partitionBy(*cohort_key).orderBy(day_number)
    forward_window = cohort_window.rowsBetween(0, Window.unboundedFollowing)
    max_day_number = datediff(date_literal(last_day), "cohort_date")
    is_last_active_day = col("day") == col("left_on")
    active_days = (
        _aggregate_user_history(events)
        .withColumns({"cohort_date": array_min("days"), "left_on": array_max("days")})
        .withColumn("day", explode("days"))
        .groupBy(*cohort_key, datediff("day", "cohort_date").alias("day_number"))
        .agg(count("*").alias("active"), count_if(is_last_active_day).alias("left"))
        .withColumn("cohort_users", first("active").over(cohort_window))
        .withColumn("remaining", F.sum("left").over(forward_window))
        .withColumn(
            "silent_until",
            nvl(lead(day_number).over(cohort_window) - 1, max_day_number),
        )
    )
    # Fill gaps by expanding each active day to cover the inactive days that follow it.
    day_spine = posexplode(sequence(day_number, "silent_until")).alias(
        "days_silent", "age"
    )
    is_gap = col("days_silent") > 0
    active = when(is_gap, 0).otherwise(col("active"))
    remaining = col("remaining") - when(is_gap, col("left")).otherwise(0)
    return active_days.select("*", day_spine).select(
        *cohort_key,
        col("age").alias("day_number"),
        "cohort_users",
        active.alias("active_users"),
        remaining.alias("remaining_users"),
        (active / col("cohort_users")).alias("retention"),
    )
