"""Audience and activity KPIs that count each user once.

Exact distinct counts are aggregated in two steps, per user and then per period, so that the first
shuffle is distributed across users and very active accounts are pre-aggregated before it.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from feedlens.functions.hashing import single_bit
from feedlens.functions.metrics import action_counts, ctr, is_like, is_view, totals
from feedlens.functions.times import (
    day_start,
    event_date,
    month_start,
    shift_timestamp,
    utc_date,
)
from feedlens.operators.engagement import segment_conditions
from feedlens.operators.frames import union_by_name
from feedlens.periods import DAY
from feedlens.sources.schemas import FEED_MEASURES

FEED_KPI_COLUMNS = ("dau", "views", "likes", "ctr")
DAYS_PER_WEEK = 7

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def both_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events, adding an ``is_message`` flag."""
    return union_by_name(
        feed.withColumn("is_message", lit(False)),
        messages.withColumn("is_message", lit(True)),
    )


def with_log_name(df: DataFrame) -> DataFrame:
    """Replace ``is_message`` with a leading ``log`` column that names the source log."""
    log_name = when(col("is_message"), "messages").otherwise("feed")
    return df.select(log_name.alias("log"), "*").drop("is_message")


def compute_daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute active users, views, likes and pooled CTR for each day with events."""
    dau = count_distinct("user_id").alias("dau")
    return (
        feed.groupBy(event_date()).agg(dau, *action_counts()).withColumn("ctr", ctr())
    )


def _explode_lookback_window(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Replicate each row to its own date and the next ``days`` days, with the offset as ``age``."""
    exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(days))))
    return exploded_df.withColumn(date_col, date_add(date_col, "age"))


def compute_feed_trend(feed: DataFrame) -> DataFrame:
    """Compute daily KPIs with exact weekly active users and the week-over-week DAU ratio.

    Each user-day spans until the user's next active day, capped at a week. Summing those spans
    counts each user once per week without replicating user rows across seven days.
    """
    next_active_day = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    spans = (
        feed.groupBy(event_date(), "user_id")
        .agg(*action_counts())
        .withColumn(
            "span", least(datediff(next_active_day, "event_date"), lit(DAYS_PER_WEEK))
        )
        .groupBy("event_date", "span")
        .agg(count("*").alias("users"), *totals(*FEED_MEASURES))
    )
    age = col("age")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    return (
        _explode_lookback_window(spans, "event_date", DAYS_PER_WEEK)
        .groupBy("event_date")
        .agg(
            sum_if("users", age == 0).alias("dau"),
            *(sum_if(name, age == 0).alias(name) for name in FEED_MEASURES),
            ctr(sum_if("likes", age == 0), sum_if("views", age == 0)).alias("ctr"),
            sum_if("users", age < col("span")).alias("users_7d"),
            (sum_if("users", age == 0) / sum_if("users", age == DAYS_PER_WEEK)).alias(
                "dau_week_ratio"
            ),
        )
        .filter(col("dau").isNotNull())
    )


def compute_daily_audience(events: DataFrame) -> DataFrame:
    """Count daily active users by platform, acquisition source and services used."""
    uses_feed = bool_or(~col("is_message"))
    uses_messages = bool_or("is_message")
    audience_flags = {
        **{
            name: bool_or(condition) for name, condition in segment_conditions().items()
        },
        "users_feed_and_messages": uses_feed & uses_messages,
        "users_feed_only": ~uses_messages,
        "users_messages_only": ~uses_feed,
    }
    return (
        events.groupBy(event_date("day"), "user_id")
        .agg(*(flag.alias(name) for name, flag in audience_flags.items()))
        .groupBy("day")
        .agg(
            count("*").alias("users"),
            *(count_if(name).alias(name) for name in audience_flags),
        )
    )


def compute_monthly_kpis(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute monthly active users, active days and event counts per segment.

    A user's active days are stored in an integer bitmask, which avoids a shuffle of user-days.
    """
    day = utc_date("time")
    return (
        events.groupBy(month_start(day).alias("month"), *by, "user_id")
        .agg(
            bit_count(bit_or(single_bit(dayofmonth(day)))).alias("user_days"),
            *action_counts(),
            count_if("is_message").alias("messages"),
        )
        .groupBy("month", *by)
        .agg(
            count("*").alias("users"), *totals("user_days", *FEED_MEASURES, "messages")
        )
        .withColumn("ctr", ctr())
    )


def compute_kpis_by_stage(
    events: DataFrame, stages: Mapping[str, timedelta | None]
) -> DataFrame:
    """Compute daily KPIs from the rows ingested before each stage's cutoff.

    ``stages`` maps each stage to its allowed delay after the day ends; ``None`` includes all rows.
    """
    is_message = col("is_message")
    conditions = {
        "feed_rows": ~is_message,
        "views": is_view(),
        "likes": is_like(),
        "messages": is_message,
    }

    def build_stage_counts(stage: str, delay: timedelta | None) -> Column:
        is_ingested = lit(True)
        if delay is not None:
            is_ingested = col("ingested_at") < shift_timestamp(
                day_start(utc_date("time")), DAY + delay
            )
        counts = [
            count_if(is_ingested & condition).alias(name)
            for name, condition in conditions.items()
        ]
        return struct(lit(stage).alias("stage"), *counts)

    return (
        events.groupBy(event_date(), "user_id")
        .agg(
            array(
                *(build_stage_counts(stage, delay) for stage, delay in stages.items())
            ).alias("stages")
        )
        .select("event_date", inline("stages"))
        .groupBy("event_date", "stage")
        .agg(
            count_if(col("feed_rows") > 0).alias("dau"),
            *totals(*FEED_MEASURES),
            count_if(col("messages") > 0).alias("message_users"),
            *totals("messages"),
        )
        .withColumn("ctr", ctr())
    )


def build_daily_user_sketches(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of active users per day and segment."""
    sketch = hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch")
    return events.groupBy(event_date("day"), *by).agg(sketch)


def active_users(
    sketches: DataFrame, by: Sequence[str], windows: Mapping[str, int]
) -> DataFrame:
    """Estimate active users over trailing N-day windows for each day and segment with a sketch."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(name)
        for name, days in windows.items()
    ]
    return (
        _explode_lookback_window(sketches, "day", max(windows.values()) - 1)
        .groupBy("day", *by)
        .agg(*estimates, F.min(age).alias("idle_days"))
        .filter(col("idle_days") == 0)
        .drop("idle_days")
    )


def find_heavy_hitters(events: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return IDs that make up at least ``min_percent`` of a column's non-null rows, with exact counts.

    A fixed-size frequent-items summary finds the candidates and a second scan counts only those, so
    no per-user table is ever shuffled.
    """
    ids = events.select(col(column).alias("user_id")).filter(col("user_id").isNotNull())
    candidates = ids.freqItems(["user_id"], min_percent / 200).first()[0]
    candidate_id = when(col("user_id").isin(candidates), col("user_id")).alias(
        "user_id"
    )
    counts = ids.groupBy(candidate_id).agg(count("*").alias("row_count"))
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"), F.sum("row_count").alias("total")
        )
        .select(inline("counts"), "total")
        .filter(col("user_id").isNotNull())
        .filter(100 * col("row_count") >= min_percent * col("total"))
    )
