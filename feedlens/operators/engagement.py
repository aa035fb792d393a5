"""Daily engagement metrics for the app report: feed users by segment, joined to their messages.

This report counts a user once per combination of feed and message segments, defines CTR as the mean
of rounded per-user rates, and excludes users who only send messages.
See :mod:`feedlens.operators.kpis` for metrics that count each user once.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    nvl,
    try_divide,
    when,
)

from feedlens.functions.metrics import ctr, is_like, is_view, round_ratio
from feedlens.functions.times import event_date, month_start

USER_DAY_KEY = ("user_id", "day")
SEGMENT_COLUMNS = ("os", "gender", "country", "source")
ENGAGEMENT_METRICS = (
    "dau",
    "views",
    "likes",
    "messages",
    "mean_user_ctr",
    "views_per_user",
    "likes_per_user",
    "messages_per_user",
)
SEGMENT_AUDIENCES = {
    "users_android": ("os", "Android"),
    "users_ios": ("os", "iOS"),
    "users_organic": ("source", "organic"),
    "users_ads": ("source", "ads"),
}
AUDIENCES = (*SEGMENT_AUDIENCES, "users_feed_and_messages", "users_feed_only")


def segment_conditions() -> dict[str, Column]:
    return {
        name: col(column) == value
        for name, (column, value) in SEGMENT_AUDIENCES.items()
    }


def _group_by_user_day_segment(events: DataFrame) -> GroupedData:
    dated_events = events.select("*", event_date("day"))
    return dated_events.groupBy(
        "day", month_start("day").alias("month"), "user_id", *SEGMENT_COLUMNS
    )


def aggregate_feed(feed: DataFrame) -> DataFrame:
    """Aggregate views, likes and per-user rates by day, user and segment.

    ``views``, ``likes`` and ``ctr`` exclude events with a null ``post_id``. The ``*_per_user`` rates
    include them, and are null for a user with no such action.
    """

    def count_or_null(condition: Column) -> Column:
        return nullif(count_if(condition), lit(0)).cast("double")

    views, likes = (
        count(when(action, col("post_id"))) for action in (is_view(), is_like())
    )
    return _group_by_user_day_segment(feed).agg(
        views.alias("views"),
        likes.alias("likes"),
        round_ratio(ctr(likes, views)).alias("ctr"),
        count_or_null(is_view()).alias("views_per_user"),
        count_or_null(is_like()).alias("likes_per_user"),
    )


def aggregate_messages(messages: DataFrame) -> DataFrame:
    """Count messages by day, sender and segment."""
    message_count = count("*")
    return _group_by_user_day_segment(messages).agg(
        message_count.alias("messages"),
        message_count.cast("double").alias("messages_per_user"),
    )


def join_feed_and_message_groups(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Left join feed aggregates to message aggregates on user and day, defaulting to 0 messages."""
    metric_cols = ["messages", "messages_per_user"]
    feed_agg = aggregate_feed(feed)
    message_agg = aggregate_messages(messages).select(*USER_DAY_KEY, *metric_cols)
    joined_df = feed_agg.join(message_agg, list(USER_DAY_KEY), "left")
    return joined_df.fillna(0, metric_cols).select(*feed_agg.columns, *metric_cols)


def compute_daily_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``ENGAGEMENT_METRICS``, ``AUDIENCES`` and ``distinct_users`` per day.

    Equivalent to aggregating :func:`join_feed_and_message_groups`, but avoids the join fan-out by
    weighting each feed group by its number of matching message groups.
    """
    message_totals = (
        aggregate_messages(messages)
        .groupBy(*USER_DAY_KEY)
        .agg(count("*").alias("partners"), F.sum("messages").alias("sent"))
    )
    weight = nvl("partners", lit(1))
    has_messages = col("partners").isNotNull()
    messages_sent = nvl(F.sum("sent"), lit(0))

    def weighted_count(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    def weighted_sum(name: str) -> Column:
        return F.sum(weight * col(name))

    def weighted_mean(name: str) -> Column:
        return try_divide(weighted_sum(name), weighted_count(col(name).isNotNull()))

    return (
        aggregate_feed(feed)
        .join(message_totals, list(USER_DAY_KEY), "left")
        .groupBy("day")
        .agg(
            F.sum(weight).alias("dau"),
            count_distinct("user_id").alias("distinct_users"),
            weighted_sum("views").alias("views"),
            weighted_sum("likes").alias("likes"),
            messages_sent.alias("messages"),
            weighted_mean("ctr").alias("mean_user_ctr"),
            weighted_mean("views_per_user").alias("views_per_user"),
            weighted_mean("likes_per_user").alias("likes_per_user"),
            (messages_sent / F.sum(weight)).alias("messages_per_user"),
            *(
                weighted_count(condition).alias(name)
                for name, condition in segment_conditions().items()
            ),
            weighted_count(has_messages).alias("users_feed_and_messages"),
            weighted_count(~has_messages).alias("users_feed_only"),
        )
    )
