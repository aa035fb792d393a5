"""Daily per-user aggregates of feed and messenger activity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    nvl,
    sequence,
    struct,
    when,
    zeroifnull,
)

from feedlens.functions.metrics import action_counts, is_like, is_view, totals
from feedlens.functions.times import event_date
from feedlens.lineage import materialize_and_measure
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import lookup
from feedlens.operators.profiles import PROFILE_COLUMNS, aggregate_max_attributes
from feedlens.periods import date_literal
from feedlens.sources.schemas import FEED_MEASURES, MEASURES, MESSAGE_MEASURES

USER_DAY_KEY = ("event_date", "user_id")
# The same key reordered for joins: sorting is fastest with the high-cardinality column first.
USER_FIRST_DAY_KEY = ("user_id", "event_date")


def feed_activity(feed: DataFrame) -> DataFrame:
    return feed.select(
        event_date(), "user_id", is_view().alias("is_view"), is_like().alias("is_like")
    )


def message_activity(messages: DataFrame) -> DataFrame:
    """Explode each message into sender and receiver rows, with the other user as ``contact_id``."""

    def build_side(user_col: str, contact_col: str, is_sent: bool) -> Column:
        id_columns = col(user_col).alias("user_id"), col(contact_col).alias(
            "contact_id"
        )
        return struct(*id_columns, lit(is_sent).alias("is_sent"))

    sides = array(
        build_side("user_id", "receiver_id", True),
        build_side("receiver_id", "user_id", False),
    )
    return messages.select(event_date(), inline(sides)).filter(
        col("user_id").isNotNull()
    )


def activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs (batch or streaming) into one schema; ``is_sent`` is null on feed rows."""
    return union_by_name(feed_activity(feed), message_activity(messages))


def _contact_count_aggs() -> list[Column]:
    return [
        count_if("is_sent").alias("sent"),
        count_if(~col("is_sent")).alias("received"),
    ]


def _message_metric_aggs() -> list[Column]:
    """Return the message measure aggregations. Each group must have one row per contact."""
    delivered = when(col("contact_id").isNotNull(), col("sent")).otherwise(0)
    return [
        F.sum(delivered).alias("messages_sent"),
        count_if(delivered > 0).alias("users_sent"),
        F.sum("received").alias("messages_received"),
        count_if(col("received") > 0).alias("users_received"),
        F.sum("sent").alias("message_rows"),
    ]


def aggregate_contact_days(activity: DataFrame) -> DataFrame:
    """Count events per day, user and contact. Unlike distinct counts, these sum across batches."""
    return activity.groupBy(*USER_DAY_KEY, "contact_id").agg(
        count_if("is_view").alias("views"),
        count_if("is_like").alias("likes"),
        count_if(col("is_sent").isNull()).alias("feed_rows"),
        *_contact_count_aggs(),
    )


def merge_contact_days(batches: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_contact_days` output from any number of batches into user-days."""
    return (
        batches.groupBy(*USER_DAY_KEY, "contact_id")
        .agg(
            *totals(*FEED_MEASURES, "feed_rows", "sent", "received"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *totals(*FEED_MEASURES, "feed_rows"),
            *_message_metric_aggs(),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )


def audience() -> Column:
    """Classify a user-day by the services the user was active in."""
    in_feed = col("feed_rows") > 0
    in_messenger = col("message_rows") > 0
    return (
        when(in_feed & in_messenger, "both")
        .when(in_feed, "feed")
        .when(in_messenger, "messages")
        .otherwise("receiver")
    )


def aggregate_feed_user_days(feed: DataFrame) -> DataFrame:
    """Count views and likes per day, user and attribute set."""
    return feed.groupBy(event_date(), "user_id", *PROFILE_COLUMNS).agg(*action_counts())


def aggregate_sender_days(messages: DataFrame) -> DataFrame:
    """Count messages with a non-null receiver, and distinct receivers, per day and sender."""
    return messages.groupBy(event_date(), "user_id").agg(
        count("receiver_id").alias("messages_sent"),
        count_distinct("receiver_id").alias("users_sent"),
    )


def aggregate_receiver_days(messages: DataFrame) -> DataFrame:
    """Count messages and distinct senders per day and receiver (renamed to ``user_id``)."""
    return (
        messages.filter(col("receiver_id").isNotNull())
        .groupBy(event_date(), "receiver_id")
        .agg(count("*"), count_distinct("user_id"))
        .toDF(*USER_DAY_KEY, "messages_received", "users_received")
    )


def aggregate_message_user_days(messages: DataFrame) -> DataFrame:
    """Compute daily message measures for all senders and receivers in one scan, without a join.

    ``message_rows`` also counts a user's messages with a null receiver.
    """
    contacts = (
        message_activity(messages)
        .groupBy(*USER_DAY_KEY, "contact_id")
        .agg(*_contact_count_aggs())
    )
    return contacts.groupBy(*USER_FIRST_DAY_KEY).agg(*_message_metric_aggs())


def aggregate_message_user_periods(
    messages: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count messages sent and received, and distinct receivers, per user and distinct period.

    A period runs from ``start_date`` through ``end_date``, neither of which may be null.
    """
    receiver = when(col("is_sent"), col("contact_id")).alias("contact_id")
    contact_days, date_bounds = materialize_and_measure(
        message_activity(messages)
        .groupBy(*USER_DAY_KEY, receiver)
        .agg(*_contact_count_aggs()),
        first=F.min("event_date"),
        last=F.max("event_date"),
    )
    period_key = ["start_date", "end_date"]
    start = greatest("start_date", date_literal(date_bounds["first"] or date.max))
    end = least("end_date", date_literal(date_bounds["last"] or date.min))
    date_spine = explode(when(start <= end, sequence(start, end))).alias("event_date")
    return (
        contact_days.join(
            lookup(periods.select(*period_key).distinct().select("*", date_spine)),
            "event_date",
        )
        .groupBy(*period_key, "user_id", "contact_id")
        .agg(*totals("sent", "received"))
        .groupBy(*period_key, "user_id")
        .agg(*_message_metric_aggs())
        .drop("users_received", "message_rows")
    )


def is_sender() -> Column:
    return col("message_rows") > 0


def is_receiver() -> Column:
    return col("messages_received") > 0


def filter_bidirectional(message_days: DataFrame) -> DataFrame:
    """Keep user-days with both sent and received messages, as the daily load requires."""
    return message_days.filter(is_sender() & is_receiver()).select(
        *USER_DAY_KEY, *MESSAGE_MEASURES
    )


def with_profiles(
    message_days: DataFrame, profiles: DataFrame, keep_one_sided: bool = False
) -> DataFrame:
    """Join sender profiles, repeating each user-day for every attribute set the user sent with."""
    if keep_one_sided:
        return message_days.drop("message_rows").join(profiles, "user_id", "left")
    return filter_bidirectional(message_days).join(profiles, "user_id")


def _prefix_sender_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"sender_{name}" for name in PROFILE_COLUMNS})


def _fill_missing_values(joined: DataFrame) -> DataFrame:
    """Fill null attributes from the sender columns and null measures with 0."""
    return joined.select(
        *USER_DAY_KEY,
        *(nvl(name, f"sender_{name}").alias(name) for name in PROFILE_COLUMNS),
        *(zeroifnull(name).alias(name) for name in MEASURES),
    )


def join_user_days(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Full outer join both inputs on day and user, preferring non-null feed attributes.

    Attributes aren't part of the join key, so a user with several attribute sets is overcounted.
    """
    return _fill_missing_values(
        feed_days.join(
            _prefix_sender_columns(message_days), list(USER_FIRST_DAY_KEY), "full"
        )
    )


def build_unique_user_days(
    feed: DataFrame, messages: DataFrame, all_messages: DataFrame
) -> DataFrame:
    """Build exactly one row per day for each user who was active or received a message.

    Each attribute is the user's maximum value in that day's feed, falling back to their maximum in
    ``all_messages``.
    """
    join_key = list(USER_FIRST_DAY_KEY)
    feed_days = aggregate_max_attributes(
        feed.select("*", event_date()), join_key, PROFILE_COLUMNS, action_counts()
    )
    senders = _prefix_sender_columns(
        aggregate_max_attributes(all_messages, ["user_id"], PROFILE_COLUMNS)
    )
    joined = feed_days.join(aggregate_message_user_days(messages), join_key, "full")
    return _fill_missing_values(joined.join(senders, "user_id", "left"))
