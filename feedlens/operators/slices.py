"""Slices: the six measures aggregated by day and by OS, gender or age value.

Slices sum per-user metrics, so their ``users_sent`` and ``users_received`` count sender-receiver
pairs. :func:`build_user_cube` counts distinct users.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nvl,
    regexp_replace,
    struct,
    when,
)

from feedlens.functions.metrics import action_counts, sum_where, totals
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import unpivot_dimensions, union_by_name
from feedlens.operators.kpis import both_logs
from feedlens.operators.profiles import PROFILE_COLUMNS
from feedlens.operators.rollups import count_users_by_grouping_set
from feedlens.operators.user_days import (
    USER_FIRST_DAY_KEY,
    USER_DAY_KEY,
    aggregate_feed_user_days,
    is_receiver,
    is_sender,
    aggregate_message_user_days,
    filter_bidirectional,
)
from feedlens.sources.schemas import FEED_MEASURES, MEASURES, SLICES_SCHEMA

SLICE_KEY = ("event_date", "dimension", "dimension_value")


def _summed(unpivoted: DataFrame) -> DataFrame:
    return (
        unpivoted.groupBy(*SLICE_KEY)
        .agg(*totals(*MEASURES))
        .select(*SLICES_SCHEMA.names)
    )


def aggregate_slices(user_days: DataFrame) -> DataFrame:
    """Aggregate all three dimensions in one pass. Unknown values get a null ``dimension_value``."""
    return _summed(unpivot_dimensions(user_days, PROFILE_COLUMNS))


def drop_null_slices(slices: DataFrame) -> DataFrame:
    return slices.filter(col("dimension_value").isNotNull())


def aggregate_joined_slices(
    feed: DataFrame, messages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the non-null slices of :func:`~feedlens.operators.user_days.join_user_days`.

    Avoids its many-to-many join, which fans out for shared accounts with many attribute sets. Each
    feed row is weighted by its number of matching profiles, and only null attributes are looked up.
    """
    profiles = materialize(profiles)
    profile_counts = profiles.groupBy("user_id").agg(count("*").alias("partners"))
    message_days = filter_bidirectional(aggregate_message_user_days(messages)).join(
        profile_counts, "user_id"
    )
    user_days = aggregate_feed_user_days(feed).join(
        message_days, list(USER_FIRST_DAY_KEY), "full"
    )
    unpivoted = unpivot_dimensions(materialize(user_days), PROFILE_COLUMNS)

    weight = nvl("partners", lit(1))
    from_feed = unpivoted.withColumns({name: col(name) * weight for name in MEASURES})
    from_profiles = (
        unpivoted.filter(col("dimension_value").isNull() & col("partners").isNotNull())
        .groupBy(*USER_DAY_KEY, "dimension")
        .agg(*totals(*MEASURES))
        .join(unpivot_dimensions(profiles, PROFILE_COLUMNS), ["user_id", "dimension"])
    )
    return _summed(drop_null_slices(union_by_name(from_feed, from_profiles)))


def repaired_slices(slices: DataFrame) -> DataFrame:
    """Normalize labels like ``25.0`` to ``25`` and deduplicate to one row per slice.

    Keeps the duplicate with the largest measures, since a later load includes more events.
    """
    label = col("dimension_value")
    integer_label = regexp_replace(label, r"\A(-?[0-9]+)\.0\z", "$1")
    label = when(col("dimension").isin("age", "gender"), integer_label).otherwise(label)
    measures = struct(*MEASURES)
    return (
        slices.withColumn("dimension_value", label)
        .groupBy(*SLICE_KEY)
        .agg(
            F.max(measures).alias("kept"),
            count("*").alias("copies"),
            (F.min(measures) != F.max(measures)).alias("conflicting"),
        )
        .select(
            "event_date",
            "kept.*",
            "dimension",
            "dimension_value",
            "copies",
            "conflicting",
        )
    )


def count_excluded_messages(feed: DataFrame, message_days: DataFrame) -> DataFrame:
    """Count daily exclusions by the load's bidirectional and the report's feed-only filters."""
    feed_users = (
        feed.select("user_id", event_date()).distinct().withColumn("in_feed", lit(True))
    )
    sender = is_sender()
    receiver = is_receiver()
    no_feed = col("in_feed").isNull()
    return (
        message_days.join(feed_users, list(USER_FIRST_DAY_KEY), "left")
        .groupBy("event_date")
        .agg(
            F.sum("message_rows").alias("messages"),
            count_if(sender & receiver).alias("users_both"),
            count_if(~receiver).alias("users_sent_only"),
            count_if(~sender).alias("users_received_only"),
            sum_where("messages_sent", ~receiver).alias("sent_lost"),
            sum_where("messages_received", ~sender).alias("received_lost"),
            count_if(sender & no_feed).alias("senders_without_feed"),
            sum_where("message_rows", no_feed).alias("messages_without_feed"),
        )
    )


def build_user_cube(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count distinct users and events per day for every combination of OS, gender and age."""
    is_active = col("acts")
    measures = [*FEED_MEASURES, "messages"]
    received = messages.withColumn("user_id", col("receiver_id")).dropna(
        subset="user_id"
    )
    user_days = (
        union_by_name(both_logs(feed, messages), received)
        .groupBy(
            event_date(),
            isnotnull("is_message").alias("acts"),
            "user_id",
            *PROFILE_COLUMNS,
        )
        .agg(*action_counts(), count_if("is_message").alias("messages"))
    )
    grouping_sets = [
        c
        for size in range(len(PROFILE_COLUMNS) + 1)
        for c in combinations(PROFILE_COLUMNS, size)
    ]
    dimensions = when(col("subset") == "", "all").otherwise(col("subset"))
    return (
        count_users_by_grouping_set(
            user_days, ["event_date", "acts"], grouping_sets, measures
        )
        .groupBy("event_date", dimensions.alias("dimensions"), *PROFILE_COLUMNS)
        .agg(
            sum_where("people", is_active).alias("users"),
            *totals(*measures),
            sum_where("people", ~is_active).alias("receivers"),
        )
    )
