"""Experiment group assignment of users over time.

Nearly every user stays in one group and is represented by a single row. Only the histories of
*crossover users*, who appear in several groups, are sorted. One such user can account for a large
share of the log, so histories are sorted in one-minute blocks whose results are then combined.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    nvl,
    struct,
    when,
)

from feedlens.functions.times import event_date, steps_since_epoch
from feedlens.lineage import materialize
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import with_running_aggregate

_BLOCK = timedelta(minutes=1)
_BLOCKS_PER_TIER = 120
_OBSERVATION_COLUMNS = ("user_id", "time", "exp_group")
_MESSAGE_ROLES = ("sender", "receiver")


class _GroupHistories(NamedTuple):
    """Each user's first observation (null group for crossover users), and crossover histories."""

    users: DataFrame
    moves: DataFrame


def _aggregate_group_range(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the earliest ``time`` and the min (``exp_group``) and max (``top_group``) group per key."""
    min_exprs = [F.min(name).alias(name) for name in ("time", "exp_group")]
    return materialize(
        df.groupBy(*key_cols).agg(*min_exprs, F.max("top_group").alias("top_group"))
    )


def _build_group_histories(feed: DataFrame) -> _GroupHistories:
    """Build group histories, reducing each single-group day of a crossover user to its first event."""
    events = feed.filter(col("exp_group").isNotNull()).select(
        *_OBSERVATION_COLUMNS, event_date()
    )
    user_days = _aggregate_group_range(
        events.withColumn("top_group", col("exp_group")), "user_id", "event_date"
    )
    users = _aggregate_group_range(user_days, "user_id")

    is_multi_group = col("exp_group") < col("top_group")
    crossover_users = users.filter(is_multi_group).select("user_id")
    join_keys = ["user_id", "event_date"]
    multi_group_events = lookup_join(
        events, user_days.filter(is_multi_group).select(*join_keys), join_keys, "semi"
    )
    crossover_events = union_by_name(
        user_days.filter(~is_multi_group)
        .join(crossover_users, "user_id", "semi")
        .select(*_OBSERVATION_COLUMNS),
        multi_group_events.select(*_OBSERVATION_COLUMNS).distinct(),
    )
    stable_group = when(~is_multi_group, col("exp_group"))
    return _GroupHistories(
        users.select("user_id", "time", stable_group.alias("exp_group")),
        crossover_events,
    )


def _with_earlier_group(timeline: DataFrame) -> DataFrame:
    """Add ``earlier_group``, the group of the user's last observation before each row.

    Observations with the same timestamp are ordered by group, with null groups last.
    """
    observation = when(col("exp_group").isNotNull(), struct("time", "exp_group"))
    return with_running_aggregate(
        materialize(timeline),
        F.max,
        {"sighting": observation},
        by=["user_id"],
        order=["time", asc_nulls_last("exp_group")],
        block=steps_since_epoch("time", _BLOCK),
        blocks_per_tier=_BLOCKS_PER_TIER,
    ).select(*timeline.columns, col("sighting_before.exp_group").alias("earlier_group"))


def find_crossover_users(feed: DataFrame) -> DataFrame:
    """Return users seen in multiple groups, with their switch count and first switch time."""
    is_switch = col("exp_group") != col("earlier_group")
    return (
        _with_earlier_group(_build_group_histories(feed).moves)
        .groupBy("user_id", "exp_group")
        .agg(
            F.min("time").alias("entered"),
            F.max("time").alias("left"),
            count_if(is_switch).alias("switches"),
            F.min(when(is_switch, col("time"))).alias("first_switch"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("group_count"),
            min_by("exp_group", struct("entered", "exp_group")).alias("first_group"),
            max_by("exp_group", struct("left", "exp_group")).alias("last_group"),
            F.sum("switches").alias("switches"),
            F.min("first_switch").alias("first_switch"),
        )
    )


def messages_with_groups(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return delivered messages with the sender's and receiver's groups as of the message time.

    Only messages involving a crossover user need the as-of lookup.
    """
    histories = _build_group_histories(feed)
    df = delivered_df = messages.filter(col("receiver_id").isNotNull()).select(
        "time", col("user_id").alias("sender"), col("receiver_id").alias("receiver")
    )
    was_seen = nvl(col("since") <= col("time"), lit(False))
    for role in _MESSAGE_ROLES:
        users = histories.users.toDF(role, "since", "stays_in")
        df = lookup_join(df, users, [role], "left", census=delivered_df).select(
            *df.columns,
            when(was_seen, col("stays_in")).alias(f"{role}_group"),
            (was_seen & col("stays_in").isNull()).alias(f"{role}_moves"),
        )
    df, has_crossover = materialize(df), col("sender_moves") | col("receiver_moves")

    as_of_keys = (
        df.filter(f"{role}_moves").select(col(role).alias("user_id"), "time")
        for role in _MESSAGE_ROLES
    )
    timeline = _with_earlier_group(
        union_by_name(union_by_name(*as_of_keys).distinct(), histories.moves)
    )
    as_of_groups = materialize(
        timeline.filter(col("exp_group").isNull()).drop("exp_group")
    )
    resolved_df = crossover_df = df.filter(has_crossover)
    for role in _MESSAGE_ROLES:
        role_groups = as_of_groups.toDF(role, "time", "moved_to")
        resolved_df = lookup_join(
            resolved_df, role_groups, [role, "time"], "left", census=crossover_df
        )
        resolved_df = resolved_df.withColumn(
            f"{role}_group", nvl("moved_to", f"{role}_group")
        ).drop("moved_to")
    return union_by_name(df.filter(~has_crossover), resolved_df).drop(
        "sender_moves", "receiver_moves"
    )


def message_spillover(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages, senders, receivers and contacts per sender group and receiver group."""
    group_cols = ["sender_group", "receiver_group"]
    return (
        messages_with_groups(feed, messages)
        .groupBy(*group_cols, *_MESSAGE_ROLES)
        .agg(count("*").alias("messages"))
        .groupBy(*group_cols)
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("sender").alias("senders"),
            count_distinct("receiver").alias("receivers"),
            count("*").alias("contacts"),
        )
        .withColumn(
            "share",
            col("messages")
            / F.sum("messages").over(Window.partitionBy("sender_group")),
        )
    )
