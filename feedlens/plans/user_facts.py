"""User-day fact tables and user profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from feedlens.operators import user_days
from feedlens.operators.frames import union_by_name
from feedlens.operators.profiles import (
    find_attribute_conflicts,
    get_latest_profiles,
    merged_profiles,
    sender_profiles,
)
from feedlens.operators.user_days import USER_DAY_KEY
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import DELIVERY_DAYS
from feedlens.plans.inputs import read_events
from feedlens.sinks.deliveries import ingest_deliveries
from feedlens.sinks.ledger import LogStructuredTable
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.schemas import ATTRIBUTES, MEASURES, MESSAGE_MEASURES
from feedlens.sources.tables import read_feed, read_logs, read_messages
from feedlens.streaming.stores import UserDayStore


def feed_user_day(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count views and likes per day, user and attribute set (the feed side of the daily load)."""
    return user_days.aggregate_feed_user_days(read_feed(spark, data_dir, period))


def messages_sent(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count messages sent and distinct receivers per user and day."""
    return user_days.aggregate_sender_days(read_messages(spark, data_dir, period))


def messages_received(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count messages received and distinct senders per user and day."""
    return user_days.aggregate_receiver_days(read_messages(spark, data_dir, period))


def message_user_day(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count daily messages and distinct contacts in each direction for every sender or receiver."""
    daily_counts = user_days.aggregate_message_user_days(
        read_messages(spark, data_dir, period)
    )
    return daily_counts.select(*USER_DAY_KEY, *MESSAGE_MEASURES)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's distinct attribute sets across all history, along with their count."""
    profile_count = count("*").over(Window.partitionBy("user_id")).alias("profiles")
    senders = sender_profiles(read_messages(spark, data_dir))
    return senders.select("user_id", "gender", "age", "os", profile_count)


def attach_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Join message user-days to user profiles (the message side of the daily load).

    Users who only sent or only received on a day are excluded unless ``keep_one_sided`` is set.
    """
    daily_counts = user_days.aggregate_message_user_days(
        read_messages(spark, data_dir, period)
    )
    profiles = sender_profiles(read_messages(spark, data_dir))
    joined = user_days.with_profiles(daily_counts, profiles, keep_one_sided)
    return joined.select(*USER_DAY_KEY, "gender", "os", "age", *MESSAGE_MEASURES)


def merged_user_day(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Join the feed and message sides on day and user, as input to the daily load's aggregation."""
    joined = user_days.join_user_days(
        feed_user_day(spark, data_dir, period=period),
        attach_profiles(spark, data_dir, period=period, keep_one_sided=keep_one_sided),
    )
    return joined.select(*USER_DAY_KEY, "gender", "os", "age", *MEASURES)


def user_day_facts(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Merge feed and messages into exactly one row per day for each active user or receiver.

    Unlike ``merged_user_day``, this keeps users who only sent or only received, and produces no
    duplicate user-days.
    """
    logs = read_logs(spark, data_dir, period)
    return user_days.build_unique_user_days(
        *logs, all_messages=read_messages(spark, data_dir)
    )


def user_day_late_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_days: tuple[date, ...] = DELIVERY_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Merge new and late-arriving rows into the user-day table, rewriting only affected days.

    Each of ``delivery_days`` is the ingestion date on which a new delivery starts. These dates are
    persisted, so a daily run only passes its own date. An earlier delivery is reprocessed only if
    the logs contain new rows for it.
    """
    store = UserDayStore(OutputFolder(spark, output))

    def merge(delivery_logs: list[DataFrame], delivery_id: int, row_count: int) -> None:
        store.merge(user_days.activity(*delivery_logs), delivery_id)

    ingest_deliveries(
        store.user_days.location, read_logs(spark, data_dir), delivery_days, merge
    )
    return store.user_days.read().select(
        *USER_DAY_KEY, *MEASURES, "first_delivery", "last_delivery"
    )


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_days: tuple[date, ...] = DELIVERY_DAYS[:1],
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest profile per user; late or duplicate rows never overwrite a newer profile.

    Rows are ingested in deliveries, as in ``user_day_late_refresh``, and each delivery writes only
    the users it contains.
    """
    location = OutputFolder(spark, output).location / "profiles"
    logs = read_logs(spark, data_dir)
    profiles = LogStructuredTable(
        location, get_latest_profiles(union_by_name(*logs)).schema, merged_profiles
    )

    def merge(delivery_logs: list[DataFrame], delivery_id: int, row_count: int) -> None:
        profiles.add(
            get_latest_profiles(union_by_name(*delivery_logs)),
            f"delivery {delivery_id} of {row_count} rows",
        )

    ingest_deliveries(location, logs, delivery_days, merge)
    return profiles.read().select("user_id", *ATTRIBUTES, "first_seen", "last_seen")


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with conflicting attributes, whom the daily load and app report overcount."""
    return find_attribute_conflicts(read_events(spark, data_dir))
