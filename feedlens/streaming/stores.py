"""Tables updated incrementally from numbered batches, by a stream or a scheduled job.

Merges are idempotent: replaying a batch, after a complete or an interrupted run, leaves the same
tables as processing it once. Results do not depend on the order in which rows arrive.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedlens.functions.metrics import action_counts, ctr, totals
from feedlens.functions.times import event_date, event_slot, slot_end, utc_date
from feedlens.lineage import materialize, materialize_and_measure
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import find_new_keys
from feedlens.operators.profiles import sender_profiles
from feedlens.operators.user_days import (
    USER_DAY_KEY,
    aggregate_contact_days,
    merge_contact_days,
)
from feedlens.sinks.ledger import LogStructuredTable
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.files import Location
from feedlens.sources.schemas import EVENT_KEY, FEED_MEASURES, MEASURES

CORRECTION_DAYS = 1

# Below this size, creating and opening small files costs more than shuffling their rows.
_MIN_ROWS_PER_FILE = 1000

_CONTACT_DAYS_SCHEMA = """event_date date, user_id long, contact_id long, views long, likes long,
    feed_rows long, sent long, received long, delivery int"""
_EVENTS_SCHEMA = "time timestamp, user_id long, post_id long, action string"
_DAILY_METRICS_SCHEMA = (
    "event_date date, dau long, events long, views long, likes long, ctr double"
)
_MESSAGE_SLOTS_SCHEMA = (
    "slot timestamp, message_users long, messages long, late_messages long, day date"
)
_PROFILES_SCHEMA = "user_id long, os string, gender int, age int"
_UNITS_SCHEMA = """exp_group int, user_id long, views long, likes long,
    first_time timestamp, last_time timestamp"""


def _collect_batch_dates(df: DataFrame) -> tuple[DataFrame, list[date]]:
    df, metrics = materialize_and_measure(df, days=collect_set("event_date"))
    return df, sorted(metrics["days"])


def _has_enough_rows_per_file(
    df: DataFrame, row_count: int, dates: Sequence[date]
) -> bool:
    """Return whether a checkpoint has enough rows for each partition to write one file per date."""
    return row_count >= _MIN_ROWS_PER_FILE * len(dates) * df.rdd.getNumPartitions()


class _SeenKeyStore(LogStructuredTable):
    """Tracks the keys seen per date. Counting only new keys makes distinct counts additive.

    A batch must write its keys last, so that a retry before that point finds the same new keys.
    """

    def __init__(self, location: Location, key: str):
        super().__init__(location, f"event_date date, {key}", by_day=True)

    def unseen(self, keys: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Return the keys that are not yet stored. ``keys`` must already be distinct.

        Stored keys are filtered during the scan to avoid shuffling them.
        """
        keys = keys.select(*self._schema.names)
        return (
            keys
            if self.is_empty()
            else materialize(find_new_keys(keys, self.read(dates)))
        )


class _RunningTotalStore(LogStructuredTable):
    """Running totals per date and key. Each batch writes only its own increments."""

    def __init__(self, location: Location, key: Sequence[str], measures: Sequence[str]):
        columns = ["event_date date", *key, *(f"{name} long" for name in measures)]
        schema = StructType.fromDDL(", ".join(columns))
        self._key = schema.names[: -len(measures)]
        self._measures = measures
        super().__init__(location, schema, self._summed, by_day=True)

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = (zeroifnull(F.sum(name)).alias(name) for name in self._measures)
        return df.groupBy(*self._key).agg(*sums)

    def increase(self, batch_id: int, *increments: DataFrame) -> None:
        """Add a batch's increments. Each DataFrame has the key columns and any of the measures."""
        self.add(self._summed(union_by_name(*increments)), batch_id)


class UserDayStore:
    """Maintains the user-day table and the per-contact, per-delivery counts it is derived from.

    A delivery overwrites only its own counts, then the affected dates are recomputed from all
    deliveries. Any delivery can therefore be reprocessed, with more or fewer rows.
    """

    def __init__(self, folder: OutputFolder):
        self._contacts = folder.table(
            "user_days_contacts", _CONTACT_DAYS_SCHEMA, "event_date", "delivery"
        )
        schema = merge_contact_days(self._contacts.read([])).schema
        self.user_days = folder.table("user_days", schema, "event_date")

    def merge(self, activity: DataFrame, delivery_id: int) -> None:
        """Merge a delivery with the schema of :func:`~feedlens.operators.user_days.activity`."""
        dates = self._contacts.replace_part(
            aggregate_contact_days(activity), delivery_id
        )
        written_dates = self.user_days.replace_partitions(
            merge_contact_days(self._contacts.read(dates))
        )
        self.user_days.empty_days(set(dates) - set(written_dates))


class LiveUserDayStore:
    """Maintains the user-day table from micro-batches, writing only the users in each batch."""

    def __init__(self, folder: OutputFolder):
        location = folder.location / "live_user_days"
        measures = (*MEASURES, "feed_rows", "message_rows")
        self.user_days = _RunningTotalStore(location, ["user_id long"], measures)
        self._contacts = _SeenKeyStore(
            location.note("contacts"), "user_id long, contact_id long"
        )

    def merge(self, activity: DataFrame, batch_id: int) -> None:
        contacts, dates = _collect_batch_dates(aggregate_contact_days(activity))
        has_receiver = col("contact_id").isNotNull()
        new_contacts = self._contacts.unseen(
            contacts.filter(has_receiver & (col("sent") > 0)), dates
        )
        counts = contacts.withColumn("messages_sent", when(has_receiver, col("sent")))
        self.user_days.increase(
            batch_id,
            counts.withColumnsRenamed(
                {"sent": "message_rows", "received": "messages_received"}
            ),
            new_contacts.withColumn("users_sent", lit(1)),
            new_contacts.select("event_date", "contact_id", lit(1)).toDF(
                *USER_DAY_KEY, "users_received"
            ),
        )
        self._contacts.add(new_contacts, batch_id)


class FeedMetricsStore:
    """Maintains daily feed metrics over deduplicated events, however late a duplicate arrives."""

    def __init__(self, folder: OutputFolder):
        self.days = folder.table(
            "feed_kpis", _DAILY_METRICS_SCHEMA, "event_date", clustered=True
        )
        state_location = self.days.location.note
        self._totals = _RunningTotalStore(
            state_location("totals"), [], ("dau", "events", *FEED_MEASURES)
        )
        self._events = _SeenKeyStore(state_location("events"), _EVENTS_SCHEMA)
        self._users = _SeenKeyStore(state_location("users"), "user_id long")

    def merge(self, feed: DataFrame, batch_id: int) -> None:
        events, dates = _collect_batch_dates(
            feed.select(*EVENT_KEY).distinct().select(event_date(), "*")
        )
        events = self._events.unseen(events, dates)
        new_users = self._users.unseen(
            materialize(events.select(*USER_DAY_KEY).distinct()), dates
        )
        counts = events.groupBy("event_date").agg(
            count("*").alias("events"), *action_counts()
        )
        counts, metrics = materialize_and_measure(
            counts, events=zeroifnull(F.sum("events"))
        )
        self._totals.increase(batch_id, counts, new_users.withColumn("dau", lit(1)))
        self.days.replace_partitions(self._totals.read(dates).withColumn("ctr", ctr()))
        self._users.add(new_users, batch_id)
        # Deduplication distributed the events evenly, so they can be written without repartitioning.
        self._events.add(
            events,
            batch_id,
            clustered=_has_enough_rows_per_file(events, metrics["events"], dates),
        )


class MessageSlotStore:
    """Maintains 15-minute message counts, accepting late rows until the end of the next day."""

    def __init__(self, folder: OutputFolder):
        self.slots = folder.table("live_message_slots", _MESSAGE_SLOTS_SCHEMA, "day")
        state_location = self.slots.location.note
        measures = ("message_users", "messages", "late_messages")
        self._totals = _RunningTotalStore(
            state_location("totals"), ["slot timestamp"], measures
        )
        self._senders = _SeenKeyStore(
            state_location("senders"), "slot timestamp, user_id long"
        )

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        ingested_at = col("ingested_at")
        days_late = datediff(utc_date(ingested_at), utc_date("time"))
        late_count = count_if(ingested_at >= slot_end("time")).alias("late_messages")
        senders, dates = _collect_batch_dates(
            messages.filter(
                (ingested_at >= col("time")) & (days_late <= CORRECTION_DAYS)
            )
            .groupBy(event_date(), event_slot(), "user_id")
            .agg(count("*").alias("messages"), late_count)
        )
        new_senders = self._senders.unseen(senders, dates)
        self._totals.increase(
            batch_id, senders, new_senders.withColumn("message_users", lit(1))
        )
        updated_totals = self._totals.read(dates).withColumnRenamed("event_date", "day")
        self.slots.replace_partitions(updated_totals)
        self._senders.add(new_senders, batch_id)


class UnitStore:
    """Maintains per-unit aggregates for a running experiment, writing only changed units."""

    def __init__(self, folder: OutputFolder):
        self.units = LogStructuredTable(
            folder.location / "live_units", _UNITS_SCHEMA, self._combined
        )

    @staticmethod
    def _combined(units: DataFrame) -> DataFrame:
        time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
            "last_time"
        )
        return units.groupBy("exp_group", "user_id").agg(
            *totals(*FEED_MEASURES), *time_bounds
        )

    def merge(self, feed: DataFrame, batch_id: int) -> None:
        time_bounds = F.min("time").alias("first_time"), F.max("time").alias(
            "last_time"
        )
        units = feed.filter(col("exp_group").isNotNull()).groupBy(
            "exp_group", "user_id"
        )
        self.units.add(units.agg(*action_counts(), *time_bounds), batch_id)


class ProfileStore:
    """Stores every distinct combination of attributes seen for each sender."""

    def __init__(self, folder: OutputFolder):
        self.profiles = folder.table("sender_profiles", _PROFILES_SCHEMA)

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        self.profiles.append_new(sender_profiles(messages), self.profiles.schema.names)
