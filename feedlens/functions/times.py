"""UTC time bucketing by day, month and 15-minute slot, computed from epoch seconds."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from feedlens.functions import ColumnOrName
from feedlens.periods import DAY, SLOT


def steps_since_epoch(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the ``step``-sized bucket containing a timestamp; negative before 1970."""
    return floor(unix_seconds(timestamp) / int(step.total_seconds()))


def step_start(index: Column, step: timedelta) -> Column:
    """Return a bucket's start timestamp; the inverse of :func:`steps_since_epoch`."""
    return timestamp_seconds(index.cast("long") * int(step.total_seconds()))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(steps_since_epoch(timestamp, DAY).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return step_start(unix_date(day), DAY)


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def slot_start(timestamp: ColumnOrName) -> Column:
    """Floor a timestamp to its 15-minute slot. The start boundary is inclusive."""
    return step_start(steps_since_epoch(timestamp, SLOT), SLOT)


def slot_end(timestamp: ColumnOrName) -> Column:
    return step_start(steps_since_epoch(timestamp, SLOT) + 1, SLOT)


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add a fixed duration. Interval arithmetic would depend on DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + offset // timedelta.resolution)


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the UTC time of day as 24-hour ``HH:MM``."""
    minute_of_day = pmod(steps_since_epoch(timestamp, timedelta(minutes=1)), 24 * 60)
    return format_string("%02d:%02d", floor(minute_of_day / 60), minute_of_day % 60)


def event_date(alias: str = "event_date") -> Column:
    """Return the UTC date of a log event."""
    return utc_date("time").alias(alias)


def event_slot() -> Column:
    """Return the start of the 15-minute slot containing a log event."""
    return slot_start("time").alias("slot")
