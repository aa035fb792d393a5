"""Event-time intervals. Days and 15-minute slots are always in UTC."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

DAY = timedelta(days=1)
SLOT = timedelta(minutes=15)


def midnight(day: date) -> datetime:
    """Return 00:00 UTC on the given day."""
    return datetime.combine(day, time.min, UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def date_literal(day: date) -> Column:
    """Return a date literal column. Unlike ``lit``, this supports years before 1000."""
    return lit(day.isoformat()).cast("date")


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Return a predicate matching a date column against any of ``days``."""
    return col(column).isin([date_literal(day) for day in sorted(days)])


def floor_to_slot(timestamp: datetime) -> datetime:
    """Round a timestamp down to the start of its 15-minute slot."""
    timestamp = as_utc(timestamp)
    return timestamp - (timestamp - midnight(timestamp.date())) % SLOT


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if timestamp := getattr(self, bound):
                object.__setattr__(self, bound, as_utc(timestamp))
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends, got {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.first_day or 'any'}..{self.last_day or 'any'}"

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Period:
        """Return the period of whole days from ``first_day`` to ``last_day``, inclusive."""
        return cls(midnight(first_day), midnight(last_day) + DAY)

    @classmethod
    def days_before(cls, run_date: date, num_days: int) -> Period:
        """Return the ``num_days`` complete days before ``run_date``; 1 means yesterday only."""
        return cls(midnight(run_date) - num_days * DAY, midnight(run_date))

    @classmethod
    def closed_slots_since_yesterday(cls, run_time: datetime) -> Period:
        """Return the period from 00:00 yesterday to the start of the slot open at ``run_time``."""
        open_slot = floor_to_slot(run_time)
        return cls(midnight(open_slot.date()) - DAY, open_slot)

    @property
    def first_day(self) -> date | None:
        return self.start and self.start.date()

    @property
    def last_day(self) -> date | None:
        return self.end and (self.end - timedelta.resolution).date()

    @property
    def is_whole_days(self) -> bool:
        return all(
            bound.time() == time.min for bound in (self.start, self.end) if bound
        )

    def touches(self, day: date) -> bool:
        return (self.first_day or date.min) <= day <= (self.last_day or date.max)

    def days(self) -> list[date]:
        """Return every day that overlaps the period."""
        if not (self.start and self.end):
            raise ValueError("an open period has no list of days")
        return [
            self.first_day + n * DAY
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    def contains(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to Parquet."""
        predicate = lit(True)
        if self.start:
            predicate &= col(column) >= self.start
        if self.end:
            predicate &= col(column) < self.end
        return predicate

    def contains_day(self, column: str) -> Column:
        """Return a predicate matching a date column against the days that overlap the period."""
        first_day = self.first_day or date.min
        last_day = self.last_day or date.max
        return col(column).between(date_literal(first_day), date_literal(last_day))


ALL_TIME = Period()
