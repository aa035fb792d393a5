"""Incremental ingestion of log rows in deliveries: numbered batches split by ingestion date."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from feedlens.functions.times import utc_date
from feedlens.operators.frames import union_by_name
from feedlens.periods import Period, midnight
from feedlens.sources.files import Location


def ingest_deliveries(
    table_location: Location,
    logs: Sequence[DataFrame],
    start_dates: Iterable[date],
    merge: Callable[[list[DataFrame], int, int], None],
) -> None:
    """Call ``merge`` with the log rows, ID and row count of each pending delivery.

    Each of ``start_dates`` up to the latest ingestion date starts a delivery. These boundaries are
    persisted, so later runs only need to pass new ones. Each delivery's merged row count is also
    persisted. A delivery is pending whenever its count in the logs differs, so late-arriving files
    are always picked up.
    """
    arrivals = union_by_name(
        *(log.select(utc_date("ingested_at").alias("day")) for log in logs)
    )
    rows_per_day = dict(arrivals.groupBy("day").count().collect())

    state_dir = table_location.note("deliveries")
    boundaries = [date.fromisoformat(name) for name in state_dir.names("[0-9]*")]
    for day in sorted(set(start_dates)):
        if (
            max(boundaries, default=date.min)
            < day
            <= max(rows_per_day, default=date.min)
        ):
            (state_dir / day.isoformat()).write_text("")
            boundaries.append(day)

    for delivery_id, bounds in enumerate(
        pairwise([None, *map(midnight, boundaries), None])
    ):
        period, status_file = Period(*bounds), state_dir / f"rows-of-{delivery_id}"
        row_count = sum(
            count for day, count in rows_per_day.items() if period.touches(day)
        )
        if status_file.read_text() != f"{row_count} rows":
            status_file.write_text("under way")
            merge(
                [log.filter(period.contains("ingested_at")) for log in logs],
                delivery_id,
                row_count,
            )
            status_file.write_text(f"{row_count} rows")
