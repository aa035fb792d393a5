"""Time series of the monitored metrics in 15-minute slots."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
)

from feedlens.functions import times
from feedlens.functions.metrics import action_counts, sum_where
from feedlens.functions.times import event_slot
from feedlens.operators.frames import unpivot_metrics, fill_missing_keys, union_by_name
from feedlens.operators.joins import lookup
from feedlens.operators.rollups import count_users_by_grouping_set
from feedlens.periods import SLOT, Period, floor_to_slot
from feedlens.sources.schemas import FEED_MEASURES

FEED_METRICS = ("feed_users", "views", "likes")
MESSAGE_METRICS = ("message_users", "messages")
METRICS = (*FEED_METRICS, *MESSAGE_METRICS)


def count_feed_slots(feed: DataFrame) -> DataFrame:
    user_count = count_distinct("user_id").alias("feed_users")
    return feed.groupBy(event_slot()).agg(user_count, *action_counts())


def count_message_slots(messages: DataFrame) -> DataFrame:
    user_count = count_distinct("user_id").alias("message_users")
    return messages.groupBy(event_slot()).agg(user_count, count("*").alias("messages"))


def with_slot_labels(slots: DataFrame) -> DataFrame:
    """Add each slot's date (``day``) and time of day (``hm``) after the ``slot`` column."""
    labels = times.utc_date("slot").alias("day"), times.format_time_of_day(
        "slot"
    ).alias("hm")
    return slots.select("slot", *labels, *slots.drop("slot").columns)


def build_monitored_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the five metric series. A log's metrics have no rows for slots without events."""
    return union_by_name(
        unpivot_metrics(count_feed_slots(feed), ["slot"], FEED_METRICS),
        unpivot_metrics(count_message_slots(messages), ["slot"], MESSAGE_METRICS),
    )


def build_segment_series(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the three feed metric series for every non-null value of each dimension."""
    user_slots = feed.groupBy(event_slot(), "user_id", *dimensions).agg(
        *action_counts()
    )
    slots = (
        count_users_by_grouping_set(
            user_slots, ["slot"], [[name] for name in dimensions], FEED_MEASURES
        )
        .withColumnsRenamed({"subset": "dimension", "people": "feed_users"})
        .withColumn(
            "dimension_value", coalesce(*(col(d).cast("string") for d in dimensions))
        )
        .filter(col("dimension_value").isNotNull())
    )
    return unpivot_metrics(
        slots, ["dimension", "dimension_value", "slot"], FEED_METRICS
    )


def fill_gaps(series: DataFrame, period: Period) -> DataFrame:
    """Zero-fill each metric's missing slots in the period and flag them with ``is_gap``."""
    start_epoch = int(floor_to_slot(period.start).timestamp())
    step = int(SLOT.total_seconds())
    grid = series.sparkSession.range(
        start_epoch, int(period.end.timestamp()), step, 1
    ).select(
        explode(lit(list(METRICS))).alias("metric"),
        timestamp_seconds("id").alias("slot"),
    )
    return fill_missing_keys(
        series.withColumn("is_gap", lit(False)), grid, value=0.0, is_gap=True
    )


def find_gaps(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find runs of empty slots between non-empty ones, with the row counts on either side."""
    slot_window = Window.partitionBy(*by).orderBy("slot")
    start, end = (
        times.steps_since_epoch(name, SLOT) for name in ("gap_start", "gap_end")
    )
    return (
        events.groupBy(*by, event_slot())
        .agg(count("*").alias("rows_before"))
        .withColumns(
            {
                "gap_start": times.slot_end("slot"),
                "gap_end": lead("slot").over(slot_window),
                "rows_after": lead("rows_before").over(slot_window),
            }
        )
        .withColumn("missing_slots", end - start)
        .filter(col("missing_slots") > 0)
        .select(
            *by, "gap_start", "gap_end", "missing_slots", "rows_before", "rows_after"
        )
    )


def compute_completeness(
    events: DataFrame, by: Sequence[str], wait_minutes: Sequence[int]
) -> DataFrame:
    """Compute the share of rows ingested less than each ``wait_minutes`` after their slot ends."""
    delay = unix_micros("ingested_at") - unix_micros(times.slot_end("time"))
    arrival_counts = [
        struct(
            lit(wait).alias("wait_minutes"),
            count_if(delay < timedelta(minutes=wait) // timedelta.resolution).alias(
                "arrived"
            ),
        )
        for wait in sorted(set(wait_minutes))
    ]
    return (
        events.groupBy(*by)
        .agg(array(*arrival_counts).alias("waits"), count("*").alias("total"))
        .select(*by, inline("waits"), "total")
        .withColumn("share", col("arrived") / col("total"))
    )


def compute_segment_contributions(
    feed: DataFrame, changes: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute each segment's ``share`` of feed metric changes, using only the slots involved.

    In each change, a ``metric`` moves from ``previous`` at ``previous_slot`` to ``value`` at ``slot``.
    """
    endpoints = lookup(
        changes.select(
            "metric",
            explode(array("previous_slot", "slot")).alias("slot"),
            col("slot").alias("step"),
            (col("value") - col("previous")).alias("step_size"),
        )
    )
    endpoint_events = feed.join(
        endpoints, times.slot_start("time") == col("slot"), "semi"
    )
    is_after = col("slot") == col("step")
    before = sum_where("value", ~is_after)
    after = sum_where("value", is_after)
    return (
        build_segment_series(endpoint_events, dimensions)
        .join(endpoints, ["metric", "slot"])
        .groupBy("metric", "step", "dimension", "dimension_value")
        .agg(
            before.alias("previous"),
            after.alias("value"),
            try_divide(after - before, F.max("step_size")).alias("share"),
        )
        .withColumnRenamed("step", "slot")
    )
