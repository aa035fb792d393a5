"""Point-in-time metrics for past runs, using only the rows ingested by the start of each run.

An event is visible to hundreds of runs but is joined only to the first. Later runs include it
through running totals, so the log is scanned once with no join fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    dense_rank,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    nvl,
    sequence,
)

from feedlens.functions.metrics import ctr, is_like, is_view, totals
from feedlens.functions.times import (
    day_start,
    event_date,
    event_slot,
    slot_end,
    steps_since_epoch,
    utc_date,
)
from feedlens.operators.bands import BandRule, judged
from feedlens.operators.frames import unpivot_metrics, fill_missing_keys
from feedlens.operators.joins import lookup
from feedlens.operators.series import get_latest_points
from feedlens.operators.slots import MESSAGE_METRICS, METRICS
from feedlens.periods import ALL_TIME, DAY, SLOT, Period

_MAX_SLOT_INDEX = 2 * (DAY // SLOT)


def _slot_index(timestamp: Column | str) -> Column:
    """Return the clamped 15-minute slot offset from the start of ``day``, used as a range join bin."""
    offset = steps_since_epoch(timestamp, SLOT) - steps_since_epoch(
        day_start("day"), SLOT
    )
    return least(greatest(offset, lit(0)), lit(_MAX_SLOT_INDEX)).cast("int")


def _with_snapshot_index(snapshots: DataFrame) -> DataFrame:
    """Add ``turn``, the dense rank of ``started_at`` within each day, and its maximum, ``last_turn``."""
    day_window = Window.partitionBy("day")
    ranked_df = snapshots.withColumn(
        "turn", dense_rank().over(day_window.orderBy("started_at"))
    )
    return ranked_df.withColumn("last_turn", F.max("turn").over(day_window))


def _with_first_visible_snapshot(
    events: DataFrame, indexed_snapshots: DataFrame
) -> DataFrame:
    """Add the ``turn`` of the first snapshot of an event's day to include it; drop unmatched events."""
    previous_start = lag("started_at").over(
        Window.partitionBy("day").orderBy("started_at")
    )
    intervals = (
        indexed_snapshots.select("day", "started_at", "turn", "last_turn")
        .distinct()
        .withColumn("previous", previous_start)
        .withColumn(
            "cell",
            explode(sequence(_slot_index("previous"), _slot_index("started_at"))),
        )
    )
    visible_at = col("visible_at")
    return (
        events.withColumn("cell", _slot_index(visible_at))
        .join(lookup(intervals), ["day", "cell"])
        .filter(col("previous").isNull() | (col("previous") < visible_at))
        .filter(visible_at <= col("started_at"))
    )


def get_snapshot_period(snapshots: DataFrame) -> Period:
    """Return the date range covered by the snapshots, used to limit the log scan."""
    first_day, last_day = snapshots.agg(F.min("day"), F.max("day")).first()
    return Period.of_days(first_day, last_day) if first_day else ALL_TIME


def compute_counts_as_of(
    events: DataFrame,
    snapshots: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct ``users`` and events visible to each snapshot, per key within its day.

    A snapshot covers one ``day`` as of ``started_at``. Events need ``day``, ``user_id`` and
    ``visible_at``. ``conditions`` maps output column names to the predicates to count. Keys with no
    visible events are omitted.
    """
    key_cols = ["day", *by]
    indexed_snapshots = _with_snapshot_index(snapshots)
    snapshot_idx = col("turn")
    is_new_user = snapshot_idx == F.min(snapshot_idx).over(
        Window.partitionBy("user_id", *key_cols)
    )
    window = Window.partitionBy(*key_cols).orderBy(snapshot_idx)
    running_totals = {name: F.sum(name).over(window) for name in ("users", *conditions)}
    valid_through = nvl(lead(snapshot_idx).over(window) - 1, "last_turn")
    return (
        _with_first_visible_snapshot(events, indexed_snapshots)
        .groupBy(*key_cols, "user_id", "turn", "last_turn")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumn("users", is_new_user.cast("long"))
        .groupBy(*key_cols, "turn", "last_turn")
        .agg(*totals("users", *conditions))
        .withColumns({**running_totals, "last_turn": valid_through})
        .withColumn("turn", explode(sequence("turn", "last_turn")))
        .join(lookup(indexed_snapshots.drop("last_turn")), ["day", "turn"])
        .drop("turn", "last_turn")
    )


def compute_feed_kpis_as_of(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add point-in-time ``dau``, ``views``, ``likes`` and ``ctr`` to each snapshot."""
    events = feed.select("*", event_date("day"), col("ingested_at").alias("visible_at"))
    snapshot_times = snapshots.select("day", "started_at").distinct()
    counts = compute_counts_as_of(
        events, snapshot_times, [], {"views": is_view(), "likes": is_like()}
    )
    kpis = fill_missing_keys(
        counts.withColumnRenamed("users", "dau"), snapshots, dau=0, views=0, likes=0
    )
    return kpis.withColumn("ctr", ctr())


def build_monitor_snapshots(runs: DataFrame) -> DataFrame:
    """Build two snapshots per alert run: one for its start date and one for the previous day."""
    run_date = utc_date("started_at")
    return runs.select(
        "run_id",
        "started_at",
        explode(array(date_sub(run_date, 1), run_date)).alias("day"),
    )


def evaluate_alerts_as_of(
    events: DataFrame, snapshots: DataFrame, rule: BandRule
) -> DataFrame:
    """Evaluate ``rule`` for each metric on the latest closed slot visible to each alert run."""
    visible_at = greatest(slot_end("time"), "ingested_at").alias("visible_at")
    slot_counts = compute_counts_as_of(
        events.select("*", event_date("day"), event_slot(), visible_at),
        snapshots,
        ["is_message", "slot"],
        {"views": is_view(), "likes": is_like(), "messages": col("is_message")},
    )
    recent_slots = get_latest_points(
        slot_counts, ["run_id", "is_message"], rule.memory + 1
    ).withColumns({"feed_users": col("users"), "message_users": col("users")})
    series = unpivot_metrics(
        recent_slots, ["run_id", "is_message", "slot"], METRICS
    ).filter(col("metric").isin(*MESSAGE_METRICS) == col("is_message"))
    key_cols = ["run_id", "metric"]
    return get_latest_points(judged(series, key_cols, rule), key_cols)
