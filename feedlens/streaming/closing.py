"""Finalized metrics for closed 15-minute slots, and alert evaluation on those metrics."""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, nvl, sequence, struct, when
from pyspark.sql.types import StructType

from feedlens.functions.metrics import action_counts, totals
from feedlens.functions.times import (
    event_slot,
    shift_timestamp,
    slot_end,
    steps_since_epoch,
    utc_date,
)
from feedlens.lineage import cached, materialize_and_measure
from feedlens.operators.bands import BandRule, judged, with_alert_text
from feedlens.operators.frames import unpivot_metrics, union_by_name
from feedlens.operators.series import METRIC_KEY, get_latest_points
from feedlens.operators.slots import FEED_METRICS, MESSAGE_METRICS, with_slot_labels
from feedlens.periods import SLOT
from feedlens.sinks.ledger import LogStructuredTable
from feedlens.sinks.outbox import Outbox
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.schemas import TABLE_SCHEMAS

GRACE_PERIOD = timedelta(minutes=15)

_POINTS_SCHEMA = "metric string, slot timestamp, value double"
_ALERT_RESULTS_SCHEMA = (
    f"{_POINTS_SCHEMA}, down double, up double, is_alert boolean, day date"
)


class SlotMetricSpec(NamedTuple):
    """A log's per-slot metrics. ``metrics`` names the distinct user count, then the ``counts``."""

    name: str
    log: str
    metrics: tuple[str, ...]
    counts: Callable[[], list[Column]]


FEED_SPEC = SlotMetricSpec("feed", "feed_actions", FEED_METRICS, action_counts)
MESSAGE_SPEC = SlotMetricSpec(
    "message",
    "message_actions",
    MESSAGE_METRICS,
    lambda: [count("*").alias("messages")],
)


class ClosedSlotStore:
    """Stores a log's closed-slot aggregates and its rejected rows, each with a ``reason``.

    Every row is either aggregated or rejected. Open slots are stored as one row per user, which
    keeps distinct user counts exact without accumulating an unbounded set in a single row.
    """

    def __init__(
        self,
        folder: OutputFolder,
        kind: SlotMetricSpec,
        grace: timedelta = GRACE_PERIOD,
    ):
        self._kind, self._grace = kind, grace
        self._users, *self._measures = kind.metrics
        measures_ddl = ", ".join(f"{name} long" for name in self._measures)
        schema = (
            f"slot timestamp, day date, hm string, {self._users} long, {measures_ddl}"
        )
        self.slots = folder.table(f"closed_{kind.name}_slots", schema, "day")
        schema = StructType(
            [*TABLE_SCHEMAS[kind.log], *StructType.fromDDL("reason string, batch int")]
        )
        name = f"{kind.name}_rows_set_aside"
        self._set_aside = folder.table(name, schema, "batch", clustered=True)
        self._open = LogStructuredTable(
            self.slots.location.note("open"),
            f"slot timestamp, user_id long, {measures_ddl}",
            lambda df: df.groupBy("slot", "user_id").agg(*totals(*self._measures)),
        )

    def _is_closed(self, time_col: str) -> Column:
        return steps_since_epoch(time_col, SLOT) < lit(
            self._open.marks.get("closed_before")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch into the open slots and store its rejected rows, in a single pass."""
        if self._open.has_taken(batch_id):
            return
        ingested_at = col("ingested_at")
        reason = (
            when(ingested_at < col("time"), "early")
            .when(ingested_at >= shift_timestamp(slot_end("time"), self._grace), "late")
            .when(self._is_closed("time"), "slot_closed")
        )
        row_struct = struct(
            *TABLE_SCHEMAS[self._kind.log].names, reason.alias("reason")
        )
        rejected_row = when(reason.isNotNull(), row_struct).alias("aside")
        stats = F.max("time").alias("last_time"), count("*").alias("n")
        is_accepted = col("aside").isNull()
        slot_cutoff = steps_since_epoch(
            shift_timestamp("last_time", -self._grace), SLOT
        )
        agg_df, observed = materialize_and_measure(
            batch_df.groupBy(event_slot(), "user_id", rejected_row).agg(
                *self._kind.counts(), *stats
            ),
            reached=F.max(when(is_accepted, slot_cutoff)),
        )
        rejected_df = agg_df.filter(~is_accepted).withColumn(
            "copy", explode(sequence(lit(1), "n"))
        )
        self._set_aside.replace_partitions(
            rejected_df.select("aside.*", lit(batch_id).alias("batch"))
        )
        watermark = max(
            {observed["reached"], self._open.marks.get("reached")} - {None},
            default=None,
        )
        self._open.add(agg_df.filter(is_accepted), batch_id, reached=watermark)

    def close(self, on_close: Callable[[DataFrame], None] | None = None) -> None:
        """Append newly closed slots and pass their metrics to ``on_close``, if given.

        A slot closes once an accepted event's time reaches the slot's end plus the grace period.
        """
        watermark = self._open.marks.get("reached")
        if watermark == self._open.marks.get("appended_before"):
            return
        # Mark the slots closed first, so an appended slot cannot accept more rows after a restart.
        if watermark != self._open.marks.get("closed_before"):
            self._open.mark(closed_before=watermark)
        state_df = self._open.read()
        agg_exprs = count("*").alias(self._users), *totals(*self._measures)
        closed_df = (
            state_df.filter(self._is_closed("slot")).groupBy("slot").agg(*agg_exprs)
        )
        self.slots.append_new(with_slot_labels(closed_df), ["slot"])
        if on_close:
            on_close(unpivot_metrics(closed_df, ["slot"], self._kind.metrics))
        self._open.replace(
            state_df.filter(~self._is_closed("slot")), appended_before=watermark
        )


class AlertResultStore:
    """Stores one alert result per metric and closed slot, evaluated against the preceding slots.

    The recent points needed as a baseline are stored separately, so evaluation cost does not grow
    with the history.
    """

    def __init__(self, folder: OutputFolder, channel: str, rule: BandRule):
        self._outbox = Outbox(folder, channel)
        self._rule = rule
        self.verdicts = folder.table("verdicts", _ALERT_RESULTS_SCHEMA, "day")
        self._baseline = LogStructuredTable(
            self.verdicts.location.note("baseline"), _POINTS_SCHEMA
        )

    def judge(self, points_df: DataFrame) -> None:
        """Evaluate points newer than their metric's last evaluated slot and publish any alerts."""
        last_evaluated_slot = F.max(when(col("is_old"), col("slot")))
        is_evaluated = col("slot") <= last_evaluated_slot.over(
            Window.partitionBy(*METRIC_KEY)
        )
        series_df = (
            union_by_name(
                self._baseline.read().withColumn("is_old", lit(True)), points_df
            )
            .withColumn("is_new", ~nvl(is_evaluated, lit(False)))
            .filter("is_old OR is_new")
        )
        with cached(judged(series_df, rule=self._rule)) as series_df:
            results_df = series_df.filter("is_new").withColumn("day", utc_date("slot"))
            if results_df.isEmpty():
                return
            self._outbox.publish_alerts(with_alert_text(results_df))
            self.verdicts.append_new(results_df, ["metric", "slot"])
            self._baseline.replace(
                get_latest_points(series_df, count=self._rule.memory)
            )
