"""Write outbox messages for a chat or email relay to consume, along with their chart data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedlens.periods import midnight
from feedlens.sinks.tables import OutputFolder

_OUTBOX_SCHEMA = "channel string, kind string, key string, as_of timestamp, text string"
_MESSAGE_KEY = ("channel", "kind", "key", "as_of")


class Outbox:
    """Publishes a channel's messages to an output folder's ``outbox`` table, created if missing."""

    def __init__(self, folder: OutputFolder, channel: str):
        self._channel = channel
        self.messages = folder.table("outbox", _OUTBOX_SCHEMA)

    def publish(self, df: DataFrame, kind: str, key: Column, as_of: Column) -> None:
        """Queue each non-null ``text``, unless the channel already has that kind, key and time."""
        messages = df.filter(col("text").isNotNull()).select(
            lit(self._channel).alias("channel"),
            lit(kind).alias("kind"),
            key.cast("string").alias("key"),
            as_of.alias("as_of"),
            "text",
        )
        self.messages.append_new(messages, _MESSAGE_KEY)

    def publish_report(
        self, daily_reports: DataFrame, kind: str, run_date: date
    ) -> None:
        """Queue one report message per ``day`` and run date."""
        self.publish(daily_reports, kind, key=col("day"), as_of=lit(midnight(run_date)))

    def publish_alerts(self, alert_results: DataFrame) -> None:
        """Queue one message per alerted metric and slot, even if the slot is re-evaluated."""
        self.publish(alert_results, "alert", key=col("metric"), as_of=col("slot"))


def save_daily_chart(
    folder: OutputFolder,
    name: str,
    daily_df: DataFrame,
    metrics: Sequence[str],
    run_date: date,
) -> None:
    """Save one point per ``day`` and metric, overwriting the ``run_date`` partition."""
    points = daily_df.select("day", *(col(metric).cast("double") for metric in metrics))
    chart = points.unpivot("day", list(metrics), "metric", "value")
    chart = chart.withColumn("run_date", lit(run_date))
    table = folder.table(name, chart.schema, "run_date", clustered=True)
    table.replace_partitions(chart)
