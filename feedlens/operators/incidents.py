"""Grouping of consecutive alerts into incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    format_string,
    lead,
    lit,
    max_by,
    when,
)

from feedlens.functions.times import format_time_of_day, utc_date
from feedlens.operators.series import in_order


def incidents(evaluated_df: DataFrame) -> DataFrame:
    """Return one incident per ``log`` and run of consecutive slots with at least one alert.

    ``resolved_slot`` is the log's first slot after the run, or null if the incident is still open.
    """
    log_window = in_order(["log"])
    is_normal = col("spikes") + col("drops") == 0
    alerting_metrics = array_sort(array_distinct(flatten(collect_set("metrics"))))
    return (
        evaluated_df.groupBy("log", "slot")
        .agg(
            count_if(col("direction") == "spike").alias("spikes"),
            count_if(col("direction") == "drop").alias("drops"),
            collect_set(when(col("is_alert"), col("metric"))).alias("metrics"),
        )
        .withColumn("calm_slots_before", count_if(is_normal).over(log_window))
        .withColumn("next_slot", lead("slot").over(log_window))
        .filter(~is_normal)
        .groupBy("log", "calm_slots_before")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.sum("spikes").alias("spikes"),
            F.sum("drops").alias("drops"),
            array_join(alerting_metrics, ",").alias("metrics"),
            max_by("next_slot", "slot").alias("resolved_slot"),
        )
        .drop("calm_slots_before")
    )


def _format_slot(slot: str) -> Column:
    return concat(
        utc_date(slot).cast("string"), lit(" "), format_time_of_day(slot), lit(" UTC")
    )


def format_incident_opened() -> Column:
    return format_string(
        "Incident in %s since %s: %s", "log", _format_slot("first_slot"), "metrics"
    )


def format_incident_resolved() -> Column:
    """Return the resolution message, or null if the incident is still open."""
    return concat(
        format_incident_opened(), lit("\nResolved at "), _format_slot("resolved_slot")
    )
