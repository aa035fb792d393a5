"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import materialize
from feedlens.operators.kpis import both_logs
from feedlens.operators.units import (
    build_experiment_units,
    get_experiments_period,
    label_arms,
    build_units,
)
from feedlens.periods import ALL_TIME, Period
from feedlens.sources.tables import read_feed, read_logs


def read_arm_units(
    spark: SparkSession, data_dir: str, period: Period, groups: tuple[int, int]
) -> DataFrame:
    """Return the units of two experiment arms, materialized so the log is scanned only once."""
    return materialize(
        label_arms(build_units(read_feed(spark, data_dir, period)), groups)
    )


def read_experiment_units(
    spark: SparkSession, data_dir: str, experiments: DataFrame
) -> DataFrame:
    """Return the units of registered experiments, reading only the date range they cover."""
    return build_experiment_units(
        read_feed(spark, data_dir, get_experiments_period(experiments)), experiments
    )


def read_events(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the union of the feed and message logs with an ``is_message`` flag."""
    return both_logs(*read_logs(spark, data_dir, period))
