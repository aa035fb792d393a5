"""Copy the logs to a database in the session catalog and reconcile the copy with its source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from feedlens.functions.metrics import sum_where
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import unpivot_dimensions, union_by_name
from feedlens.operators.kpis import both_logs, with_log_name
from feedlens.sources.tables import (
    CATALOG_PREFIX,
    LOG_TABLES,
    get_table_location,
    qualify_name,
    read_logs,
)

_SIDES = ("in_source", "in_copy")


class CopyMismatchError(ValueError):
    """Raised when the column statistics of the copied logs differ from those of the source."""


def _unpivot_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value, stored as ``number`` or ``text`` with its column ``position``.

    Numeric grouping keys are smaller and faster than stringified values and column names. The
    unused field is 0 or empty because Spark's fast hash aggregation does not support null keys.
    """
    positions = {name: str(i) for i, name in enumerate(columns)}
    rows = rows.withColumnsRenamed(positions)
    numeric_columns = {
        name: unix_micros(name) if dtype == "timestamp" else col(name)
        for name, dtype in rows.select(*positions.values()).dtypes
        if dtype in ("int", "bigint", "timestamp")
    }
    rows = rows.withColumns(
        {f"number_{name}": value for name, value in numeric_columns.items()}
    )
    rows = rows.withColumns(dict.fromkeys(numeric_columns, lit("")))
    number = lit(0)
    for name in numeric_columns:
        number = when(col("position") == int(name), col(f"number_{name}")).otherwise(
            number
        )
    return (
        unpivot_dimensions(rows, list(positions.values()))
        .withColumn("position", col("dimension").cast("int"))
        .withColumn("number", number)
        .withColumnRenamed("dimension_value", "text")
    )


def _compute_column_stats(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per day and column for the source and copy."""
    rows = union_by_name(
        *(log.withColumn(side, lit(1)) for side, log in zip(_SIDES, (source, copy)))
    )
    is_null = isnull("number") | isnull("text")

    def build_stats_struct(side: str) -> Column:
        return struct(
            F.sum(side).alias("row_count"),
            sum_where(side, is_null).alias("null_count"),
            count_if(~is_null & (col(side) > 0)).alias("distinct_count"),
        )

    return (
        _unpivot_values(rows.select("*", event_date()), source.columns)
        .groupBy("event_date", "position", "number", "text")
        .agg(*(count(side).alias(side) for side in _SIDES))
        .groupBy(
            "event_date", get(lit(source.columns), "position").alias("column_name")
        )
        .agg(*(build_stats_struct(side).alias(side) for side in _SIDES))
    )


def _compute_log_stats(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    log_stats = map(
        _compute_column_stats, read_logs(spark, data_dir), read_logs(spark, target)
    )
    return materialize(with_log_name(both_logs(*log_stats)))


def copy_logs(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Write both logs as date-partitioned tables and return column statistics of the written data.

    Source partitions overwrite the matching target partitions. A non-empty table is written to
    only if this function created it.
    """
    logs = dict(zip(LOG_TABLES, read_logs(spark, data_dir)))
    target = f"{CATALOG_PREFIX}{database}"
    if target.lower() == str(data_dir).lower():
        raise ValueError(f"{database} can't be copied onto itself")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualify_name(database)}")
    for name, log in logs.items():
        table = qualify_name(database, name)
        rows = log.select("*", event_date())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({rows.schema.toDDL()}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (event_date)"
        )
        get_table_location(spark, target, name).claim()
        rows.hint("rebalance", "event_date").write.insertInto(table, overwrite=True)

    stats = _compute_log_stats(spark, data_dir, target)
    if mismatches := stats.filter(col("in_source") != col("in_copy")).take(3):
        raise CopyMismatchError(
            f"{database} differs from its source, as in {mismatches}"
        )
    return stats.select("log", "event_date", "column_name", "in_copy.*")
