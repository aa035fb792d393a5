"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local job parameters, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, with nulls for empty inputs."""
    union_df = union_by_name(*dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def fill_missing_keys(
    df: DataFrame, keys_df: DataFrame, **defaults: int | float | bool
) -> DataFrame:
    """Left join ``keys_df`` to ``df`` on shared columns, replacing nulls with any given defaults."""
    join_keys = [name for name in keys_df.columns if name in df.columns]
    joined_df = keys_df.join(df, join_keys, "left")
    return joined_df.withColumns(
        {name: nvl(name, lit(value)) for name, value in defaults.items()}
    )


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot dimension columns into ``dimension`` and ``dimension_value``, cast to string."""
    id_cols = [name for name in df.columns if name not in dimensions]
    cast_df = df.withColumns({name: col(name).cast("string") for name in dimensions})
    return cast_df.unpivot(id_cols, list(dimensions), "dimension", "dimension_value")


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value``, cast to double."""
    cast_df = df.select(*id_cols, *(col(name).cast("double") for name in metrics))
    return cast_df.unpivot(list(id_cols), list(metrics), "metric", "value")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions.

    This lets small but compute-heavy inputs use every core without shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
