"""Batch and streaming readers for the input tables.

``data_dir`` is either a folder containing each table as ``<name>.parquet`` (a file or a folder of
files), or ``catalog:<database>`` to read from a database in the session's catalog.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_diff, timestamp_micros
from pyspark.sql.types import StructType

from feedlens.functions import quoted
from feedlens.functions.times import event_date
from feedlens.periods import ALL_TIME, Period
from feedlens.sources.files import DATA_ENTRY_GLOB, Location
from feedlens.sources.schemas import (
    TABLE_SCHEMAS,
    check_schema,
    build_schema,
    get_name_variants,
)

CATALOG_PREFIX = "catalog:"
LOG_TABLES = ("feed_actions", "message_actions")


class RewrittenLog(ValueError):
    """Raised when a stream would double-count rows because its source files get overwritten."""


def qualify_name(database: str, *names: str) -> str:
    """Return the quoted SQL identifier for a database or one of its tables."""
    return ".".join(map(quoted, [*database.split("."), *names]))


def _catalog_name(data_dir: str, name: str) -> str | None:
    database = str(data_dir).removeprefix(CATALOG_PREFIX)
    return None if database == str(data_dir) else qualify_name(database, name)


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the storage location of a table."""
    if table := _catalog_name(data_dir, name):
        location_df = spark.sql(f"DESCRIBE EXTENDED {table}").filter(
            "col_name = 'Location'"
        )
        return Location(spark, location_df.first()["data_type"])
    return Location(spark, str(data_dir)) / f"{name}.parquet"


@lru_cache(maxsize=64)
def _check_one_file(location: Location, name: str, modified: int) -> None:
    if location.is_file() or location.has(DATA_ENTRY_GLOB):
        df = location.spark.read.parquet(location.path, recursiveFileLookup=True)
        check_schema(df.schema, TABLE_SCHEMAS[name], location.path)


def _resolve_file_schema(location: Location, name: str) -> StructType:
    """Return the read schema, including aliases. Missing columns raise rather than read as null."""
    _check_one_file(location, name, location.modified())
    types = {
        alias: field.dataType
        for field in TABLE_SCHEMAS[name]
        for alias in get_name_variants(field.name)
    }
    return build_schema(**types)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns under their canonical names, plus ``event_date`` for logs."""
    check_schema(df.schema, TABLE_SCHEMAS[name], name)
    ntz_cols = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    df = df.withColumns(
        {c: timestamp_micros(timestamp_diff("microsecond", epoch, c)) for c in ntz_cols}
    )
    columns = [
        coalesce(*(c for c in get_name_variants(column) if c in df.columns)).alias(
            column
        )
        for column in TABLE_SCHEMAS[name].names
    ]
    if name in LOG_TABLES:
        columns.append(
            "event_date" if ("event_date", "date") in df.dtypes else event_date()
        )
    return df.select(*columns)


def read_with_event_date(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table. Logs include ``event_date``, which allows pruning of date partitions."""
    if table := _catalog_name(data_dir, name):
        return _conform_to_schema(spark.table(table), name)
    location = get_table_location(spark, data_dir, name)
    df = spark.read.schema(_resolve_file_schema(location, name)).parquet(location.path)
    return _conform_to_schema(df, name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read a table with its declared schema, filtering logs to the events in ``period``."""
    df = read_with_event_date(spark, data_dir, name)
    if period != ALL_TIME:
        df = df.filter(period.contains("time") & period.contains_day("event_date"))
    return df.select(*TABLE_SCHEMAS[name].names)


def read_feed(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the feed log: one row per view or like of a post."""
    return read_table(spark, data_dir, "feed_actions", period)


def read_messages(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the message log: one row per message, with the sender's attributes."""
    return read_table(spark, data_dir, "message_actions", period)


def read_logs(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)


def check_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate the merged schema of all of a table's files. A normal read checks only one file."""
    if not _catalog_name(data_dir, name):
        path = get_table_location(spark, data_dir, name).path
        check_schema(
            spark.read.parquet(path, mergeSchema=True).schema, TABLE_SCHEMAS[name], path
        )


def stream_log(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    may_repeat: bool = False,
) -> DataFrame:
    """Read a log as a file stream that processes each arriving file once.

    A reload rewrites existing rows to new files, which a stream treats as new data. The output of a
    load job is therefore rejected unless the caller sets ``may_repeat`` to accept duplicates.
    """
    # By default, Spark skips a file that arrives with a modification time over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = _catalog_name(data_dir, name)
    location = get_table_location(spark, data_dir, name)
    if location.is_own() and not may_repeat:
        raise RewrittenLog(
            f"loads replace the days of {location.path}, so a stream would count them again;"
            " stream from the folder in which the log's files land"
        )
    if table:
        return _conform_to_schema(reader.table(table), name).drop("event_date")
    reader = reader.schema(_resolve_file_schema(location, name)).option(
        "recursiveFileLookup", True
    )
    # The file stream source accepts a single file only if its path is a glob pattern.
    path = (
        get_table_location(spark, data_dir, f"{{{name}}}").path
        if location.is_file()
        else location.path
    )
    return _conform_to_schema(reader.parquet(path), name).drop("event_date")
