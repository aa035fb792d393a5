"""Parquet output tables and the per-job output folder that contains them.

A table supports one writer at a time. All writes except :meth:`Table.append` are idempotent, so an
interrupted job can be rerun. A full overwrite is allowed only on tables created by this library.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import IntegralType, StructType

from feedlens.functions import quoted
from feedlens.lineage import cached, get_shared_dir
from feedlens.operators.frames import create_literal_df
from feedlens.operators.joins import find_new_rows
from feedlens.periods import ALL_TIME, Period
from feedlens.sources.files import DATA_ENTRY_GLOB, Location
from feedlens.sources.schemas import check_schema


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a declared schema.

    A *partition* is a non-null date, number or string value of the first ``partition_by`` column.
    Set ``clustered`` if the input is already grouped by partition, to skip the shuffle on write.
    Each task still sorts its entire input, so this is not suitable for a full log.
    """

    location: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    clustered: bool = False

    def has_data(self) -> bool:
        return self.location.has(DATA_ENTRY_GLOB)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other files."""
        spark = self.location.spark
        paths = [self.location.path]
        if partitions is not None:
            paths = [
                folder.path
                for folder in map(self._folder, partitions)
                if folder.exists()
            ]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def read_days(self, period: Period) -> DataFrame:
        """Read the partitions of a date-partitioned table that overlap ``period``."""
        return self.read(None if period == ALL_TIME else self._days_in(period))

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by[0]).distinct().collect()
        )

    def overwrite(self, df: DataFrame, is_claimed: bool = False) -> None:
        """Overwrite the table. Set ``is_claimed`` if the library already owns a parent folder."""
        if not is_claimed:
            self.location.claim()
        self._write(self._arranged(df), "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        self._write(self._arranged(df), "append")

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. Existing rows are never updated."""
        if not self.has_data():
            self.append(df)
            return
        with cached(df):
            with cached(find_new_rows(df, self._near(df, key[0]), key)) as new_df:
                if new_df.count():
                    self.append(new_df)

    def replace_partitions(self, df: DataFrame) -> list:
        """Dynamically overwrite the partitions present in ``df`` and return their values."""
        observation = Observation()
        partitions = collect_set(self.partition_by[0]).alias("partitions")
        df = self._arranged(df).observe(observation, partitions)
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        return sorted(observation.get["partitions"])

    def replace_named(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite the partitions in ``df`` and truncate any of ``partitions`` absent from it."""
        for partition in set(partitions) - set(self.replace_partitions(df)):
            self._write_no_rows(self._folder(partition))

    def seed(self, df: DataFrame) -> None:
        """Backfill missing partitions from ``df``. Does nothing if the table is already seeded."""
        seed_marker = self.location.note("seeded")
        if seed_marker.exists():
            return
        if self.has_data():
            df = df.filter(
                ~col(self.partition_by[0]).isin(self.partitions_of(self.read()))
            )
        self.replace_partitions(df)
        seed_marker.write_text("")

    def replace_days(self, df: DataFrame, period: Period) -> None:
        """Overwrite the date partitions in ``df``, plus all those in ``period`` if it is bounded.

        An existing partition with no incoming rows is truncated only if a bounded period covers it.
        """
        self.replace_named(df, self.named_days(period))

    def named_days(self, period: Period) -> set[date]:
        """Return the existing partition dates in ``period``, or none if it is open-ended."""
        if not period.is_whole_days:
            raise ValueError(f"only whole days can be replaced, got {period!r}")
        return set(self._days_in(period)) if period.start and period.end else set()

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate the given date partitions, skipping any that do not exist."""
        for day in set(days).intersection(self._days_in(ALL_TIME) if days else ()):
            self._write_no_rows(self._folder(day))

    def replace_part(
        self, df: DataFrame, part: int, alone_on: Iterable[date] = ()
    ) -> list[date]:
        """Overwrite one numbered subpartition of a table partitioned by date and then by part.

        On the dates in ``alone_on``, all other subpartitions are truncated. Returns affected dates.
        """
        part_col = self.partition_by[1]
        part_dir = f"{self.partition_by[1]}={part}"
        existing_days = set(self._days_in(ALL_TIME, having=f"/{part_dir}"))
        part_value = lit(part).cast(self.schema[part_col].dataType)
        written_days = set(self.replace_partitions(df.withColumn(part_col, part_value)))
        for day in existing_days - written_days:
            self._write_no_rows(self._folder(day) / part_dir)
        for day in alone_on:
            for other_dir in set(self._folder(day).names(f"{part_col}=*")) - {part_dir}:
                self._write_no_rows(self._folder(day) / other_dir)
        return sorted(existing_days.union(written_days, alone_on))

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the Spark catalog as ``name``."""
        spark = self.location.spark
        partition_cols = ", ".join(map(quoted, self.partition_by))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()})"
            f" USING parquet PARTITIONED BY ({partition_cols}) LOCATION :path",
            {"name": name, "path": self.location.uri()},
        )
        spark.catalog.recoverPartitions(name)

    def _near(self, df: DataFrame, column: str) -> DataFrame:
        """Read rows that could match ``df``, pruning by partition or else by ``column`` range."""
        if self.partition_by:
            return self.read(self.partitions_of(df))
        if not isinstance(self.schema[column].dataType, IntegralType):
            return self.read()
        in_range = col(column).between(*df.agg(F.min(column), F.max(column)).first())
        return self.read().filter(in_range | col(column).isNull())

    def _days_in(self, period: Period, having: str = "") -> list[date]:
        dir_names = self.location.names(f"{self.partition_by[0]}=*{having}")
        days = (date.fromisoformat(name.partition("=")[2]) for name in dir_names)
        return [day for day in days if period.touches(day)]

    def _write_no_rows(self, partition: Location) -> None:
        self.read([]).drop(*self.partition_by).write.mode("overwrite").parquet(
            partition.path
        )

    def _folder(self, partition) -> Location:
        return self.location / f"{self.partition_by[0]}={partition}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Validate and select the table's columns, rebalancing if needed to avoid small files."""
        check_schema(df.schema, self.schema, self.location.path)
        df = df.select(*self.schema.names)
        if self.clustered or not self.partition_by:
            return df
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.write.mode(mode).options(**options)
        writer.parquet(self.location.path, partitionBy=list(self.partition_by) or None)


class OutputFolder:
    """A job's output folder, with one subfolder named after each table.

    If no path is given, a new folder under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = str(path or f"{get_shared_dir(spark)}/{uuid.uuid4()}")
        self.location = Location(spark, self.path)

    def apart_from(self, data_dir: str) -> OutputFolder:
        """Raise if this folder is ``data_dir``, so outputs cannot overwrite same-named inputs."""
        if self.location.uri() == Location(self.location.spark, str(data_dir)).uri():
            raise ValueError(
                f"the output folder must not be the input folder {data_dir}"
            )
        return self

    def claim(self, name: str) -> str:
        """Claim a subfolder for non-table output and return its path, now safe to overwrite."""
        location = self.location / name
        location.claim()
        return location.path

    def table(
        self,
        name: str,
        schema: StructType | str,
        *partition_by: str,
        clustered: bool = False,
    ) -> Table:
        """Return the named table, creating an empty one if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = Table(self.location / name, schema, partition_by, clustered)
        if not table.location.exists():
            table.location.claim()
            table.location.make_folder()
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the data read back from it."""
        table = Table(self.location / name, df.schema)
        table.overwrite(df)
        return table.read()
