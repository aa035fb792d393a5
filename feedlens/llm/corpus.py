"""Utilities for processing document tables with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from threading import Lock
from typing import Self
from uuid import uuid4
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from feedlens.lineage import materialize, get_shared_dir
from feedlens.llm.arrays import find_run_offsets

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK, _OWN_SETTINGS = Lock(), WeakKeyDictionary()


@dataclass(frozen=True)
class Corpus:
    """Documents with one row per ``doc_id``."""

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, keep: Sequence[str] = ()) -> Self:
        """Build a corpus from ``doc_id``, ``text`` and the columns listed in ``keep``.

        Rows with a null ``doc_id`` can't be referenced and are dropped. For duplicate IDs, the row
        whose text sorts last is kept.
        """
        doc_id = col("doc_id").cast("long").alias("doc_id")
        df = docs.filter(col("doc_id").isNotNull()).select(doc_id, "text", *keep)
        if df.agg(count("*") > count_distinct("doc_id")).first()[0]:
            row = struct("text", *keep)
            max_row = max_by(row, struct("text", to_json(row)))
            df = (
                df.groupBy("doc_id").agg(max_row.alias("row")).select("doc_id", "row.*")
            )
        return cls(df)

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("doc_id", "text")

    def measure_text_bytes(self) -> int:
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``limit`` bytes. Oversized rows aren't split."""
    for batch in batches:
        row_sizes = np.full(len(batch), 16)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(find_run_offsets(np.cumsum(row_sizes) // limit)):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows`` and build a DataFrame from the returned columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    col_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit):
            yield pa.record_batch(list(func(batch)), col_names)

    return rows.mapInArrow(map_batches, schema)


def annotate(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``func`` computes from ``input_cols``.

    ``result_ddl`` declares the computed columns, which replace kept columns of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep = [name for name in keep if name.lower() not in result_schema.names]
    input_df = rows.select(*dict.fromkeys([*keep, *input_cols]))

    def annotate_batch(batch: pa.RecordBatch) -> list:
        return [
            *(batch[name] for name in keep),
            *func(*(batch[name] for name in input_cols)),
        ]

    return map_slices(
        input_df,
        annotate_batch,
        StructType([*input_df.schema[: len(keep)], *result_schema]),
        limit,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The session's last thread to exit restores the setting."""
    with _LOCK:
        _OWN_SETTINGS.setdefault(spark, []).append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, _OWN_SETTINGS[spark].pop())


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint and immediately release the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


class ScratchTable:
    """A temporary Parquet table in a new subdirectory of the shared checkpoint directory.

    Unlike a checkpoint, it supports column pruning and can be dropped once it is no longer needed.
    Pass ``dictionaries=False`` to skip dictionary encoding and write high-cardinality data faster.
    """

    def __init__(self, rows: DataFrame, dictionaries: bool = True):
        self._spark = rows.sparkSession
        self._path = f"{get_shared_dir(self._spark)}/scratch-{uuid4().hex}"
        options = _SCRATCH_OPTIONS | (
            {} if dictionaries else {"parquet.enable.dictionary": False}
        )
        with _shuffle_cleanup_enabled(self._spark):
            rows.write.options(**options).parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
