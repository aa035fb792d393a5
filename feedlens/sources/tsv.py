"""Reader for TSV files with a header line, used to exchange data with tools outside the cluster."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl, raise_error, when
from pyspark.sql.types import StructField, StructType

from feedlens.functions import quoted, tsv
from feedlens.sources.schemas import SchemaMismatch, get_name_variants

# Spark's CSV format can't disable quoting or comments, only change the characters they use.
# Use a carriage return, which never appears raw in an escaped field.
DIALECT = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_column: str | None = None,
) -> DataFrame:
    """Read TSV files with the given schema, or infer one in an extra pass.

    Columns are matched by name, and all files must have the same header. A missing column, a wrong
    field count or a malformed value fails the read. Empty fields become empty strings in string
    columns and null otherwise. ``line_column`` names an optional extra column for the raw line.
    """
    raw_df = spark.read.options(**DIALECT, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
    raw_cols = {name: nvl(col(quoted(name)), lit("")) for name in raw_df.columns}
    parsed_cols = [
        _cast_or_fail(_resolve_column(raw_cols, field.name, path), field)
        for field in schema or _infer_schema(raw_df, raw_cols)
    ]
    line_cols = (
        [concat_ws("\t", *raw_cols.values()).alias(line_column)] if line_column else []
    )
    return raw_df.select(*parsed_cols, *line_cols)


def _resolve_column(raw_cols: Mapping[str, Column], name: str, path: str) -> Column:
    for alias in get_name_variants(name):
        if alias in raw_cols:
            return raw_cols[alias]
    raise SchemaMismatch(f"{path}: {name} is missing")


def _cast_or_fail(raw_value: Column, field: StructField) -> Column:
    parsed_value = tsv.parse_field(raw_value, field.dataType, tsv.FILE_ESCAPES)
    parse_error = raise_error(concat(lit(f"malformed {field.name}: "), raw_value))
    is_malformed = tsv.is_malformed(raw_value, parsed_value) & (raw_value != "")
    return when(is_malformed, parse_error).otherwise(parsed_value).alias(field.name)


def _infer_schema(raw_df: DataFrame, raw_cols: Mapping[str, Column]) -> StructType:
    ranks = raw_df.agg(
        *(F.max(tsv.type_rank(column)) for column in raw_cols.values())
    ).first()
    types = [tsv.INFERRED_TYPES[rank] if rank else "string" for rank in ranks]
    return StructType.fromDDL(
        ", ".join(f"{quoted(n)} {t}" for n, t in zip(raw_cols, types))
    )
