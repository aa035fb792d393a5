"""Parsing and auditing of fetched extracts: rows whose ``body`` is TSV text with its own header.

Bodies are parsed map-side, so only typed rows and per-extract summaries are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    replace,
    sha2,
    size,
    split,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from feedlens.functions import tsv
from feedlens.lineage import materialize
from feedlens.operators.joins import lookup
from feedlens.sources.schemas import get_name_variants

REQUIRED_COLUMNS = ("time", "user_id")


def _split_header_and_lines(extracts_df: DataFrame) -> DataFrame:
    """Add ``header`` (the fields of the first line) and ``lines`` (all remaining lines)."""
    lines = col("lines")
    body = replace("body", lit("\r\n"), lit("\n"))
    return extracts_df.withColumn("lines", split(body, "\n")).withColumns(
        {"header": split(lines[0], "\t"), "lines": F.slice(lines, 2, array_size(lines))}
    )


def _explode_data_lines(extracts_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per non-empty data line, with ``line_no``, ``fields`` and ``is_ragged``."""
    split_df = _split_header_and_lines(extracts_df).select(
        "extract_id", *extra_cols, array_size("header").alias("width"), "lines"
    )
    # With an inner explode, Spark infers a filter on the lines that splits each body repeatedly.
    return (
        split_df.select(
            *split_df.columns[:-1], posexplode_outer("lines").alias("offset", "line")
        )
        .filter(col("line") != "")
        .withColumns({"line_no": col("offset") + 2, "fields": split("line", "\t")})
        .withColumn("is_ragged", array_size("fields") != col("width"))
    )


def _header_position(name: str) -> Column:
    """Return the first 1-based header position of a column or its aliases, or null if absent."""
    positions = array(
        *(array_position("header", alias) for alias in get_name_variants(name))
    )
    return array_min(array_remove(positions, 0)).cast("int")


def parse_extracts(extracts_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into typed columns and a rejection ``reason`` (null if valid).

    Columns are matched by name, in any order. Unknown columns are ignored; missing ones are null.
    Rejected rows also keep their raw text in ``line``.
    """
    positions = array(*(_header_position(name) for name in schema.names)).alias(
        "positions"
    )
    raw_values = [
        try_element_at("fields", col("positions")[i]) for i in range(len(schema))
    ]
    lines_df = _explode_data_lines(extracts_df, "fetched_at", positions).withColumns(
        {f"raw_{name}": raw_value for name, raw_value in zip(schema.names, raw_values)}
    )
    parsed_cols = {
        field.name: tsv.parse_field(
            col(f"raw_{field.name}"), field.dataType, tsv.EXTRACT_ESCAPES
        )
        for field in schema
    }
    return (
        lines_df.withColumns(parsed_cols)
        .withColumn("reason", _rejection_reason(schema))
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .select("extract_id", "fetched_at", "line_no", "line", "reason", *parsed_cols)
    )


def _rejection_reason(schema: StructType) -> Column:
    reason = when(col("is_ragged"), "field_count")
    for field in schema:
        raw_value = col(f"raw_{field.name}")
        parsed_value = col(field.name)
        if field.dataType != StringType():
            reason = reason.when(
                tsv.is_malformed(raw_value, parsed_value), f"bad_{field.name}"
            )
        if field.name in REQUIRED_COLUMNS:
            reason = reason.when(parsed_value.isNull(), f"no_{field.name}")
    return reason


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).drop("reason", "line")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select("extract_id", "line_no", "reason", "line")


def audit_extracts(extracts_df: DataFrame) -> DataFrame:
    """Return line counts, status and the ID of any earlier duplicate, per ``log`` and extract.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    is_empty = coalesce(col("body") == "", lit(True))
    widths = transform(
        coalesce(array_remove("lines", ""), array()),
        lambda line: array_size(split(line, "\t")),
    )
    ragged_widths = array_remove("widths", coalesce(array_size("header"), lit(0)))
    status = (
        when(is_empty, "empty")
        .when(
            size(array_except(lit(list(REQUIRED_COLUMNS)), "header")) > 0, "no_header"
        )
        .when(~col("body").endswith("\n"), "cut_off")
        .when(size(ragged_widths) > 0, "ragged")
        .when(size("widths") == 0, "no_rows")
        .otherwise("ok")
    )
    audit_df = materialize(
        _split_header_and_lines(extracts_df)
        .withColumn("widths", widths)
        .select(
            "log",
            "extract_id",
            size("widths").cast("long").alias("data_lines"),
            size(ragged_widths).cast("long").alias("ragged_lines"),
            status.alias("status"),
            sha2(coalesce("body", lit("")), 256).alias("digest"),
        )
    )
    originals_df = lookup(
        audit_df.filter(col("status") != "empty")
        .groupBy("log", "digest")
        .agg(F.min("extract_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return audit_df.join(originals_df, ["log", "digest"], "left").select(
        *audit_df.columns[:-1],
        nullif(col("original"), col("extract_id")).alias("repeat_of"),
    )


def infer_column_types(extracts_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each extract, as a reader without a schema would."""
    fields_df = (
        _explode_data_lines(extracts_df, "header")
        .filter(~col("is_ragged"))
        .select("extract_id", "header", posexplode("fields").alias("offset", "field"))
        .select(
            "extract_id",
            (col("offset") + 1).alias("position"),
            get("header", col("offset")).alias("column_name"),
            tsv.type_rank(col("field")).alias("rank"),
        )
    )
    return fields_df.groupBy("extract_id", "position", "column_name").agg(
        get(lit(list(tsv.INFERRED_TYPES)), F.max("rank")).alias("inferred_type"),
        count_if(col("rank") > 0).alias("value_count"),
        count_if(col("rank") == 0).alias("null_count"),
    )
