"""Ingestion jobs that validate event logs and parse raw text extracts into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import (
    create_literal_df,
    repartition_if_small,
    union_by_name,
)
from feedlens.operators.joins import lookup, find_new_rows
from feedlens.operators.kpis import both_logs, with_log_name
from feedlens.operators.validation import (
    OK,
    feed_validation_status,
    message_validation_status,
)
from feedlens.periods import ALL_TIME, Period, midnight, is_on_days
from feedlens.sinks.database import copy_logs
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.extracts import (
    filter_accepted_lines,
    audit_extracts,
    infer_column_types,
    parse_extracts,
    filter_rejected_lines,
)
from feedlens.sources.schemas import EVENT_KEY, FEED_EVENT_SCHEMA, MESSAGE_EVENT_SCHEMA
from feedlens.sources.tables import (
    check_stored_schema,
    read_with_event_date,
    read_table,
)
from feedlens.sources.tsv import read_tsv
from feedlens.threads import run_concurrently

_LINE = ("extract_id", "line_no")
_MERGED_DAYS = """event_date date, rows_before long, rows_added long, rows_after long,
    users_after long, checksum long"""


def scan_feed_actions(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Read the feed log after validating its files against the declared schema."""
    check_stored_schema(spark, data_dir, "feed_actions")
    return read_table(spark, data_dir, "feed_actions", period)


def scan_message_actions(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Read the message log after validating its files against the declared schema."""
    check_stored_schema(spark, data_dir, "message_actions")
    return read_table(spark, data_dir, "message_actions", period)


def _checksum(rows: DataFrame) -> Column:
    """Return an order-independent checksum aggregate, sensitive to row values and duplicates."""
    hash_inputs = [expr for name in rows.columns for expr in (col(name), isnull(name))]
    return xxhash64(F.sum(xxhash64(*hash_inputs).cast("decimal(28)")))


def import_log_dumps(
    spark: SparkSession,
    data_dir: str,
    *,
    replace: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Import TSV database dumps of both logs into a data folder and return daily row counts.

    Reads ``feed_actions.tsv`` and ``message_actions.tsv``, each a file or a folder of optionally
    gzipped files. Dumps have no ingestion timestamp, so ``ingested_at`` is set to the event time.
    Each dump gets its own partition, keyed by checksum, so imports are idempotent and preserve
    existing data. To overwrite earlier dumps, pass the affected days in ``replace``.
    """
    folder = OutputFolder(spark, output).apart_from(data_dir)
    logs = []
    for name, schema in (
        ("feed_actions", FEED_EVENT_SCHEMA),
        ("message_actions", MESSAGE_EVENT_SCHEMA),
    ):
        dump = read_tsv(spark, f"{data_dir}/{name}.tsv", schema)
        events = dump.select("*", col("time").alias("ingested_at"), event_date())
        has_required_fields = isnotnull("time") & isnotnull("user_id")
        events = events.filter(
            assert_true(has_required_fields, f"{name}: no time or user_id").isNull()
        )
        # Read the dump twice, since a checkpoint of its rows would be larger than the dump itself.
        (checksum,) = events.agg(_checksum(events)).first()
        table_schema = StructType([*events.schema, *StructType.fromDDL("dump long")])
        table = folder.table(f"{name}.parquet", table_schema, "event_date", "dump")
        table.replace_part(events, checksum % 2**63, alone_on=table.named_days(replace))
        logs.append(table.read())
    grouped = both_logs(*logs).groupBy("is_message", "event_date")
    return with_log_name(grouped.agg(count("*").alias("row_count")))


def database_log_migration(
    spark: SparkSession, data_dir: str, *, target: str = "logs"
) -> DataFrame:
    """Copy both logs to date-partitioned tables in database ``target`` and reconcile every column.

    Pass the source database as ``catalog:<name>``; other jobs can then read ``catalog:<target>``.
    Fails before writing if a column is missing or has the wrong type, and after writing if any
    daily row, null or distinct count differs from the source. Returns the reconciliation counts.
    """
    return copy_logs(spark, data_dir, target)


def _load_log(
    log: DataFrame,
    validation_status: Column,
    period: Period,
    folder: OutputFolder,
    name: str,
) -> DataFrame:
    """Write valid and quarantined rows, then read back the loaded days with validation status."""
    validated = log.select("*", event_date(), validation_status.alias("verdict"))
    is_valid = col("verdict") == OK
    valid = validated.filter(is_valid).drop("verdict")
    invalid = validated.filter(~is_valid)
    target = folder.table(f"{name}.parquet", valid.schema, "event_date")
    quarantine = folder.table(f"{name}_quarantine", invalid.schema, "event_date")
    requested_days = target.named_days(period) | quarantine.named_days(period)
    valid_days = target.replace_partitions(valid)
    invalid_days = quarantine.replace_partitions(invalid)
    # Overwrite each day in both tables, clearing the stale partition if a table got no new rows.
    loaded_days = requested_days.union(valid_days, invalid_days)
    target.empty_days(loaded_days.difference(valid_days))
    quarantine.empty_days(loaded_days.difference(invalid_days))
    stored = union_by_name(
        target.read().withColumn("verdict", lit(OK)), quarantine.read()
    )
    return stored.filter(is_on_days("event_date", loaded_days))


def feed_log_load(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load valid feed rows into date partitions, quarantine invalid rows and return counts of both.

    Other jobs can use the output folder as their ``data_dir``. Reruns overwrite the loaded days.
    """
    log = scan_feed_actions(spark, data_dir, period=period)
    folder = OutputFolder(spark, output).apart_from(data_dir)
    return (
        _load_log(log, feed_validation_status(), period, folder, "feed_actions")
        .groupBy("event_date", "verdict")
        .agg(count("*").alias("row_count"), count_distinct("user_id").alias("users"))
    )


def message_log_load(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load valid messages into date partitions, quarantine invalid rows and return counts of both.

    Other jobs can use the output folder as their ``data_dir``. Reruns overwrite the loaded days.
    """
    log = scan_message_actions(spark, data_dir, period=period)
    folder = OutputFolder(spark, output).apart_from(data_dir)
    return (
        _load_log(log, message_validation_status(), period, folder, "message_actions")
        .groupBy("event_date", "verdict")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("senders"),
            count_distinct("receiver_id").alias("receivers"),
            count_if(col("user_id") == col("receiver_id")).alias("self_messages"),
        )
    )


def _ingest_extracts(
    extracts: DataFrame, schema: StructType, folder: OutputFolder, name: str
) -> DataFrame:
    """Incrementally load unprocessed extracts and return all rows loaded so far.

    Extracts are marked as loaded last. If a run fails earlier, a retry appends only missing lines.
    """
    loaded_ids = folder.table(f"{name}_loaded", extracts.select("extract_id").schema)
    if loaded_ids.has_data():
        new_ids = extracts.select("extract_id").join(
            loaded_ids.read(), "extract_id", "anti"
        )
        extracts = extracts.join(lookup(new_ids), "extract_id", "semi")
    parsed = materialize(parse_extracts(repartition_if_small(extracts), schema))
    accepted = filter_accepted_lines(parsed).select(*_LINE, *schema.names, event_date())
    rejected = filter_rejected_lines(parsed)
    target = folder.table(f"{name}_rows", accepted.schema, "event_date")
    quarantine = folder.table(f"{name}_quarantine", rejected.schema)
    run_concurrently(
        extracts.sparkSession,
        lambda: target.append_new(accepted, _LINE),
        lambda: quarantine.append_new(rejected, _LINE),
    )
    loaded_ids.append(extracts)
    return target.read().drop("event_date")


def feed_extract_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse feed extracts into a typed, date-partitioned table and quarantine malformed lines."""
    extracts = read_table(spark, data_dir, "feed_extracts")
    return _ingest_extracts(
        extracts, FEED_EVENT_SCHEMA, OutputFolder(spark, output), "feed_extract"
    )


def message_extract_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse message extracts into a typed, date-partitioned table and quarantine malformed lines."""
    extracts = read_table(spark, data_dir, "message_extracts")
    return _ingest_extracts(
        extracts, MESSAGE_EVENT_SCHEMA, OutputFolder(spark, output), "message_extract"
    )


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed, truncated or duplicate extracts before they are ingested."""
    tables = {"feed": "feed_extracts", "messages": "message_extracts"}
    extracts = [
        read_table(spark, data_dir, table).withColumn("log", lit(log_name))
        for log_name, table in tables.items()
    ]
    return audit_extracts(repartition_if_small(union_by_name(*extracts)))


def extract_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each feed extract to detect schema drift between fetches."""
    return infer_column_types(
        repartition_if_small(read_table(spark, data_dir, "feed_extracts"))
    )


def _find_missing_events(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first occurrence of each new event, dropping logged events before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy(*_LINE))
    return (
        find_new_rows(lines, log, EVENT_KEY)
        .withColumn("copy_number", row_number)
        .filter(col("copy_number") == 1)
        .withColumnRenamed("fetched_at", "ingested_at")
        .drop("copy_number", "line_no")
    )


def _summarize_merge(merged: DataFrame) -> DataFrame:
    return merged.groupBy("event_date").agg(
        count_if(col("extract_id").isNull()).alias("rows_before"),
        count("extract_id").alias("rows_added"),
        count("*").alias("rows_after"),
        count_distinct("user_id").alias("users_after"),
    )


def feed_extract_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Write the feed log backfilled with missing events from the extracts and return daily counts.

    Extracts overlap, so events are deduplicated to their first line in the earliest extract. Each
    is stored with that ``extract_id`` and with the fetch time as ``ingested_at``.
    ``merged_feed_days`` stores daily counts and input checksums, so a rerun reprocesses only the
    partitions whose log or extract data has changed.
    """
    folder = OutputFolder(spark, output)
    log = read_with_event_date(spark, data_dir, "feed_actions")
    log = log.filter(period.contains("time") & period.contains_day("event_date"))
    extracts = repartition_if_small(read_table(spark, data_dir, "feed_extracts"))
    parsed = materialize(parse_extracts(extracts, FEED_EVENT_SCHEMA))
    folder.save("merged_feed_quarantine", filter_rejected_lines(parsed))
    lines = (
        filter_accepted_lines(parsed)
        .filter(period.contains("time"))
        .select("*", event_date())
    )

    schema = union_by_name(log, lines.select("extract_id")).schema
    merged = folder.table("merged_feed", schema, "event_date")
    summary = folder.table(
        "merged_feed_days", _MERGED_DAYS, "event_date", clustered=True
    )
    requested_days = merged.named_days(period) | summary.named_days(period)
    inputs = union_by_name(log, lines)
    checksums = dict(inputs.groupBy("event_date").agg(_checksum(inputs)).collect())
    stored_checksums = dict(
        summary.read_days(period).select("event_date", "checksum").collect()
    )
    changed = {
        day: checksum
        for day, checksum in checksums.items()
        if stored_checksums.get(day) != checksum
    }

    if changed:
        time_filter = Period(midnight(min(changed))).contains("time")
        log, lines = (
            df.filter(time_filter & is_on_days("event_date", changed))
            for df in (log, lines)
        )
        merged.replace_partitions(union_by_name(log, _find_missing_events(lines, log)))
        new_checksums = create_literal_df(
            spark, changed.items(), "event_date date, checksum long"
        )
        counts = _summarize_merge(merged.read(changed))
        summary.replace_partitions(counts.join(broadcast(new_checksums), "event_date"))
    for table in (merged, summary):
        table.empty_days(requested_days.difference(checksums))
    return summary.read_days(period).drop("checksum")
