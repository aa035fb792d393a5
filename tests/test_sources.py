"""Tests for source readers. All data is synthetic, including the deliberately malformed lines."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedlens.operators.frames import create_literal_df
from feedlens.periods import Period
from feedlens.plans import exchange, ingest
from feedlens.plans.catalog import JOBS
from feedlens.sinks.database import CopyMismatchError
from feedlens.sinks.tables import OutputFolder
from feedlens.sinks.tsv import write_tsv
from feedlens.sources.adhoc import MissingParameterError
from feedlens.sources.schemas import (
    FEED_EVENT_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    SchemaMismatch,
)
from feedlens.sources.tables import read_feed, read_messages
from feedlens.sources.tsv import read_tsv
from tests.datasets import (
    AB_NOON,
    append_file,
    make_extract,
    message,
    view,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    session_with,
    get_reference_sql,
)

TIME = "2022-07-02 12:00:00"


@pytest.mark.parametrize("job", ["feed_log_load", "user_ctr", "stream_user_ctr"])
def test_job_fails_on_missing_and_mistyped_columns(spark, tmp_path, job):
    row = view(1)
    del row["action"]
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "feed_actions.parquet")
    with pytest.raises(
        SchemaMismatch, match="action is missing; exp_group is bigint, not int"
    ):
        JOBS[job](spark, str(tmp_path))


def test_reader_accepts_both_receiver_id_spellings(spark, tmp_path):
    data = write_tables(tmp_path, message_actions=[message(1, 2)])
    (file,) = tmp_path.glob("message_actions.parquet/*")
    misspelled_table = pq.read_table(file).rename_columns(
        {"receiver_id": "reciever_id"}
    )
    pq.write_table(misspelled_table, file.with_name("an-older-file.parquet"))
    assert collect_sorted_rows(read_messages(spark, data), "receiver_id") == [
        (2,),
        (2,),
    ]
    receiver_df = JOBS["stream_user_day"](spark, data).filter("user_id = 2")
    assert collect_sorted_rows(receiver_df, "messages_received") == [(2,)]


def test_jobs_read_logs_from_catalog_tables(spark, tmp_path):
    data = write_tables(
        tmp_path, feed_actions=[view(1, AB_NOON)], message_actions=[message(1, 2)]
    )
    spark.sql("CREATE DATABASE app")
    ntz_df = read_feed(spark, data).withColumn(
        "time", col("time").cast("timestamp_ntz")
    )
    ntz_df.write.saveAsTable("app.feed_actions")
    misspelled_df = read_messages(spark, data).withColumnRenamed(
        "receiver_id", "reciever_id"
    )
    misspelled_df.write.saveAsTable("app.message_actions")
    non_utc_session = session_with(
        spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}
    )
    for job in (
        "scan_feed_actions",
        "message_user_day",
        "stream_user_day",
        "sql_query",
    ):
        assert_matches_sql(
            JOBS[job](non_utc_session, "catalog:app"), get_reference_sql(job), data
        )


def test_migration_is_idempotent_and_fails_on_copy_mismatch(spark, tmp_path):
    logs = {"feed_actions": [view(1)] * 2, "message_actions": [message(1, None)]}
    data = write_tables(tmp_path / "a", **logs)
    for _ in range(2):
        stats_df = ingest.database_log_migration(spark, data, target="taken_over")
        id_stats_df = stats_df.filter("column_name IN ('post_id', 'receiver_id')").drop(
            "event_date"
        )
        assert collect_sorted_rows(id_stats_df.drop("log")) == [
            ("post_id", 2, 0, 1),
            ("receiver_id", 1, 1, 0),
        ]
    assert collect_sorted_rows(
        read_feed(spark, "catalog:taken_over")
    ) == collect_sorted_rows(read_feed(spark, data))
    other_data = write_tables(tmp_path / "b", feed_actions=[view(1, AB_NOON)])
    with pytest.raises(CopyMismatchError):
        ingest.database_log_migration(spark, other_data, target="taken_over")
    assert read_feed(spark, "catalog:taken_over").count() == 3


def test_loaded_log_is_readable_with_partition_pruning(spark, tmp_path, output):
    feed = [
        view(1, datetime(2022, 7, 1, 23, 59)),
        view(2, datetime(2022, 7, 2)),
        view(3, os="?"),
    ]
    ingest.feed_log_load(
        spark, write_tables(tmp_path, feed_actions=feed), output=output
    )
    verbose_session = session_with(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    pruned_df = read_feed(verbose_session, output, Period(end=datetime(2022, 7, 2)))
    assert collect_sorted_rows(pruned_df, "user_id") == [(1,)]
    assert re.search(
        r"PartitionFilters: [^\]]*<= 2022-07-01", get_physical_plan(pruned_df)
    )
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2022-06-13",
        get_physical_plan(exchange.sql_query(verbose_session, output)),
    )
    quarantine_df = spark.read.parquet(f"{output}/feed_actions_quarantine")
    assert collect_sorted_rows(quarantine_df, "user_id", "verdict") == [(3, "bad_os")]


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path, output):
    lines = [
        "reciever_id\ttime\tuser_id",
        f"7\t{TIME}\t-0",
        "",
        f"7\t{TIME}",
        "7\t2022-02-30 12:00:00\t1",
        f"7\t{TIME}\t\\N",
        f"7.0\t{TIME}\t1",
        "\\N\t0001-01-01 00:00:00\t2",
    ]
    data = write_tables(
        tmp_path, message_extracts=[make_extract(1, "\r\n".join(lines))]
    )
    loaded_df = ingest.message_extract_ingest(spark, data, output=output)
    assert collect_sorted_rows(loaded_df, "line_no", "user_id", "receiver_id") == [
        (2, 0, 7),
        (8, 2, None),
    ]
    quarantine_df = spark.read.parquet(f"{output}/message_extract_quarantine")
    reasons = {4: "field_count", 5: "bad_time", 6: "no_user_id", 7: "bad_receiver_id"}
    assert collect_sorted_rows(quarantine_df) == [
        (1, n, reason, lines[n - 1]) for n, reason in reasons.items()
    ]


def test_incremental_ingest_appends_only_new_extracts(spark, tmp_path, output):
    data = write_tables(tmp_path)
    body = f"time\tuser_id\n{TIME}\t1\n"
    for extract_id in (1, 2):
        append_file(data, "feed_extracts", [make_extract(extract_id, body)])
        loaded_df = ingest.feed_extract_ingest(spark, data, output=output)
    assert collect_sorted_rows(loaded_df, "extract_id") == [(1,), (2,)]


def test_merge_inserts_only_first_occurrence_of_missing_event(spark, tmp_path, output):
    def make_feed_extract(extract_id: int, *os_names: str) -> dict:
        lines = "".join(f"{TIME}\t{user}\t{os}\n" for os in os_names for user in (1, 2))
        return make_extract(
            extract_id,
            f"time\tuser_id\tos\n{lines}",
            datetime(2022, 7, 10 - extract_id),
        )

    data = write_tables(
        tmp_path,
        feed_actions=[view(1, post_id=None, action=None)] * 2,
        feed_extracts=[
            make_feed_extract(2, "later"),
            make_feed_extract(1, "the first", "a second"),
        ],
    )
    ingest.feed_extract_merge(spark, data, output=output)
    merged_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/merged_feed"), "user_id", "os", "ingested_at"
    )
    existing_row = (1, "iOS", datetime(2022, 7, 2, 12))
    inserted_row = (2, "the first", datetime(2022, 7, 9))
    assert merged_rows == [existing_row, existing_row, inserted_row]


def test_incremental_merge_rewrites_only_changed_partitions(spark, tmp_path, output):
    data = write_tables(
        tmp_path, feed_actions=[view(1, datetime(2022, 7, n)) for n in (1, 2, 3)]
    )
    ingest.feed_extract_merge(spark, data, output=output)
    files_before = list_data_files(f"{output}/merged_feed")
    append_file(data, "feed_extracts", [make_extract(1, f"time\tuser_id\n{TIME}\t2\n")])
    append_file(data, "feed_actions", [view(3, datetime(2022, 7, 3))])
    daily_counts_df = ingest.feed_extract_merge(spark, data, output=output)
    assert [row[1:] for row in collect_sorted_rows(daily_counts_df)] == [
        (1, 0, 1, 1),
        (1, 1, 2, 2),
        (2, 0, 2, 2),
    ]
    unchanged_files = files_before & list_data_files(f"{output}/merged_feed")
    assert {Path(name).parent.name for name in unchanged_files} == {
        "event_date=2022-07-01"
    }


def test_tsv_round_trip(spark, output):
    texts = [
        None,
        "",
        " ",
        "\\N",
        "#",
        '"',
        "a\tb\r\n",
        "\\",
        "é'\x00",
        "name",
        "x" * 300_000,
    ]
    values = [
        (text, datetime(2022, 7, 2, 1, 2, 3), date(1, 1, 1), -0.5) for text in texts
    ]
    values.append(("", None, None, None))
    df = create_literal_df(
        spark, values, "name string, time timestamp, day date, rate double"
    )
    path = write_tsv(OutputFolder(spark, output), "export", df.repartition(2))
    assert collect_sorted_rows(read_tsv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )
    headers = [file.read_bytes().split(b"\n")[0] for file in Path(path).glob("*.tsv")]
    assert headers == [b"name\ttime\tday\trate"] * 2


def test_schema_is_inferred_from_all_lines(spark, tmp_path):
    file = tmp_path / "rows.tsv"
    file.write_text(
        f"id\trate\thuge\tmixed\tblank\n1\t1\t{2**63}\t1\t\n-2\t0.5\t\\N\tx\t\\N\n"
    )
    df = read_tsv(spark, str(file))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (-2, 0.5, None, "x", None),
        (1, 1.0, 2.0**63, "1", ""),
    ]


@pytest.mark.parametrize(
    "files, complaint",
    [
        (["id\tos\n1.5\tiOS\n"], "malformed id"),
        (["id\tsystem\n1\tiOS\n"], "os is missing"),
        (["id\tos\n1\n"], "FAILED_READ_FILE"),
        (["id\tos\n1\t2\n", "os\tid\n1\t2\n"], "FAILED_READ_FILE"),
    ],
)
def test_read_tsv_fails_on_schema_violation(spark, tmp_path, files, complaint):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.tsv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_tsv(
            spark, str(tmp_path), StructType.fromDDL("id long, os string")
        ).collect()


def test_imported_dumps_are_readable_as_input(spark, tmp_path, output):
    header = "user_id\ttime\tgender\tage\tos\tcountry\tsource"
    line = f"1\t{TIME}\t0\t20\tiOS\t\t\\N"
    feed = f"action\tpost_id\texp_group\t{header}\nlike\t5\t2\t{line}\n"
    (tmp_path / "feed_actions.tsv").write_text(feed)
    (tmp_path / "message_actions.tsv").write_text(
        f"reciever_id\ta.`b\t{header}\n7\tx\t{line}\n"
    )
    counts_df = ingest.import_log_dumps(spark, str(tmp_path), output=output)
    assert collect_sorted_rows(counts_df) == [
        ("feed", date(2022, 7, 2), 1),
        ("messages", date(2022, 7, 2), 1),
    ]
    noon = datetime.fromisoformat(TIME)
    attributes = (0, 20, "iOS", "", None)
    assert collect_sorted_rows(read_feed(spark, output)) == [
        (noon, 1, 5, "like", 2, *attributes, noon)
    ]
    assert collect_sorted_rows(read_messages(spark, output)) == [
        (noon, 1, 7, *attributes, noon)
    ]

    (tmp_path / "feed_actions.tsv").write_text(feed.replace(TIME, "\\N"))
    with pytest.raises(Exception, match="no time or user_id"):
        ingest.import_log_dumps(spark, str(tmp_path), output=output)


def test_dump_import_preserves_existing_rows_and_is_idempotent(spark, tmp_path, output):
    def import_days(*days: int, **options) -> list[tuple]:
        for name, schema in (
            ("feed_actions", FEED_EVENT_SCHEMA),
            ("message_actions", MESSAGE_EVENT_SCHEMA),
        ):
            nulls = "\t\\N" * (len(schema) - 2)
            lines = [
                "\t".join(schema.names),
                *(f"2022-07-0{n} 12:00:00\t1{nulls}" for n in days),
            ]
            (tmp_path / f"{name}.tsv").write_text("\n".join(lines))
        counts_df = ingest.import_log_dumps(
            spark, str(tmp_path), output=output, **options
        )
        return [
            (day.day, row_count)
            for log, day, row_count in collect_sorted_rows(counts_df)
            if log == "feed"
        ]

    assert import_days(1, 1, 1) == [(1, 3)]
    assert import_days(1, 2) == import_days(2, 1) == [(1, 4), (2, 1)]
    first_day = Period.of_days(date(2022, 7, 1), date(2022, 7, 1))
    assert import_days(1, 1, replace=first_day) == [(1, 2), (2, 1)]
    assert read_feed(spark, output).count() == 3


def test_sql_parameters_are_injection_safe_and_required(spark, tmp_path):
    injection_payload = "x' OR {db} = :other --"
    data = write_tables(
        tmp_path, feed_actions=[view(1), view(2, country=injection_payload)]
    )
    query = "SELECT user_id FROM {db}.feed_actions WHERE country = :country"
    result_df = exchange.sql_query(
        spark, data, text=query, parameters={"country": injection_payload}
    )
    assert collect_sorted_rows(result_df) == [(2,)]
    with pytest.raises(MissingParameterError, match=":country"):
        exchange.sql_query(spark, data, text=query, parameters={"land": "Velmora"})
