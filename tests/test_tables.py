from datetime import date, datetime

import pytest

from feedlens.operators.frames import create_literal_df
from feedlens.periods import Period
from feedlens.plans import ingest, user_facts
from feedlens.sinks.tables import OutputFolder, Table
from feedlens.sources.schemas import SchemaMismatch
from tests.datasets import append_file, message, view, write_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    get_reference_sql,
)

SCHEMA = "day date, name string, value int"
MONDAY = date(2022, 6, 6)
TUESDAY = date(2022, 6, 7)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, output, rows):
    table = OutputFolder(spark, output).table("facts", SCHEMA, "day")
    table.append(rows((MONDAY, None, 1), (MONDAY, "x", 2), (TUESDAY, "x", 3)))
    return table


def values(table: Table) -> list[int]:
    return [value for (value,) in collect_sorted_rows(table.read(), "value")]


def test_new_table_is_empty_with_declared_schema(spark, output, rows):
    stored_df = OutputFolder(spark, output).table("facts", SCHEMA, "day").read()
    assert stored_df.isEmpty() and stored_df.dtypes == rows().dtypes


def test_overwrite_rejects_mismatched_schema(table, rows):
    mismatched_df = rows((MONDAY, "x", 9)).selectExpr("day", "CAST(value AS DOUBLE)")
    with pytest.raises(
        SchemaMismatch, match="name is missing; value is double, not int"
    ):
        table.overwrite(mismatched_df)
    assert values(table) == [1, 2, 3]


def test_append_new_skips_existing_keys_including_nulls(table, rows):
    table.append_new(rows((MONDAY, None, 7), (TUESDAY, None, 8)), ["day", "name"])
    assert values(table) == [1, 2, 3, 8]


def test_replace_days_rejects_partial_days(table, rows):
    with pytest.raises(ValueError, match="whole days"):
        table.replace_days(
            rows(), Period(datetime(2022, 6, 6), datetime(2022, 6, 6, 12))
        )


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}/.", "{}/other/.."])
def test_load_rejects_output_path_equal_to_input(spark, tmp_path, spelling):
    data = write_tables(tmp_path)
    with pytest.raises(ValueError, match="must not be the input"):
        ingest.feed_log_load(spark, data, output=spelling.format(data))


def test_load_preserves_partitions_absent_from_input(spark, tmp_path, output):
    for day in (1, 2):
        data = write_tables(
            tmp_path / str(day), feed_actions=[view(1, datetime(2022, 7, day))]
        )
        summary_df = ingest.feed_log_load(spark, data, output=output)
        assert collect_sorted_rows(summary_df, "event_date", "row_count") == [
            (date(2022, 7, day), 1)
        ]
    stored_df = spark.read.parquet(f"{output}/feed_actions.parquet")
    assert collect_sorted_rows(stored_df, "event_date") == [
        (date(2022, 7, 1),),
        (date(2022, 7, 2),),
    ]


@pytest.mark.parametrize(
    "load, log, row",
    [
        (ingest.feed_log_load, "feed_actions", view(1)),
        (ingest.message_log_load, "message_actions", message(1, 2)),
    ],
)
def test_reload_removes_stale_valid_and_quarantined_rows(
    spark, tmp_path, load, log, row
):
    invalid_row = {**row, "os": "?"}
    for index, (rows, expected) in enumerate(
        [
            ([row, invalid_row], [("bad_os", 1), ("ok", 1)]),
            ([row, row], [("ok", 2)]),
            ([invalid_row, invalid_row], [("bad_os", 2)]),
        ]
    ):
        data = write_tables(tmp_path / str(index), **{log: rows})
        summary_df = load(spark, data, output=tmp_path / "output")
        assert collect_sorted_rows(summary_df, "verdict", "row_count") == expected


def test_save_overwrites_only_library_managed_folders(spark, tmp_path, rows):
    folder = OutputFolder(spark, tmp_path)
    unmanaged_file = tmp_path / "theirs" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        folder.save("theirs", rows())
    assert unmanaged_file.exists()
    folder.save("ours", rows((MONDAY, "x", 1)))
    assert collect_sorted_rows(
        folder.save("ours", rows((MONDAY, "x", 2))), "value"
    ) == [(2,)]


def test_open_delivery_is_reprocessed_when_new_rows_arrive(spark, tmp_path, output):
    sent_at = datetime(2022, 6, 30)
    ingested_at = datetime(2022, 7, 5)
    data = write_tables(tmp_path, message_actions=[message(1, 2, sent_at)])
    options = {"delivery_days": (date(2022, 7, 1),), "output": output}
    for _ in range(2):
        append_file(
            data, "message_actions", [message(1, 2, sent_at, ingested_at=ingested_at)]
        )
        stored_df = user_facts.user_day_late_refresh(spark, data, **options).filter(
            "user_id = 1"
        )
    assert collect_sorted_rows(
        stored_df, "messages_sent", "users_sent", "last_delivery"
    ) == [(3, 1, 1)]


def test_later_run_can_split_open_delivery(spark, tmp_path, output):
    data = write_tables(
        tmp_path, feed_actions=[view(1, datetime(2022, 7, d)) for d in (1, 2, 3)]
    )
    for days in ([date(2022, 7, 2)], [date(2022, 7, 3), date.max]):
        stored_df = user_facts.user_day_late_refresh(
            spark, data, delivery_days=days, output=output
        )
    assert collect_sorted_rows(stored_df, "first_delivery", "views") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "job", [user_facts.user_day_late_refresh, user_facts.user_profile_upsert]
)
def test_incremental_runs_match_full_recompute(spark, tmp_path, output, job):
    data = write_tables(tmp_path, feed_actions=[view(0, datetime(2022, 6, 30))])
    job(spark, data, output=output)
    append_file(
        data, "feed_actions", [view(day, datetime(2022, 7, day)) for day in (1, 2, 3)]
    )
    job(spark, data, output=output)
    closed_delivery_event = view(4, datetime(2022, 6, 30, 23, 59))
    append_file(data, "feed_actions", [closed_delivery_event])
    stored_df = job(spark, data, output=output)
    assert collect_sorted_rows(stored_df, "user_id") == [(user,) for user in range(5)]
    assert_matches_sql(stored_df, get_reference_sql(job.__name__), data)

    files_before = list_data_files(output)
    job(spark, data, output=output)
    assert list_data_files(output) == files_before
