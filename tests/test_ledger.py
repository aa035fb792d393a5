from pathlib import Path

import pytest

from feedlens.functions.metrics import totals
from feedlens.operators.frames import create_literal_df
from feedlens.sinks.ledger import LogStructuredTable
from feedlens.sources.files import Location
from tests.support import list_data_files, collect_sorted_rows

SCHEMA = "key long, value long"


@pytest.fixture
def reopened(spark, output):
    def sum_by_key(df):
        return df.groupBy("key").agg(*totals("value"))

    return lambda: LogStructuredTable(Location(spark, output), SCHEMA, sum_by_key)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA).coalesce(1)


def test_small_parts_are_compacted_without_rewriting_large_part(
    spark, reopened, rows, output
):
    reopened().add(spark.range(50_000).selectExpr("id AS key", "1L AS value"), 0)
    large_part_files = list_data_files(output)
    for batch_id in range(1, 10):
        reopened().add(rows((7, 1), (None, 2)), batch_id)
    assert collect_sorted_rows(reopened().read().filter("value > 1")) == [
        (None, 18),
        (7, 10),
    ]
    assert (
        large_part_files < list_data_files(output)
        and len(list(Path(output).glob("part=*"))) <= 7
    )


def test_replayed_batch_is_applied_once(reopened, rows):
    for batch_id in (0, 0, 1, 1):
        reopened().add(rows((7, 1)), batch_id)
    assert collect_sorted_rows(reopened().read()) == [(7, 2)]


def test_interrupted_commit_preserves_existing_rows(reopened, rows, monkeypatch):
    original_write = Location.write_text

    def fail_mid_write(location, text):
        original_write(location, text[: len(text) // 2])
        raise OSError("a stop made up for the test")

    reopened().add(rows((7, 1)), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_text", fail_mid_write)
        reopened().add(rows((7, 2)), 1)
    assert collect_sorted_rows(reopened().read()) == [(7, 1)]
    reopened().add(rows((7, 2)), 1)
    assert collect_sorted_rows(reopened().read()) == [(7, 3)]


def test_manifest_with_bad_checksum_is_treated_as_uncommitted(reopened, rows, output):
    for batch_id in (0, 1):
        reopened().add(rows((7, 1)), batch_id)
    Path(output, "_manifest-0.json").write_text('{"version": 2, "par')
    assert collect_sorted_rows(reopened().read()) == [
        (7, 1)
    ] and not reopened().has_taken(1)


def test_table_can_be_overwritten_from_its_own_rows(reopened, rows):
    table = reopened()
    table.add(rows((1, 1), (2, 2)), 0, note="kept")
    table.replace(table.read().filter("key = 2"))
    assert (
        collect_sorted_rows(reopened().read()) == [(2, 2)]
        and reopened().marks["note"] == "kept"
    )
