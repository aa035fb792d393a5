"""A job restarted after a failure at any write must produce the same tables as a clean run."""

import inspect
import re
from datetime import datetime
from pathlib import Path

import pytest

from feedlens.plans.catalog import JOBS
from feedlens.sinks.tables import Table
from feedlens.sources.files import Location
from tests.datasets import make_edge_case_tables, make_feed_events, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_selected_jobs,
    session_with,
    get_reference_sql,
    read_output_tables,
)

WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" in inspect.signature(job).parameters and get_reference_sql(name)
]
INJECTED_FAILURE_MESSAGE = "a stop made up for the test"
UUID_PATTERN = re.compile("[0-9a-f-]{36}")
MAX_FAILURES = 30


class FaultInjector:
    """Injects a failure immediately after a write, once per distinct write a job performs."""

    def __init__(self, folder: Path):
        self._folder, self._seen = str(folder), set()

    def after(self, write_fn, get_path):
        def write_then_fail_once(target, *args, **kwargs):
            write_fn(target, *args, **kwargs)
            path = UUID_PATTERN.sub("", get_path(target))
            write_key = path, *(arg for arg in args if isinstance(arg, str))
            if path.startswith(self._folder) and write_key not in self._seen:
                self._seen.add(write_key)
                raise OSError(INJECTED_FAILURE_MESSAGE)

        return write_then_fail_once


def retry_until_complete(job, *args, **kwargs):
    for _ in range(MAX_FAILURES):
        try:
            return job(*args, **kwargs)
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
    raise AssertionError(f"{job.__name__} keeps finding new things to write")


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write edge-case tables for one A/B test day and four around the run date, with a spike."""
    tables = make_edge_case_tables(seed=3)
    for log in ("feed_actions", "message_actions"):
        tables[log] = [
            row for row in tables[log] if row["time"].day in (15, 30, 1, 2, 3)
        ]
    tables["feed_actions"] += make_feed_events(1, 300, 0, datetime(2022, 7, 3, 17, 50))
    return write_tables(tmp_path_factory.mktemp("few_days"), **tables)


@pytest.fixture(scope="module")
def interrupted(request, spark, data, tmp_path_factory):
    spark = session_with(spark, {"spark.sql.shuffle.partitions": "2"})
    clean_dir = tmp_path_factory.mktemp("clean")
    restart_dir = tmp_path_factory.mktemp("troubled")

    def assert_matches_clean_run(job):
        JOBS[job](spark, data, output=clean_dir / job)
        result_df = retry_until_complete(
            JOBS[job], spark, data, output=restart_dir / job
        )
        assert_matches_sql(result_df, get_reference_sql(job), data)
        actual = read_output_tables(restart_dir / job)
        expected = read_output_tables(clean_dir / job)
        assert any(expected.values()) and actual.keys() == expected.keys()
        for table_name in expected:
            assert_rows_equal(actual[table_name], expected[table_name])

    injector = FaultInjector(restart_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table, "_write", injector.after(Table._write, lambda t: t.location.path)
        )
        patch.setattr(
            Location,
            "write_text",
            injector.after(Location.write_text, lambda f: f.path),
        )
        return run_selected_jobs(request, assert_matches_clean_run)


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(interrupted, job):
    interrupted[job].result()
