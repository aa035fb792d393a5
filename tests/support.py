"""Test helpers for reading and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.catalog import JOBS
from feedlens.sources.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_reference_sql(job: str) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    module = f"{JOBS[job].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), job.upper(), None)
    return None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    return [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_single_row(df: DataFrame) -> dict:
    (row,) = records(df)
    return row


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(records(df), columns=df.columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    def round_if_float(value):
        return float(f"{value:.6g}") if isinstance(value, float) else value

    return [(value is not None, round_if_float(value)) for value in row]


def assert_rows_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-12
) -> None:
    """Assert rows match in any order, with floats within 1e-9 (relative) or ``tolerance`` (absolute)."""

    def is_close(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_rows_equal(collect_sorted_rows(df), result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. ``explain`` only prints to stdout, which is shared across threads."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_tables(output_dir: Path) -> dict[str, list[tuple]]:
    """Return the rows of each output table, keyed by table name, excluding staging directories."""
    tables = {}
    with duckdb.connect() as connection:
        for table_dir in output_dir.iterdir():
            files = [str(path) for path in table_dir.rglob("part-*.parquet")]
            if files and table_dir.name != "_notes":
                tables[table_dir.name] = connection.read_parquet(files).fetchall()
            elif tsv_contents := [
                path.read_bytes() for path in table_dir.glob("part-*.tsv")
            ]:
                tables[table_dir.name] = [
                    (line,)
                    for content in tsv_contents
                    for line in content.splitlines()[1:]
                ]
    return tables


def list_data_files(directory: str | Path) -> set[str]:
    """Return relative part file paths. Spark names files uniquely, so the same name means no rewrite."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run the ``job`` of each test that uses the calling fixture and return futures keyed by job.

    Query planning dominates the runtime on small tables, so jobs run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}
