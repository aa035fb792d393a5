"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import pytest

from feedlens.operators.joins import BROADCAST_LIMIT_SETTING
from feedlens.plans.catalog import JOBS
from tests.support import (
    assert_matches_sql,
    run_selected_jobs,
    session_with,
    get_reference_sql,
)

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]

# Disable broadcast joins to simulate large tables, and use a time zone with a large UTC offset.
ADVERSE_SESSION_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def _run_sql_comparisons(request, spark, data_dir):
    return run_selected_jobs(
        request,
        lambda job: assert_matches_sql(
            JOBS[job](spark, data_dir), get_reference_sql(job), data_dir
        ),
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return _run_sql_comparisons(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return _run_sql_comparisons(
        request, session_with(spark, ADVERSE_SESSION_SETTINGS), awkward_dir
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return _run_sql_comparisons(request, spark, empty_dir)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_on_sample_tables(on_sample, job):
    on_sample[job].result()


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_on_edge_case_tables_with_adverse_settings(on_awkward, job):
    on_awkward[job].result()


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_reference_on_empty_tables(on_empty, job):
    on_empty[job].result()


def test_checkpoint_self_join_works_with_aqe_disabled(spark, awkward_dir):
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    result_df = JOBS["prob_superiority"](session, awkward_dir)
    assert_matches_sql(result_df, get_reference_sql("prob_superiority"), awkward_dir)
