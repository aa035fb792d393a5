"""Tests for physical plans, including those of intermediate checkpoints and table writes."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from feedlens.plans.catalog import JOBS
from feedlens.sinks.tables import Table
from tests.support import run_selected_jobs, get_physical_plan, session_with

# Per job: (feed log scan count, max columns read, whether every scan pushes down a time filter).
FEED_SCANS = {
    "aa_report": (1, 4, True),
    "ab_report": (1, 4, True),
    "linearized_report": (1, 4, True),
    "daily_slices": (1, 6, True),
    "feed_report": (1, 3, True),
    "app_report": (1, 8, True),
    "monitor": (1, 3, True),
    "detect_anomaly": (1, 3, True),
    "latest_point": (1, 4, True),
    "monitor_replay": (1, 4, True),
    "prob_superiority": (1, 4, True),
    "ab_by_segment": (1, 9, True),
    "feed_kpi_trend": (1, 3, False),
    "slice_cube": (1, 6, False),
    "group_message_spillover": (2, 3, False),
}
JOB_PROPERTY = "feedlens.tested.job"


@pytest.fixture(scope="module")
def plans(request, spark, sample_dir):
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    sc = spark.sparkContext
    plans_by_job = defaultdict(list)

    def with_plan_capture(action):
        def wrapper(*args, **kwargs):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            plans_by_job[sc.getLocalProperty(JOB_PROPERTY)].append(
                get_physical_plan(df)
            )
            return action(*args, **kwargs)

        return wrapper

    def collect_job_plans(job):
        sc.setLocalProperty(JOB_PROPERTY, job)
        final_plan = get_physical_plan(JOBS[job](session, sample_dir))
        return "\n".join([*plans_by_job[job], final_plan])

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(Table, "_write", with_plan_capture(Table._write))
        return run_selected_jobs(request, collect_job_plans)


@pytest.mark.parametrize("job", FEED_SCANS)
def test_scan_count_column_pruning_and_predicate_pushdown(plans, job):
    scans = re.findall(
        r"feed_actions.*PushedFilters: (.*) ReadSchema: (.*)", plans[job].result()
    )
    max_columns = max(schema.count(":") for _, schema in scans)
    has_time_pushdown = all(
        "GreaterThanOrEqual(time" in filters for filters, _ in scans
    )
    assert (len(scans), max_columns, has_time_pushdown) == FEED_SCANS[job]


@pytest.mark.parametrize("job", FEED_SCANS)
def test_no_cartesian_products_nested_loop_joins_or_row_wise_udfs(plans, job):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plans[job].result()
    )
