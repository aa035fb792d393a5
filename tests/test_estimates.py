"""Test sketch-based estimates against exact results."""

import pytest

from feedlens.periods import Period, midnight
from feedlens.plans import experiment_metrics, kpis
from feedlens.plans.defaults import RUN_DATE
from feedlens.plans.shared_sql import COUNTS_AND_CTR, LOGS_CTE
from tests.support import connect_duckdb, collect_sorted_rows

ACTIVE_USERS_SQL = f"""
WITH {LOGS_CTE}, active AS (SELECT DISTINCT event_date, os, user_id FROM both_logs)
SELECT day, days.os, count(DISTINCT user_id) FILTER (event_date = day),
       count(DISTINCT user_id) FILTER (event_date > day - 7), count(DISTINCT user_id)
FROM (SELECT DISTINCT event_date AS day, os FROM active) days
JOIN active ON active.os IS NOT DISTINCT FROM days.os AND event_date BETWEEN day - 29 AND day
GROUP BY ALL"""

SORTED_CTRS_SQL = f"""
WITH {LOGS_CTE}
SELECT event_date, exp_group, list(ctr ORDER BY ctr)
FROM (SELECT event_date, exp_group, user_id, {COUNTS_AND_CTR} FROM feed GROUP BY ALL)
WHERE exp_group IS NOT NULL AND views > 0 GROUP BY ALL"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def query_keyed_rows(data_dir: str, sql: str) -> dict:
    with connect_duckdb(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def test_approx_active_users_are_within_three_percent(spark, data):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(kpis.approx_active_users(spark, data))
    }
    exact = query_keyed_rows(data, ACTIVE_USERS_SQL)
    assert estimates == {
        key: pytest.approx(user_counts, rel=0.03, abs=1)
        for key, user_counts in exact.items()
    }


def test_estimates_from_stored_sketches_match_full_recompute(
    spark, awkward_dir, output
):
    for period in (Period(end=midnight(RUN_DATE)), Period.of_days(RUN_DATE, RUN_DATE)):
        incremental_df = kpis.approx_active_users(
            spark, awkward_dir, period=period, output=output
        )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        kpis.approx_active_users(spark, awkward_dir)
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    exact = query_keyed_rows(data, SORTED_CTRS_SQL)
    estimates = collect_sorted_rows(
        experiment_metrics.approx_ctr_quantiles(spark, data)
    )
    assert len(estimates) == 6 * len(exact)
    for day, group, percentile, user_count, ctr in estimates:
        (values,) = exact[day, group]
        ranks = [rank for rank, value in enumerate(values, start=1) if value == ctr]
        assert user_count == len(values)
        assert (
            min(abs(rank - user_count * percentile / 100) for rank in ranks)
            <= user_count / 500 + 1
        )
