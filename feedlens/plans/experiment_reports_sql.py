"""DuckDB SQL equivalents of the deterministic jobs in :mod:`feedlens.plans.experiment_reports`."""

from feedlens.plans.shared_sql import (
    UNITS_CTE,
    WELCH_COLUMNS,
    unpivot_metrics_sql,
    welch_test_sql,
)

_LINEARIZED_METRICS = unpivot_metrics_sql(
    "members", own="likes - g * views", control="likes - k * views"
)

LINEARIZED_REPORT = f"""
WITH {UNITS_CTE},
pairs(group_a, group_b) AS (VALUES (0, 3), (1, 2)),
members AS (SELECT *, CASE WHEN exp_group = group_a THEN 'a' ELSE 'b' END AS arm,
                   (SELECT g FROM group_rates r WHERE r.exp_group = group_a) AS k
            FROM pairs LEFT JOIN units ON exp_group IN (group_a, group_b))
SELECT group_a, group_b, metric AS baseline, {WELCH_COLUMNS}
FROM {welch_test_sql(_LINEARIZED_METRICS, "group_a, group_b, metric")}"""
