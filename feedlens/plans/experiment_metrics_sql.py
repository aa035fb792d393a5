"""DuckDB SQL equivalents of :mod:`feedlens.plans.experiment_metrics`."""

from feedlens.plans.shared_sql import (
    AB_WEEK,
    BUCKETS_CTE,
    EXPERIMENT_UNITS_CTE,
    LOGS_CTE,
    POOLED_CTR_EXPR,
    UNITS_CTE,
    unpivot_metrics_sql,
    snap_to_zero_sql,
    sum_columns_sql,
)

_SUMMARY = f"""count(user_id) AS users, count(ctr) AS viewers, {sum_columns_sql("views", "likes")},
       {POOLED_CTR_EXPR} AS pooled_ctr, avg(ctr) AS mean_ctr"""

USER_CTR = f"WITH {UNITS_CTE} SELECT exp_group, user_id, views, likes, ctr FROM units"

GROUP_SIZES = f"""
WITH {LOGS_CTE}
SELECT exp_group, count(DISTINCT user_id) AS users FROM feed WHERE {AB_WEEK} GROUP BY ALL"""

POOLED_CTR = f"WITH {UNITS_CTE} SELECT exp_group, {_SUMMARY} FROM units GROUP BY ALL"

GROUP_SUMMARY = f"""
WITH {EXPERIMENT_UNITS_CTE}
SELECT experiment_id, arm, exp_group, {_SUMMARY}
FROM arms LEFT JOIN units USING (experiment_id, arm) GROUP BY ALL"""

GROUP_TOTALS = f"""
WITH {UNITS_CTE}
SELECT exp_group, user_id, views, likes, group_views, group_likes, g AS group_ctr,
       (group_likes - likes) / nullif(group_views - views, 0) AS ctr_of_others
FROM units"""

SMOOTHED_CTR = f"""
WITH {UNITS_CTE}
SELECT exp_group, user_id, views, likes, g AS group_ctr,
       (likes + 5 * g) / (views + 5) AS smoothed_ctr
FROM units"""

LINEARIZED_LIKES = f"""
WITH {UNITS_CTE}
SELECT u.exp_group, user_id, views, likes, u.group_views, u.group_likes,
       {snap_to_zero_sql("likes - u.g * views")} AS linearized_own,
       {snap_to_zero_sql("likes - control.g * views")} AS linearized_control
FROM units u LEFT JOIN group_rates control ON control.exp_group =
    CASE WHEN u.exp_group IN (0, 3) THEN 0 WHEN u.exp_group IN (1, 2) THEN 1 END"""

USER_BUCKETS = (
    f"WITH {LOGS_CTE}, units AS (FROM feed), {BUCKETS_CTE} SELECT * FROM buckets"
)

BUCKET_CTR = f"""
WITH {UNITS_CTE}, {BUCKETS_CTE}
SELECT exp_group, bucket, count(*) AS users, {sum_columns_sql("views", "likes")}, {POOLED_CTR_EXPR} AS bucket_ctr
FROM units JOIN buckets USING (user_id) GROUP BY ALL"""


def _histograms(source: str, group_filter: str, bin_columns: str = "*") -> str:
    return f"""
WITH {UNITS_CTE},
observed AS (SELECT * FROM {source} WHERE {group_filter} AND value IS NOT NULL),
ranges AS (SELECT metric, count(*) AS n, min(value) AS low, max(value) - min(value) AS r,
                  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
           FROM observed GROUP BY ALL),
layouts AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE greatest(
                ceil(log2(n)) + 1, ceil(r * n ^ (1 / 3) / nullif(2 * iqr, 0))) END AS k
            FROM ranges),
binned AS (SELECT *, least(floor(k * (value - low) / nullif(r, 0)) + 1, k)::BIGINT AS bin
           FROM observed JOIN (SELECT {bin_columns} FROM layouts) USING (metric))
SELECT metric, exp_group, bin, any_value({snap_to_zero_sql("low + (bin - 1) * r / k")}) AS low,
       any_value({snap_to_zero_sql("low + bin * r / k")}) AS high, count(*) AS users
FROM binned GROUP BY ALL"""


_HISTOGRAM_METRICS = unpivot_metrics_sql(
    "units",
    "ctr",
    smoothed="(likes + 5 * g) / (views + 5)",
    linearized="likes - g * views",
)

METRIC_HISTOGRAMS = _histograms(_HISTOGRAM_METRICS, "exp_group IN (1, 2)")

_BIN_WIDTH = "ceil((r + 1) / k)"
_INTEGER_BINS = f"* REPLACE (ceil((r + 1) / {_BIN_WIDTH}) * {_BIN_WIDTH} AS r, ceil((r + 1) / {_BIN_WIDTH}) AS k)"

ACTIVITY_HISTOGRAMS = _histograms(
    unpivot_metrics_sql("units", "views", "likes"), "true", _INTEGER_BINS
)
