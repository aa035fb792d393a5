"""DuckDB SQL equivalents of :mod:`feedlens.plans.comparisons`."""

from feedlens.plans.shared_sql import (
    AA_WEEK,
    AB_WEEK,
    BUCKETS_CTE,
    COUNTS,
    EXPERIMENT_UNITS_CTE,
    LIKES,
    LOGS_CTE,
    POOLED_CTR_EXPR,
    UNITS_CTE,
    VIEWS,
    WELCH_COLUMNS,
    unpivot_dimensions_sql,
    unpivot_metrics_sql,
    chi_square_p_value_sql,
    mann_whitney_test_sql,
    welch_test_sql,
)

_ARM = "CASE exp_group WHEN 1 THEN 'a' WHEN 2 THEN 'b' END AS arm"
_CTR = f"{LIKES} / nullif({VIEWS}, 0)"

WELCH_TTEST = f"""
WITH {UNITS_CTE},
tested AS (SELECT DISTINCT exp_group FROM units WHERE views > 0),
observed AS (SELECT a.exp_group AS group_a, b.exp_group AS group_b, ctr AS value,
                    CASE WHEN u.exp_group = a.exp_group THEN 'a' ELSE 'b' END AS arm
             FROM tested a JOIN tested b ON a.exp_group < b.exp_group
             JOIN units u ON u.exp_group IN (a.exp_group, b.exp_group))
SELECT group_a, group_b, n_a, n_b, mean_a, mean_b, var_a, var_b, t, dof, p_value
FROM {welch_test_sql("observed", "group_a, group_b")}"""

MANN_WHITNEY_U = f"""
WITH {EXPERIMENT_UNITS_CTE},
rates AS (SELECT *, ctr AS value FROM experiments LEFT JOIN units USING (experiment_id))
SELECT experiment_id, n_a, n_b, u, z, p_value FROM {mann_whitney_test_sql("rates", "experiment_id")}"""

BUCKET_TESTS = f"""
WITH {EXPERIMENT_UNITS_CTE}, {BUCKETS_CTE},
rates AS (SELECT experiment_id, arm, bucket, {POOLED_CTR_EXPR} AS value
          FROM experiments LEFT JOIN units USING (experiment_id) LEFT JOIN buckets USING (user_id)
          GROUP BY ALL)
SELECT experiment_id, means.n_a, means.n_b, t, means.p_value AS t_p, u, ranks.p_value AS u_p
FROM {welch_test_sql("rates", "experiment_id")} means
JOIN {mann_whitney_test_sql("rates", "experiment_id")} ranks USING (experiment_id)"""

# The 97.5% and 80% quantiles of the standard normal distribution.
_Z_LEVEL = 1.959963984540054
_Z_POWER = 0.8416212335729144

DELTA_METHOD_TEST = f"""
WITH {EXPERIMENT_UNITS_CTE},
spread AS (SELECT experiment_id, arm, count(user_id) AS n, {POOLED_CTR_EXPR} AS rate,
                  (var_samp(likes) - 2 * rate * covar_samp(likes, views)
                   + rate ^ 2 * var_samp(views)) / (n * avg(views) ^ 2) AS squared_error
           FROM arms LEFT JOIN units USING (experiment_id, arm) GROUP BY experiment_id, arm),
compared AS (SELECT experiment_id, a.n AS n_a, b.n AS n_b, a.rate AS ctr_a, b.rate AS ctr_b,
                    sqrt(a.squared_error + b.squared_error) AS standard_error,
                    b.rate - a.rate AS difference
             FROM spread a JOIN spread b USING (experiment_id) WHERE a.arm = 'a' AND b.arm = 'b')
SELECT *, difference - {_Z_LEVEL} * standard_error AS ci_low,
       difference + {_Z_LEVEL} * standard_error AS ci_high,
       {chi_square_p_value_sql("(difference / nullif(standard_error, 0)) ^ 2", "1")} AS p_value
FROM compared"""

PROB_SUPERIORITY = f"""
WITH {EXPERIMENT_UNITS_CTE},
members AS (SELECT * FROM experiments LEFT JOIN units USING (experiment_id))
SELECT experiment_id, metric, n_a, n_b, 100 * wins / pairs AS greater_pct,
       100 * draws / pairs AS equal_pct, 100 * losses / pairs AS less_pct
FROM {mann_whitney_test_sql(unpivot_metrics_sql("members", "ctr", "smoothed"), "experiment_id, metric")}"""

_SCORECARD_METRICS = unpivot_metrics_sql(
    "members", "views", "likes", "ctr", "smoothed", linearized="likes - k * views"
)

EXPERIMENT_SCORECARD = f"""
WITH {EXPERIMENT_UNITS_CTE},
members AS (SELECT * FROM experiments LEFT JOIN units USING (experiment_id)
            LEFT JOIN (SELECT experiment_id, g AS k FROM arm_rates WHERE arm = 'a')
            USING (experiment_id))
SELECT experiment_id, metric, {WELCH_COLUMNS}, coalesce(p_value <= 0.05, false) AS significant
FROM {welch_test_sql(_SCORECARD_METRICS, "experiment_id, metric")}"""

_GUARDRAIL_METRICS = unpivot_metrics_sql(
    "members", "messages_sent", "users_sent", "messages_received"
)

MESSAGING_GUARDRAIL = f"""
WITH {EXPERIMENT_UNITS_CTE},
during AS (SELECT experiment_id, user_id, receiver_id FROM experiments JOIN sent
           ON event_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')),
written AS (SELECT experiment_id, user_id, count(receiver_id) AS outgoing,
                   count(DISTINCT receiver_id) AS contacts FROM during GROUP BY ALL),
received AS (SELECT experiment_id, receiver_id AS user_id, count(*) AS incoming
             FROM during GROUP BY ALL),
members AS (SELECT experiment_id, arm, coalesce(outgoing, 0) AS messages_sent,
                   coalesce(contacts, 0) AS users_sent, coalesce(incoming, 0) AS messages_received
            FROM experiments LEFT JOIN units USING (experiment_id)
            LEFT JOIN written USING (experiment_id, user_id)
            LEFT JOIN received USING (experiment_id, user_id))
SELECT experiment_id, metric, {WELCH_COLUMNS} FROM {welch_test_sql(_GUARDRAIL_METRICS, "experiment_id, metric")}"""

AB_BY_SEGMENT = f"""
WITH {LOGS_CTE},
observed AS (SELECT dimension, dimension_value, {_ARM}, user_id, {_CTR} AS value
             FROM {unpivot_dimensions_sql("feed", "os", "gender", "age", "country", "source")}
             WHERE {AB_WEEK} AND exp_group IN (1, 2) AND dimension_value IS NOT NULL GROUP BY ALL),
scaled AS (SELECT *, p_value * count(p_value) OVER ()
                     / row_number() OVER (ORDER BY p_value NULLS LAST) AS bound
           FROM {welch_test_sql("observed", "dimension, dimension_value")})
SELECT dimension, dimension_value, {WELCH_COLUMNS},
       min(bound) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM scaled"""

AB_CUMULATIVE_BY_DAY = f"""
WITH {LOGS_CTE},
dates AS (SELECT DATE '2022-06-13' + range::INT AS through_date FROM range(7)),
observed AS (SELECT through_date, {_ARM}, user_id, {COUNTS}, {_CTR} AS value
             FROM dates LEFT JOIN (SELECT * FROM feed WHERE {AB_WEEK} AND exp_group IN (1, 2))
             ON event_date <= through_date GROUP BY ALL)
SELECT through_date, {WELCH_COLUMNS},
       (SELECT {POOLED_CTR_EXPR} FROM observed WHERE through_date = w.through_date AND arm = 'a')
           AS pooled_a,
       (SELECT {POOLED_CTR_EXPR} FROM observed WHERE through_date = w.through_date AND arm = 'b')
           AS pooled_b
FROM {welch_test_sql("observed", "through_date")} w"""

_LAST_OBSERVED_DAY = "SELECT max(least(time, ingested_at))::DATE FROM feed"

AB_EARLY_STOPPING = f"""
WITH {LOGS_CTE},
looks AS (SELECT *, through_date <= ({_LAST_OBSERVED_DAY} WHERE {AB_WEEK}) AS has_begun,
                 [1, 7, 19, 37, 61, 91, 127][through_date - DATE '2022-06-12'] / 343 / 20
                     AS threshold
          FROM ({AB_CUMULATIVE_BY_DAY}))
SELECT through_date, if(has_begun, mean_b - mean_a, NULL) AS difference,
       if(has_begun, p_value, NULL) AS p_value, threshold,
       if(has_begun, coalesce(p_value <= threshold, false), NULL) AS may_stop
FROM looks"""

MINIMUM_DETECTABLE_EFFECT = f"""
WITH {LOGS_CTE},
observed AS (SELECT range::INT AS days, ['a', 'b'][exp_group - 1] AS arm, user_id, {COUNTS},
                    {_CTR} AS ctr
             FROM range(1, 8) JOIN feed ON event_date - DATE '2022-06-06' < range
             WHERE {AA_WEEK} AND exp_group IN (2, 3)
               AND DATE '2022-06-05' + range::INT <= ({_LAST_OBSERVED_DAY} WHERE {AA_WEEK}) GROUP BY ALL)
SELECT metric, days, n_a, n_b, mean_a,
       {_Z_LEVEL + _Z_POWER} * sqrt(var_a / n_a + var_b / n_b) AS effect,
       effect / nullif(mean_a, 0) AS relative_effect
FROM {welch_test_sql(unpivot_metrics_sql("observed", "views", "likes", "ctr"), "metric, days")}"""

_CUPED_METRICS = unpivot_metrics_sql(
    "fitted", raw="y", adjusted="coalesce(y - theta * (x - m), y)"
)

AB_PRE_PERIOD_ADJUSTED = f"""
WITH {UNITS_CTE},
earlier AS (SELECT user_id, {_CTR} AS x FROM feed WHERE {AA_WEEK} GROUP BY ALL),
observed AS (SELECT {_ARM}, ctr AS y, x FROM units LEFT JOIN earlier USING (user_id)
             WHERE exp_group IN (1, 2) AND views > 0),
fitted AS (SELECT * FROM (SELECT avg(x) AS m,
                                 CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) ELSE 0 END
                                     AS theta
                          FROM observed) LEFT JOIN observed ON true)
SELECT metric, theta, {WELCH_COLUMNS} FROM {welch_test_sql(_CUPED_METRICS, "metric, theta")}"""
