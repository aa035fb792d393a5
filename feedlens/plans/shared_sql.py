"""Pieces of the DuckDB statements that check the jobs' results under their default options.

The statements follow the definitions as literally as they can, forming all pairs where the jobs
avoid it, so that the two share no shortcuts.
"""

AA_WEEK = "event_date BETWEEN DATE '2022-06-06' AND DATE '2022-06-12'"
AB_WEEK = "event_date BETWEEN DATE '2022-06-13' AND DATE '2022-06-19'"
CLOSED_SLOT_FILTER = "slot < TIMESTAMP '2022-07-03 18:00:00'"
SLOT_LABELS = "slot, event_date AS day, strftime(slot, '%H:%M') AS hm"

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
COUNTS = f"{VIEWS} AS views, {LIKES} AS likes"
COUNTS_AND_CTR = f"{COUNTS}, {LIKES} / nullif({VIEWS}, 0) AS ctr"
POOLED_CTR_EXPR = "sum(likes) / nullif(sum(views), 0)"


def _utc_log_sql(table: str) -> str:
    return f"""
    SELECT *, time::DATE AS event_date, time_bucket(INTERVAL 15 MINUTE, time) AS slot
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                            make_timestamp(epoch_us(ingested_at)) AS ingested_at)
          FROM {table})"""


LOGS_CTE = f"""
feed AS ({_utc_log_sql("feed_actions")}),
sent AS ({_utc_log_sql("message_actions")}),
both_logs AS (SELECT *, 'feed' AS log FROM feed
              UNION ALL BY NAME SELECT *, 'messages' AS log FROM sent)"""

RUNS_CTE = """
runs AS (SELECT * REPLACE (make_timestamp(epoch_us(scheduled_at)) AS scheduled_at,
                           make_timestamp(epoch_us(started_at)) AS started_at)
         FROM job_runs)"""

UNITS_CTE = f"""{LOGS_CTE},
counted AS (SELECT exp_group, user_id, {COUNTS_AND_CTR}
            FROM feed WHERE {AB_WEEK} AND exp_group IS NOT NULL GROUP BY ALL),
group_rates AS (SELECT exp_group, sum(views)::BIGINT AS group_views,
                       sum(likes)::BIGINT AS group_likes, {POOLED_CTR_EXPR} AS g
                FROM counted GROUP BY ALL),
units AS (SELECT * FROM counted JOIN group_rates USING (exp_group))"""

EXPERIMENT_UNITS_CTE = f"""{LOGS_CTE},
arms AS (SELECT *, 'a' AS arm, group_a AS exp_group FROM experiments
         UNION ALL SELECT *, 'b', group_b FROM experiments),
counted AS (SELECT experiment_id, arm, user_id, {COUNTS_AND_CTR}
            FROM arms JOIN feed USING (exp_group)
            WHERE event_date >= start_date AND (end_date IS NULL OR event_date <= end_date)
            GROUP BY ALL),
arm_rates AS (SELECT experiment_id, arm, {POOLED_CTR_EXPR} AS g FROM counted GROUP BY ALL),
units AS (SELECT *, (likes + 5 * g) / (views + 5) AS smoothed
          FROM counted JOIN arm_rates USING (experiment_id, arm))"""

# The five primes of the XXH64 specification.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261


def _hashed_ids_sql() -> str:
    wrap = f"% {2**64}::UHUGEINT"
    steps = [
        f"((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT",
        f"(h * {_P2}::UHUGEINT) {wrap}",
        f"((h << 31) | (h >> 33)) {wrap}",
        f"xor((h * {_P1}::UHUGEINT) {wrap}, {_P5 + 8}::UHUGEINT)",
        f"((h << 27) | (h >> 37)) {wrap}",
        f"(h * {_P1}::UHUGEINT + {_P4}::UHUGEINT) {wrap}",
        f"(xor(h, h >> 33) * {_P2}::UHUGEINT) {wrap}",
        f"(xor(h, h >> 29) * {_P3}::UHUGEINT) {wrap}",
        "xor(h, h >> 32)",
    ]
    query = "SELECT DISTINCT user_id FROM units"
    for step in steps:
        query = f"SELECT user_id, {step} AS h FROM ({query})"
    return query


BUCKETS_CTE = (
    f"buckets AS (SELECT user_id, (h % 50)::INT AS bucket FROM ({_hashed_ids_sql()}))"
)


def sum_columns_sql(*names: str) -> str:
    return ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in names)


def snap_to_zero_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def two_decimals_sql(value: str) -> str:
    return f"printf('%.2f', round_even(({value}) * 100, 0) / 100)"


def message(title: str, figures: dict[str, str]) -> str:
    lines = [
        f"'{label}: ' || coalesce(({x})::VARCHAR, 'n/a')"
        for label, x in figures.items()
    ]
    return f"concat_ws(chr(10), {title}, {', '.join(lines)})"


def unpivot_dimensions_sql(table: str, *names: str) -> str:
    """A subquery with one copy of a table per attribute."""
    copies = [
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {table}"
        for name in names
    ]
    return f"({' UNION ALL '.join(copies)})"


def unpivot_metrics_sql(table: str, *names: str, **formulas: str) -> str:
    """A subquery with one copy of a table per measure."""
    copies = [
        f"SELECT *, '{name}' AS metric, ({formula})::DOUBLE AS value FROM {table}"
        for name, formula in {**{name: name for name in names}, **formulas}.items()
    ]
    return f"({' UNION ALL '.join(copies)})"


def _upper_tail_sql(log_density: str, start: str) -> str:
    """Integrate a density in ``$x`` by the exp-sinh rule; DuckDB has no distribution functions."""
    stretch = "(pi() / 2 * sinh(node / 64))"
    height = log_density.replace("$x", f"({start} + exp({stretch}))")
    area = f"exp({height} + {stretch}) * pi() / 2 * cosh(node / 64) / 64"
    return f"list_sum([{area} FOR node IN range(-300, 301)])"


def chi_square_p_value_sql(chi2: str, dof: str) -> str:
    half = f"(nullif({dof}, 0) / 2)"
    return _upper_tail_sql(
        f"({half} - 1) * ln($x) - $x / 2 - {half} * ln(2) - lgamma({half})", chi2
    )


_STUDENT_T_P_VALUE = "2 * " + _upper_tail_sql(
    "lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2"
    " - (dof + 1) / 2 * ln(1 + $x * $x / dof)",
    "abs(t)",
)

WELCH_COLUMNS = "n_a, n_b, mean_a, mean_b, t, p_value"


def welch_test_sql(values: str, key: str) -> str:
    """A subquery with Welch's test per ``key`` over rows of ``arm`` and ``value``."""
    moments = ", ".join(
        f"""count(value) FILTER (arm = '{arm}') AS n_{arm},
            {snap_to_zero_sql(f"avg(value) FILTER (arm = '{arm}')")} AS mean_{arm},
            var_samp(value) FILTER (arm = '{arm}')
                * (count(DISTINCT value) FILTER (arm = '{arm}') > 1)::INT AS var_{arm}"""
        for arm in "ab"
    )
    return f"""(
    SELECT *, {_STUDENT_T_P_VALUE} AS p_value
    FROM (SELECT *, nullif(var_a / n_a + var_b / n_b, 0) AS squared_error,
                 {snap_to_zero_sql("(mean_a - mean_b) / sqrt(squared_error)")} AS t,
                 squared_error ^ 2
                     / ((var_a / n_a) ^ 2 / (n_a - 1) + (var_b / n_b) ^ 2 / (n_b - 1)) AS dof
          FROM (SELECT {key}, {moments} FROM {values} GROUP BY {key})))"""


def mann_whitney_test_sql(values: str, key: str) -> str:
    """A subquery that compares all cross-arm pairs per ``key``, with the rank test's figures."""
    return f"""(
    WITH observed AS (SELECT {key}, arm, value FROM {values}),
    sizes AS (SELECT {key}, count(value) FILTER (arm = 'a') AS n_a,
                     count(value) FILTER (arm = 'b') AS n_b, count(value)::DOUBLE AS n
              FROM observed GROUP BY ALL),
    compared AS (SELECT {key}, count(*) AS pairs, count(*) FILTER (a.value > b.value) AS wins,
                        count(*) FILTER (a.value = b.value) AS draws,
                        count(*) FILTER (a.value < b.value) AS losses
                 FROM observed a JOIN observed b USING ({key})
                 WHERE a.arm = 'a' AND b.arm = 'b' AND a.value + b.value IS NOT NULL GROUP BY ALL),
    ties AS (SELECT {key}, sum(tied ^ 3 - tied) AS tie_term
             FROM (SELECT {key}, value, count(*) AS tied FROM observed
                   WHERE value IS NOT NULL GROUP BY ALL)
             GROUP BY ALL HAVING count(*) > 1)
    SELECT *, CASE WHEN z <= 0 THEN 1 ELSE {chi_square_p_value_sql("z * z", "1")} END AS p_value
    FROM (SELECT *, wins + draws / 2 AS u,
                 (abs(u - pairs / 2) - 0.5)
                     / sqrt(pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))) AS z
          FROM sizes LEFT JOIN compared USING ({key}) LEFT JOIN ties USING ({key})))"""


def monitored_series_sql(feed: str, sent: str, key: str = "slot") -> str:
    """A subquery with the five monitored metrics per ``key``."""
    feed_slots = f"""(SELECT {key}, count(DISTINCT user_id) AS feed_users, {COUNTS}
                      FROM {feed} GROUP BY ALL)"""
    message_slots = f"""(SELECT {key}, count(DISTINCT user_id) AS message_users,
                                count(*) AS messages FROM {sent} GROUP BY ALL)"""
    return f"""(
    SELECT {key}, metric, value FROM {unpivot_metrics_sql(feed_slots, "feed_users", "views", "likes")}
    UNION ALL
    SELECT {key}, metric, value FROM {unpivot_metrics_sql(message_slots, "message_users", "messages")})"""


def iqr_bands_sql(
    points: str, key: str, width: str = "4", length: int = 7, ahead: int = 0
) -> str:
    """A subquery that adds the interquartile band to rows of ``slot`` and ``value``."""
    return f"""(
    SELECT *, coalesce(value < down OR value > up, false) AS is_alert,
           CASE WHEN value < down THEN 'drop' WHEN value > up THEN 'spike' END AS direction,
           value / nullif(previous, 0) AS ratio
    FROM (SELECT *, q75 - q25 AS iqr, avg(q25 - {width} * (q75 - q25)) OVER nearby AS down,
                 avg(q75 + {width} * (q75 - q25)) OVER nearby AS up
          FROM (SELECT *, last(value) OVER earlier AS previous,
                       CASE WHEN count(*) OVER earlier = {length}
                            THEN quantile_cont(value, 0.25) OVER earlier END AS q25,
                       CASE WHEN count(*) OVER earlier = {length}
                            THEN quantile_cont(value, 0.75) OVER earlier END AS q75
                FROM {points}
                WINDOW earlier AS (PARTITION BY {key} ORDER BY slot
                                   ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING))
          WINDOW nearby AS (PARTITION BY {key} ORDER BY slot
                            ROWS BETWEEN {length // 2} PRECEDING AND {ahead} FOLLOWING)))"""
