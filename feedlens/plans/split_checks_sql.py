"""DuckDB SQL equivalents of the plans in :mod:`feedlens.plans.split_checks`."""

from feedlens.plans.shared_sql import (
    AA_WEEK,
    EXPERIMENT_UNITS_CTE,
    LOGS_CTE,
    unpivot_dimensions_sql,
    chi_square_p_value_sql,
    snap_to_zero_sql,
)

SAMPLE_RATIO_CHECK = f"""
WITH {EXPERIMENT_UNITS_CTE},
sizes AS (SELECT experiment_id, count(*) FILTER (arm = 'a') AS users_a,
                 count(*) FILTER (arm = 'b') AS users_b,
                 count(user_id) - count(DISTINCT user_id) AS users_both
          FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY ALL),
tested AS (SELECT *, {chi_square_p_value_sql("chi2", "1")} AS p_value
           FROM (SELECT *, (users_a - users_b) ^ 2 / nullif(users_a + users_b, 0) AS chi2
                 FROM sizes))
SELECT *, coalesce(p_value <= 0.05, false) AS is_mismatch FROM tested"""

SPLIT_BALANCE = f"""
WITH {LOGS_CTE},
members AS (SELECT exp_group, user_id, max(os) AS os, max(gender) AS gender, max(age) AS age,
                   max(country) AS country, max(source) AS source
            FROM feed WHERE {AA_WEEK} AND exp_group IS NOT NULL GROUP BY exp_group, user_id),
labelled AS (SELECT dimension, exp_group, coalesce('=' || dimension_value, 'none') AS category
             FROM {unpivot_dimensions_sql("members", "os", "gender", "age", "country", "source")}),
cells AS (SELECT *, group_size * category_size / units AS expected
          FROM (SELECT dimension, count(*) AS units FROM labelled GROUP BY ALL)
          JOIN (SELECT dimension, exp_group, count(*) AS group_size FROM labelled GROUP BY ALL)
          USING (dimension)
          JOIN (SELECT dimension, category, count(*) AS category_size FROM labelled GROUP BY ALL)
          USING (dimension)
          LEFT JOIN (SELECT *, count(*) AS observed FROM labelled GROUP BY ALL)
          USING (dimension, exp_group, category))
SELECT *, {chi_square_p_value_sql("chi2", "dof")} AS p_value
FROM (SELECT dimension AS attribute, units, count(DISTINCT exp_group) AS group_count,
             count(DISTINCT category) AS category_count,
             (group_count - 1) * (category_count - 1) AS dof,
             {snap_to_zero_sql("sum((coalesce(observed, 0) - expected) ^ 2 / expected)")} AS chi2
      FROM cells GROUP BY dimension, units)"""

GROUP_CROSSOVER_USERS = f"""
WITH {LOGS_CTE},
ordered AS (SELECT *, exp_group <> lag(exp_group)
                          OVER (PARTITION BY user_id ORDER BY time, exp_group) AS switched
            FROM feed WHERE exp_group IS NOT NULL)
SELECT user_id, count(DISTINCT exp_group) AS group_count,
       first(exp_group ORDER BY time, exp_group) AS first_group,
       last(exp_group ORDER BY time, exp_group) AS last_group,
       count(*) FILTER (switched) AS switches, min(time) FILTER (switched) AS first_switch
FROM ordered GROUP BY ALL HAVING group_count > 1"""

GROUP_MESSAGE_SPILLOVER = f"""
WITH {LOGS_CTE},
seen AS (SELECT user_id, time, max(exp_group) AS exp_group
         FROM feed WHERE exp_group IS NOT NULL GROUP BY user_id, time),
routes AS (SELECT s.exp_group AS sender_group, r.exp_group AS receiver_group, count(*) AS messages,
                  count(DISTINCT m.user_id) AS senders, count(DISTINCT receiver_id) AS receivers,
                  count(DISTINCT (m.user_id, receiver_id)) AS contacts
           FROM sent m
           ASOF LEFT JOIN seen s ON s.user_id = m.user_id AND m.time >= s.time
           ASOF LEFT JOIN seen r ON r.user_id = m.receiver_id AND m.time >= r.time
           WHERE receiver_id IS NOT NULL GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY sender_group) AS share FROM routes"""

CONTACT_CLUSTERS = """
WITH RECURSIVE
edges AS (SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id
          INTERSECT SELECT receiver_id, user_id FROM message_actions),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM edges
    UNION
    SELECT receiver_id, origin FROM reached JOIN edges USING (user_id) WHERE origin < receiver_id)
SELECT user_id, contacts, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT user_id, count(*) AS contacts FROM edges GROUP BY ALL)
JOIN (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (user_id)"""
