"""DuckDB SQL reference queries for the exact results of :mod:`feedlens.plans.kpis`."""

from feedlens.plans.shared_sql import (
    COUNTS,
    COUNTS_AND_CTR,
    LIKES,
    LOGS_CTE,
    VIEWS,
    sum_columns_sql,
)

_GROUP_COLUMNS = """event_date AS day, date_trunc('month', event_date)::DATE AS month,
       user_id, os, gender, country, source"""
_LAST_WEEK = "event_date BETWEEN DATE '2022-06-26' AND DATE '2022-07-02'"

APP_KPI_AGGREGATES = f"""{sum_columns_sql("views", "likes", "messages")}, avg(ctr) AS mean_user_ctr,
       avg(views_per_user) AS views_per_user, avg(likes_per_user) AS likes_per_user,
       avg(messages_per_user) AS messages_per_user"""

FEED_KPIS = f"""
WITH {LOGS_CTE}
SELECT count(DISTINCT user_id) AS dau, {COUNTS_AND_CTR}
FROM feed WHERE event_date = DATE '2022-07-02'"""

FEED_KPI_TREND = f"""
WITH {LOGS_CTE},
days AS (SELECT event_date, count(DISTINCT user_id) AS dau, {COUNTS_AND_CTR} FROM feed GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT user_id) FROM feed
           WHERE event_date BETWEEN d.event_date - 6 AND d.event_date) AS users_7d,
       dau / (SELECT dau FROM days WHERE event_date = d.event_date - 7) AS dau_week_ratio
FROM days d"""

FEED_ENGAGEMENT = f"""
WITH {LOGS_CTE}
SELECT {_GROUP_COLUMNS}, count(post_id) FILTER (action = 'view') AS views,
       count(post_id) FILTER (action = 'like') AS likes,
       round_even(likes / nullif(views, 0) * 100, 0) / 100 AS ctr,
       nullif({VIEWS}, 0)::DOUBLE AS views_per_user, nullif({LIKES}, 0)::DOUBLE AS likes_per_user
FROM feed WHERE {_LAST_WEEK} GROUP BY event_date, user_id, os, gender, country, source"""

MESSAGE_ENGAGEMENT = f"""
WITH {LOGS_CTE}
SELECT {_GROUP_COLUMNS}, count(*) AS messages, count(*)::DOUBLE AS messages_per_user
FROM sent WHERE {_LAST_WEEK} GROUP BY ALL"""

APP_USER_DAY = f"""
SELECT f.*, coalesce(messages, 0) AS messages, coalesce(messages_per_user, 0) AS messages_per_user
FROM ({FEED_ENGAGEMENT}) f LEFT JOIN ({MESSAGE_ENGAGEMENT}) USING (day, user_id)"""

APP_DAILY_KPIS = f"""
SELECT day, count(*) AS dau, count(DISTINCT user_id) AS distinct_users, {APP_KPI_AGGREGATES}
FROM ({APP_USER_DAY}) GROUP BY day"""

AUDIENCE_MIX = f"""
WITH {LOGS_CTE},
counted AS (SELECT event_date AS day, count(DISTINCT user_id) AS users,
                   count(DISTINCT user_id) FILTER (os = 'Android') AS users_android,
                   count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
                   count(DISTINCT user_id) FILTER (source = 'organic') AS users_organic,
                   count(DISTINCT user_id) FILTER (source = 'ads') AS users_ads,
                   count(DISTINCT user_id) FILTER (log = 'feed') AS readers,
                   count(DISTINCT user_id) FILTER (log = 'messages') AS writers
            FROM both_logs GROUP BY ALL)
SELECT * EXCLUDE (readers, writers), readers + writers - users AS users_feed_and_messages,
       users - writers AS users_feed_only, users - readers AS users_messages_only
FROM counted"""

MONTHLY_KPIS = f"""
WITH {LOGS_CTE}
SELECT date_trunc('month', event_date)::DATE AS month, country, source,
       count(DISTINCT user_id) AS users, count(DISTINCT (user_id, event_date)) AS user_days,
       {COUNTS}, count(*) FILTER (log = 'messages') AS messages,
       {LIKES} / nullif({VIEWS}, 0) AS ctr
FROM both_logs GROUP BY ALL"""

REPORT_RESTATEMENTS = f"""
WITH {LOGS_CTE},
stages AS (SELECT DISTINCT event_date, stage, event_date + wait AS cutoff
           FROM both_logs, (VALUES ('load', INTERVAL 24 HOUR), ('report', INTERVAL 35 HOUR),
                                   ('final', INTERVAL 20000 YEAR)) waits(stage, wait))
SELECT s.event_date, stage, count(DISTINCT user_id) FILTER (log = 'feed') AS dau, {COUNTS},
       count(DISTINCT user_id) FILTER (log = 'messages') AS message_users,
       count(*) FILTER (log = 'messages') AS messages, {LIKES} / nullif({VIEWS}, 0) AS ctr
FROM stages s LEFT JOIN both_logs e ON e.event_date = s.event_date AND ingested_at < cutoff
GROUP BY ALL"""

APPROX_HEAVY_USERS = """
WITH roles AS (SELECT 'feed' AS role, user_id FROM feed_actions
               UNION ALL SELECT 'sender', user_id FROM message_actions
               UNION ALL SELECT 'receiver', receiver_id FROM message_actions)
SELECT *, sum(row_count) OVER (PARTITION BY role)::BIGINT AS total
FROM (SELECT *, count(*) AS row_count FROM roles WHERE user_id IS NOT NULL GROUP BY ALL)
QUALIFY 100 * row_count >= total"""
