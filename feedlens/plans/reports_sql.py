"""DuckDB reference queries for :mod:`feedlens.plans.reports`."""

from feedlens.plans.kpis_sql import APP_KPI_AGGREGATES, APP_USER_DAY
from feedlens.plans.shared_sql import (
    COUNTS_AND_CTR,
    LOGS_CTE,
    RUNS_CTE,
    message,
    two_decimals_sql,
)

_FEED_LINES = {
    "DAU": "dau",
    "Views": "views",
    "Likes": "likes",
    "CTR": two_decimals_sql("ctr"),
}
_APP_LINES = {
    "DAU": "dau",
    "Views": "views",
    "Likes": "likes",
    "Messages": "messages",
    "Mean user CTR": two_decimals_sql("mean_user_ctr"),
    "Views per viewer": two_decimals_sql("views_per_user"),
    "Likes per liker": two_decimals_sql("likes_per_user"),
    "Messages per user": two_decimals_sql("messages_per_user"),
    "On Android": "users_android",
    "On iOS": "users_ios",
    "Came organically": "users_organic",
    "Came through ads": "users_ads",
    "Read and wrote": "users_feed_and_messages",
    "Only read": "users_feed_only",
}

FEED_REPORT = f"""
WITH {LOGS_CTE},
days AS (SELECT event_date, count(DISTINCT user_id) AS dau, {COUNTS_AND_CTR}
         FROM (SELECT * FROM feed UNION ALL BY NAME SELECT DATE '2022-07-02' AS event_date)
         WHERE event_date BETWEEN DATE '2022-06-25' AND DATE '2022-07-02' GROUP BY ALL)
SELECT *, CASE WHEN event_date = DATE '2022-07-02'
               THEN {message("'News feed on ' || event_date", _FEED_LINES)} END AS text
FROM days"""

APP_REPORT = f"""
SELECT *, {message("'Feed and messenger on ' || day", _APP_LINES)} AS text
FROM (SELECT day, count(*) AS dau, {APP_KPI_AGGREGATES},
             count(*) FILTER (os = 'Android') AS users_android,
             count(*) FILTER (os = 'iOS') AS users_ios,
             count(*) FILTER (source = 'organic') AS users_organic,
             count(*) FILTER (source = 'ads') AS users_ads,
             count(*) FILTER (pairs.messages > 0) AS users_feed_and_messages,
             count(*) FILTER (pairs.messages = 0) AS users_feed_only
      FROM ({APP_USER_DAY}) pairs GROUP BY day ORDER BY day DESC LIMIT 1)"""

FEED_REPORT_OUTBOX = f"""
WITH {LOGS_CTE}, {RUNS_CTE},
winners AS (SELECT *, count(*) OVER due AS tries, scheduled_at::DATE - 1 AS report_date
            FROM runs WHERE job = 'feed_report' AND channel IS NOT NULL
            WINDOW due AS (PARTITION BY channel, scheduled_at)
            QUALIFY row_number() OVER (due ORDER BY started_at, run_id) = 1)
SELECT *, {message("'News feed on ' || report_date", _FEED_LINES)} AS text
FROM (SELECT channel, scheduled_at AS as_of, run_id, tries, report_date,
             count(DISTINCT user_id) AS dau, {COUNTS_AND_CTR}
      FROM winners LEFT JOIN feed ON event_date = report_date AND ingested_at <= started_at
      GROUP BY ALL)"""
