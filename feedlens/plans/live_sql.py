"""DuckDB SQL reference queries for :mod:`feedlens.plans.live` after all input is processed."""

from feedlens.plans.shared_sql import (
    COUNTS,
    COUNTS_AND_CTR,
    LOGS_CTE,
    SLOT_LABELS,
    iqr_bands_sql,
    monitored_series_sql,
)
from feedlens.plans.user_facts_sql import USER_DAYS


def _closed_slot_rows_sql(table: str) -> str:
    return f"""(SELECT * FROM {table}
        WHERE ingested_at >= time AND ingested_at < slot + INTERVAL 30 MINUTE
        QUALIFY max(time) OVER () >= slot + INTERVAL 30 MINUTE)"""


STREAM_FEED_SLOTS = f"""
WITH {LOGS_CTE}
SELECT {SLOT_LABELS}, count(DISTINCT user_id) AS feed_users, {COUNTS}
FROM {_closed_slot_rows_sql("feed")} GROUP BY ALL"""

STREAM_CLOSED_MESSAGE_SLOTS = f"""
WITH {LOGS_CTE}
SELECT {SLOT_LABELS}, count(DISTINCT user_id) AS message_users, count(*) AS messages
FROM {_closed_slot_rows_sql("sent")} GROUP BY ALL"""

STREAM_MESSAGE_SLOTS = f"""
WITH {LOGS_CTE}
SELECT slot, count(DISTINCT user_id) AS message_users, count(*) AS messages,
       count(*) FILTER (ingested_at >= slot + INTERVAL 15 MINUTE) AS late_messages
FROM sent WHERE ingested_at >= time AND ingested_at::DATE <= event_date + 1 GROUP BY ALL"""

STREAM_ALERTS = f"""
WITH {LOGS_CTE},
points AS {monitored_series_sql(_closed_slot_rows_sql("feed"), _closed_slot_rows_sql("sent"))}
SELECT metric, slot, value, down, up, is_alert FROM {iqr_bands_sql("points", "metric")}"""

STREAM_USER_CTR = f"""
WITH {LOGS_CTE}
SELECT exp_group, user_id, {COUNTS_AND_CTR}, min(time) AS first_time, max(time) AS last_time
FROM feed WHERE exp_group IS NOT NULL AND event_date >= DATE '2022-06-13' GROUP BY ALL"""

STREAM_FEED_KPIS = f"""
WITH {LOGS_CTE}
SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS events, {COUNTS_AND_CTR}
FROM (SELECT DISTINCT event_date, time, user_id, post_id, action FROM feed) GROUP BY ALL"""

STREAM_USER_DAY = f"""
WITH {USER_DAYS},
services AS (SELECT event_date, user_id,
                    CASE WHEN count(DISTINCT log) = 2 THEN 'both' ELSE min(log) END AS used
             FROM both_logs GROUP BY ALL)
SELECT user_days.*, coalesce(used, 'receiver') AS audience
FROM user_days LEFT JOIN services USING (event_date, user_id)"""
