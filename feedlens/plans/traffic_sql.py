"""DuckDB SQL equivalents of the plans in :mod:`feedlens.plans.traffic`."""

from feedlens.plans.shared_sql import (
    CLOSED_SLOT_FILTER,
    COUNTS,
    LOGS_CTE,
    SLOT_LABELS,
    monitored_series_sql,
)

FEED_SLOTS = f"""
WITH {LOGS_CTE}
SELECT {SLOT_LABELS}, count(DISTINCT user_id) AS feed_users, {COUNTS}
FROM feed WHERE {CLOSED_SLOT_FILTER} GROUP BY ALL"""

MESSAGE_SLOTS = f"""
WITH {LOGS_CTE}
SELECT {SLOT_LABELS}, count(DISTINCT user_id) AS message_users, count(*) AS messages
FROM sent WHERE {CLOSED_SLOT_FILTER} GROUP BY ALL"""

METRIC_SERIES = f"WITH {LOGS_CTE} SELECT * FROM {monitored_series_sql('feed', 'sent')}"

PREVIOUS_VALUE = f"""
SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY slot) AS previous,
       value / nullif(previous, 0) AS ratio, ratio - 1 AS change
FROM ({METRIC_SERIES})"""

ROLLING_QUANTILE = f"""
SELECT *, CASE WHEN count(*) OVER earlier = 7 THEN median(value) OVER earlier END AS baseline
FROM ({METRIC_SERIES})
WINDOW earlier AS (PARTITION BY metric ORDER BY slot ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

CENTERED_MEAN = f"""
SELECT *, avg(value) OVER (PARTITION BY metric ORDER BY slot
                           ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS trend
FROM ({METRIC_SERIES})"""

_NON_FUTURE_EVENTS = "(SELECT * FROM {} WHERE time <= ingested_at)"

LATEST_POINT = f"""
WITH {LOGS_CTE}
SELECT max(slot) AS slot, metric, arg_max(value, slot) AS value
FROM {monitored_series_sql(_NON_FUTURE_EVENTS.format("feed"), _NON_FUTURE_EVENTS.format("sent"))} GROUP BY metric"""

OUTAGE_PERIODS = f"""
WITH {LOGS_CTE},
busy AS (SELECT log, slot, count(*) AS seen FROM both_logs
         WHERE event_date > DATE '1970-01-01' GROUP BY ALL)
SELECT log, slot + INTERVAL 15 MINUTE AS gap_start, lead(slot) OVER in_order AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 AS missing_slots,
       seen AS rows_before, lead(seen) OVER in_order AS rows_after
FROM busy WINDOW in_order AS (PARTITION BY log ORDER BY slot) QUALIFY missing_slots > 0"""

ARRIVAL_DELAYS = f"""
WITH {LOGS_CTE}
SELECT log, wait_minutes,
       count(*) FILTER (ingested_at < slot + (15 + wait_minutes) * INTERVAL 1 MINUTE) AS arrived,
       count(*) AS total, arrived / total AS share
FROM (SELECT *, unnest([0, 1, 5, 15, 60, 360, 1440]) AS wait_minutes FROM both_logs)
WHERE event_date > DATE '1970-01-01' GROUP BY log, wait_minutes"""
