"""DuckDB reference queries for :mod:`feedlens.plans.monitoring`."""

from feedlens.plans.shared_sql import (
    CLOSED_SLOT_FILTER,
    COUNTS,
    LOGS_CTE,
    RUNS_CTE,
    VIEWS,
    iqr_bands_sql,
    unpivot_dimensions_sql,
    unpivot_metrics_sql,
    message,
    monitored_series_sql,
    two_decimals_sql,
)

_POINTS = f"""{LOGS_CTE},
points AS {monitored_series_sql("feed", "sent")},
recent AS (SELECT * FROM points WHERE slot >= TIMESTAMP '2022-07-02 00:00:00' AND {CLOSED_SLOT_FILTER})"""
_ALERT_TEXT = message(
    "printf('Alert: %s in %s, %s UTC', direction, metric, strftime(slot, '%Y-%m-%d %H:%M'))",
    {
        "Value": two_decimals_sql("value"),
        "Against the previous slot": two_decimals_sql("ratio * 100") + " || '%'",
        "Expected range": f"{two_decimals_sql('down')} || ' to ' || {two_decimals_sql('up')}",
    },
)

MONITOR = f"""
WITH {_POINTS}
SELECT metric, slot, value, down, up, is_alert, ratio, CASE WHEN is_alert THEN {_ALERT_TEXT} END AS text
FROM {iqr_bands_sql("recent", "metric")} QUALIFY slot = max(slot) OVER (PARTITION BY metric)"""

DETECT_ANOMALY = f"""
WITH {_POINTS}
SELECT metric, slot, value, down, up, q25, q75, previous, is_alert, direction
FROM {iqr_bands_sql("recent", "metric")} QUALIFY slot = max(slot) OVER (PARTITION BY metric)"""

ALERT_ROWS = f"""
WITH {_POINTS}
SELECT metric, slot, value, down, up, direction, ratio, ratio - 1 AS change, {_ALERT_TEXT} AS text
FROM {iqr_bands_sql("recent", "metric")} WHERE is_alert"""

PUBLISH_MISSED_ALERTS = f"""
SELECT 'team_alerts' AS channel, 'alert' AS kind, metric AS key, slot AS as_of, text
FROM ({ALERT_ROWS})"""

IQR_BANDS = f"""
WITH {_POINTS}
SELECT metric, slot, value, q25, q75, iqr, down, up FROM {iqr_bands_sql("recent", "metric", ahead=3)}"""

MONITOR_GAP_FILLED = f"""
WITH {_POINTS},
grid AS (SELECT unnest(['feed_users', 'views', 'likes', 'message_users', 'messages']) AS metric,
                TIMESTAMP '2022-07-02 00:00:00' + range * INTERVAL 15 MINUTE AS slot
         FROM range(168)),
filled AS (SELECT metric, slot, coalesce(points.value, 0) AS value, points.value IS NULL AS is_gap
           FROM grid LEFT JOIN points USING (metric, slot))
SELECT metric, slot, value, is_gap, down, up, is_alert FROM {iqr_bands_sql("filled", "metric")}"""

ALERT_HISTORY = f"""
WITH {_POINTS}
SELECT metric, slot, value, down, up, direction, ratio, ratio - 1 AS change, {_ALERT_TEXT} AS text
FROM {iqr_bands_sql("points", "metric")} WHERE is_alert"""

_BANDS_BY_HISTORY_LENGTH = " UNION ALL ".join(
    f"SELECT *, {n} AS n FROM {iqr_bands_sql('widened', 'metric, a', width='a', length=n)}"
    for n in (5, 7, 9, 13)
)

ALERT_THRESHOLD_SWEEP = f"""
WITH {_POINTS},
widened AS (SELECT *, unnest([2, 3, 4, 5, 6]) AS a FROM points)
SELECT metric, a, n, count(up) AS judged, count(*) FILTER (value > up) AS spikes,
       count(*) FILTER (value < down) AS drops
FROM ({_BANDS_BY_HISTORY_LENGTH}) GROUP BY ALL"""


def _seen(log_table: str) -> str:
    return f"""(SELECT * FROM runs JOIN {log_table}
        ON time >= started_at::DATE - 1 AND time < time_bucket(INTERVAL 15 MINUTE, started_at)
        WHERE job = 'monitor' AND ingested_at <= started_at)"""


MONITOR_REPLAY = f"""
WITH {LOGS_CTE}, {RUNS_CTE},
points AS {monitored_series_sql(_seen("feed"), _seen("sent"), "run_id, slot")}
SELECT run_id, metric, slot, value, down, up, is_alert FROM {iqr_bands_sql("points", "run_id, metric")}
QUALIFY slot = max(slot) OVER (PARTITION BY run_id, metric)"""

_SEGMENT_POINTS = f"""{LOGS_CTE},
counted AS (SELECT dimension, dimension_value, slot, count(DISTINCT user_id) AS feed_users, {COUNTS}
            FROM {unpivot_dimensions_sql("feed", "os", "country", "source")}
            WHERE dimension_value IS NOT NULL GROUP BY ALL),
points AS {unpivot_metrics_sql("counted", "feed_users", "views", "likes")}"""

SEGMENT_ALERTS = f"""
WITH {_SEGMENT_POINTS}
SELECT dimension, dimension_value, metric, slot, value, down, up
FROM {iqr_bands_sql("points", "dimension, dimension_value, metric")} WHERE is_alert"""

ALERT_BREAKDOWN = f"""
WITH {_SEGMENT_POINTS},
verdicts AS (SELECT *, lag(slot) OVER (PARTITION BY metric ORDER BY slot) AS previous_slot
             FROM {iqr_bands_sql(monitored_series_sql("feed", "sent"), "metric")})
SELECT * EXCLUDE (jump), (value - previous) / nullif(jump, 0) AS share
FROM (SELECT v.metric, v.slot, dimension, dimension_value, v.value - v.previous AS jump,
             coalesce(sum(p.value) FILTER (p.slot < v.slot), 0) AS previous,
             coalesce(sum(p.value) FILTER (p.slot = v.slot), 0) AS value
      FROM verdicts v JOIN points p ON p.metric = v.metric AND p.slot IN (v.slot, previous_slot)
      WHERE is_alert GROUP BY ALL)"""

USER_ACTIVITY_ALERTS = f"""
WITH {LOGS_CTE},
points AS (SELECT user_id, event_date AS slot, {VIEWS} AS value FROM feed GROUP BY ALL)
SELECT user_id, slot AS day, value AS views, previous AS previous_views, down, up
FROM {iqr_bands_sql("points", "user_id")} WHERE is_alert"""

ALERT_INCIDENTS = f"""
WITH {LOGS_CTE},
points AS {monitored_series_sql("feed", "sent")},
verdicts AS (SELECT *, if(metric LIKE 'message%', 'messages', 'feed') AS log
             FROM {iqr_bands_sql("points", "metric")}),
calm AS (SELECT log, slot FROM verdicts GROUP BY ALL HAVING NOT bool_or(is_alert)),
alerts AS (SELECT *, (SELECT min(slot) FROM calm WHERE log = v.log AND slot > v.slot)
                         AS resolved_slot
           FROM verdicts v WHERE is_alert)
SELECT log, min(slot) AS first_slot, max(slot) AS last_slot,
       count(*) FILTER (direction = 'spike') AS spikes,
       count(*) FILTER (direction = 'drop') AS drops,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics, resolved_slot
FROM alerts GROUP BY ALL"""
