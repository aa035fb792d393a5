"""DuckDB SQL equivalents of :mod:`feedlens.plans.drilldown`."""

from feedlens.plans.experiment_metrics_sql import USER_CTR
from feedlens.plans.kpis_sql import APP_USER_DAY
from feedlens.plans.shared_sql import AB_WEEK, CLOSED_SLOT_FILTER, LOGS_CTE, SLOT_LABELS

EXPERIMENT_EVENTS = f"""
WITH {LOGS_CTE}
SELECT date_trunc('month', event_date)::DATE AS month, event_date, * EXCLUDE (event_date, slot)
FROM feed WHERE {AB_WEEK}"""

COMPARED_UNITS = f"""
SELECT *, ['a', 'b'][exp_group] AS arm FROM ({USER_CTR}) WHERE exp_group IN (1, 2)"""

REPORTED_MESSAGES = f"""
WITH {LOGS_CTE}
SELECT * EXCLUDE (event_date, slot), (DATE '2022-07-03' - event_date)::INT AS days_ago
FROM sent WHERE days_ago BETWEEN 1 AND 7"""

MONITORED_EVENTS = f"""
WITH {LOGS_CTE}
SELECT log, {SLOT_LABELS}, * EXCLUDE (log, event_date, slot)
FROM both_logs WHERE event_date >= DATE '2022-07-02' AND {CLOSED_SLOT_FILTER}"""

AUDIENCE_MEMBERS = (
    f"SELECT * FROM ({APP_USER_DAY}) WHERE os = 'Android' AND messages > 0"
)

LATEST_USER_DAYS = f"SELECT * FROM ({APP_USER_DAY}) QUALIFY day = max(day) OVER ()"
