"""DuckDB reference queries for :mod:`feedlens.plans.slices`."""

from feedlens.plans.shared_sql import (
    COUNTS,
    LOGS_CTE,
    unpivot_dimensions_sql,
    sum_columns_sql,
)
from feedlens.plans.user_facts_sql import MERGED_USER_DAY, USER_DAY_FACTS
from feedlens.sources.schemas import MEASURES

_MEASURE_COLUMNS = ", ".join(MEASURES)
_SLICES = f"""
SELECT event_date, {sum_columns_sql(*MEASURES)}, dimension, dimension_value
FROM {unpivot_dimensions_sql("described", "os", "gender", "age")}"""
_RELOAD_DATE_FILTER = "event_date BETWEEN DATE '2022-06-30' AND DATE '2022-07-02'"

UNION_SLICES = f"""
WITH described AS ({MERGED_USER_DAY}) {_SLICES} WHERE dimension_value IS NOT NULL GROUP BY ALL"""

DAILY_SLICES = f"SELECT * FROM ({UNION_SLICES}) WHERE event_date = DATE '2022-07-02'"

DIMENSION_SLICE = f"WITH described AS ({USER_DAY_FACTS}) {_SLICES} GROUP BY ALL"

SLICES_BACKFILL = DIMENSION_SLICE

SLICES_UPSERT = f"""
SELECT * FROM ({DIMENSION_SLICE}) WHERE {_RELOAD_DATE_FILTER} AND dimension_value IS NOT NULL
UNION ALL BY NAME SELECT * FROM slice_history WHERE NOT {_RELOAD_DATE_FILTER}"""

SLICE_HISTORY_REPAIR = rf"""
SELECT event_date, {_MEASURE_COLUMNS}, dimension, dimension_value, count(*) OVER slice AS copies,
       count(DISTINCT [{_MEASURE_COLUMNS}]) OVER slice > 1 AS conflicting
FROM (SELECT * REPLACE (
          CASE WHEN dimension IN ('age', 'gender')
                    AND regexp_full_match(dimension_value, '-?[0-9]+\.0')
               THEN dimension_value[:-3] ELSE dimension_value END AS dimension_value)
      FROM slice_history)
WINDOW slice AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (slice ORDER BY [{_MEASURE_COLUMNS}] DESC) = 1"""

SLICE_LOSS_AUDIT = f"""
WITH {LOGS_CTE},
marked AS (
    SELECT *,
        EXISTS (FROM sent WHERE event_date = m.event_date AND receiver_id = m.user_id)
            AS is_answered,
        EXISTS (FROM sent WHERE event_date = m.event_date AND user_id = m.receiver_id) AS to_sender,
        EXISTS (FROM feed WHERE event_date = m.event_date AND user_id = m.user_id) AS from_reader
    FROM sent m)
SELECT event_date, count(*) AS messages,
       count(DISTINCT user_id) FILTER (is_answered) AS users_both,
       count(DISTINCT user_id) FILTER (NOT is_answered) AS users_sent_only,
       count(DISTINCT receiver_id) FILTER (NOT to_sender) AS users_received_only,
       count(receiver_id) FILTER (NOT is_answered) AS sent_lost,
       count(receiver_id) FILTER (NOT to_sender) AS received_lost,
       count(DISTINCT user_id) FILTER (NOT from_reader) AS senders_without_feed,
       count(*) FILTER (NOT from_reader) AS messages_without_feed
FROM marked GROUP BY ALL"""

SLICE_CUBE = f"""
WITH {LOGS_CTE}
SELECT event_date,
       ['os,gender,age', 'os,gender', 'os,age', 'os', 'gender,age', 'gender', 'age', 'all']
           [grouping(os, gender, age) + 1] AS dimensions,
       os, gender, age, count(DISTINCT user_id) AS users, {COUNTS},
       count(*) FILTER (log = 'messages') AS messages, count(DISTINCT receiver_id) AS receivers
FROM both_logs GROUP BY event_date, CUBE (os, gender, age)"""
