"""DuckDB SQL reference queries for :mod:`feedlens.plans.audience`."""

from feedlens.plans.shared_sql import COUNTS, COUNTS_AND_CTR, LOGS_CTE

_UNTIL_YESTERDAY = "event_date BETWEEN DATE '1970-01-02' AND DATE '2022-07-02'"

RETENTION_REPORT = f"""
WITH {LOGS_CTE},
used AS (SELECT * FROM both_logs WHERE {_UNTIL_YESTERDAY}),
users AS (SELECT user_id, min(event_date) AS cohort_date, list(DISTINCT event_date) AS days,
                 first(source ORDER BY time, source DESC NULLS LAST) AS source
          FROM used GROUP BY ALL),
ages AS (SELECT *, unnest(range(DATE '2022-07-03' - cohort_date))::INT AS day_number FROM users)
SELECT cohort_date, source, day_number, count(*) AS cohort_users,
       count(*) FILTER (list_contains(days, cohort_date + day_number)) AS active_users,
       count(*) FILTER (list_max(days) >= cohort_date + day_number) AS remaining_users,
       active_users / cohort_users AS retention
FROM ages GROUP BY cohort_date, source, day_number"""

POST_REPORT = f"""
WITH {LOGS_CTE},
used AS (SELECT * FROM feed
         WHERE {_UNTIL_YESTERDAY} AND post_id IS NOT NULL AND action IN ('view', 'like')),
days AS (SELECT event_date, post_id, {COUNTS_AND_CTR},
                count(DISTINCT user_id) FILTER (action = 'view') AS viewers
         FROM used GROUP BY ALL),
reached AS (SELECT d.*, count(DISTINCT u.user_id) AS reach,
                   count(DISTINCT u.user_id) FILTER (u.event_date < d.event_date) AS earlier
            FROM days d LEFT JOIN (SELECT * FROM used WHERE action = 'view') u
            ON u.post_id = d.post_id AND u.event_date <= d.event_date GROUP BY ALL)
SELECT * EXCLUDE (reach, earlier), reach - earlier AS new_viewers, reach,
       row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id)
           AS position
FROM reached"""

USER_SESSIONS = f"""
WITH {LOGS_CTE},
marked AS (SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
           FROM both_logs WHERE event_date > DATE '1970-01-01'),
numbered AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                           OVER (PARTITION BY user_id ORDER BY time) AS session_number
             FROM marked)
SELECT user_id, session_number, min(time) AS session_start, max(time) AS session_end,
       count(*) AS events, {COUNTS}, count(*) FILTER (log = 'messages') AS messages
FROM numbered GROUP BY ALL"""
