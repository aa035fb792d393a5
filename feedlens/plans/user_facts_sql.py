"""DuckDB SQL equivalents of the plans in :mod:`feedlens.plans.user_facts`."""

from feedlens.plans.shared_sql import COUNTS, LOGS_CTE, unpivot_dimensions_sql
from feedlens.sources.schemas import MEASURES, MESSAGE_MEASURES


def _coalesce_to_zero(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


USER_DAYS = f"""{LOGS_CTE},
outgoing AS (SELECT event_date, user_id, count(receiver_id) AS messages_sent,
                    count(DISTINCT receiver_id) AS users_sent FROM sent GROUP BY ALL),
incoming AS (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
                    count(DISTINCT sent.user_id) AS users_received
             FROM sent WHERE receiver_id IS NOT NULL GROUP BY ALL),
browsing AS (SELECT event_date, user_id, {COUNTS} FROM feed GROUP BY ALL),
user_days AS (SELECT event_date, user_id, {_coalesce_to_zero(*MEASURES)}
              FROM browsing FULL JOIN outgoing USING (event_date, user_id)
              FULL JOIN incoming USING (event_date, user_id))"""

FEED_USER_DAY = f"""
WITH {LOGS_CTE} SELECT event_date, user_id, os, gender, age, {COUNTS} FROM feed GROUP BY ALL"""

MESSAGES_SENT = f"WITH {USER_DAYS} SELECT * FROM outgoing"

MESSAGES_RECEIVED = f"WITH {USER_DAYS} SELECT * FROM incoming"

MESSAGE_USER_DAY = f"""
WITH {USER_DAYS}
SELECT event_date, user_id, {_coalesce_to_zero(*MESSAGE_MEASURES)}
FROM outgoing FULL JOIN incoming USING (event_date, user_id)"""

USER_PROFILES = """
SELECT *, count(*) OVER (PARTITION BY user_id) AS profiles
FROM (SELECT DISTINCT user_id, gender, age, os FROM message_actions)"""

ATTACH_PROFILES = f"""
WITH {USER_DAYS}
SELECT event_date, user_id, gender, os, age, {", ".join(MESSAGE_MEASURES)}
FROM outgoing JOIN incoming USING (event_date, user_id) JOIN ({USER_PROFILES}) USING (user_id)"""

MERGED_USER_DAY = f"""
SELECT event_date, user_id, coalesce(f.gender, m.gender) AS gender, coalesce(f.os, m.os) AS os,
       coalesce(f.age, m.age) AS age, {_coalesce_to_zero(*MEASURES)}
FROM ({FEED_USER_DAY}) f FULL JOIN ({ATTACH_PROFILES}) m USING (event_date, user_id)"""

_MAX_ATTRIBUTES = "max(os) AS os, max(gender) AS gender, max(age) AS age"

USER_DAY_FACTS = f"""
WITH {USER_DAYS}
SELECT event_date, user_id, coalesce(f.os, m.os) AS os, coalesce(f.gender, m.gender) AS gender,
       coalesce(f.age, m.age) AS age, {", ".join(MEASURES)}
FROM user_days
LEFT JOIN (SELECT event_date, user_id, {_MAX_ATTRIBUTES} FROM feed GROUP BY event_date, user_id) f
USING (event_date, user_id)
LEFT JOIN (SELECT user_id, {_MAX_ATTRIBUTES} FROM sent GROUP BY user_id) m USING (user_id)"""

USER_DAY_LATE_REFRESH = f"""
WITH {USER_DAYS},
touches AS (SELECT event_date, unnest([user_id, receiver_id]) AS user_id,
                   least(greatest(ingested_at::DATE - DATE '2022-06-30', 0), 3)::INT AS delivery
            FROM both_logs)
SELECT user_days.*, min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM user_days JOIN touches USING (event_date, user_id) GROUP BY ALL"""

USER_PROFILE_UPSERT = f"""
WITH {LOGS_CTE}
SELECT user_id, gender, age, os, country, source,
       min(time) OVER (PARTITION BY user_id) AS first_seen, time AS last_seen
FROM both_logs
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY time DESC, ingested_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST,
             os DESC NULLS LAST, country DESC NULLS LAST, source DESC NULLS LAST)"""

ATTRIBUTE_CONFLICTS = f"""
WITH {LOGS_CTE},
shown AS (SELECT user_id, dimension AS attribute, event_date, [dimension_value] AS boxed
          FROM {unpivot_dimensions_sql("both_logs", "gender", "age", "os", "country", "source")}),
per_value AS (SELECT user_id, attribute, boxed, count(*) AS seen FROM shown GROUP BY ALL),
per_day AS (SELECT user_id, attribute, event_date, count(DISTINCT boxed) AS kinds
            FROM shown GROUP BY ALL)
SELECT *
FROM (SELECT user_id, attribute, count(*) AS value_count, bool_or(boxed[1] IS NULL) AS has_null,
             (sum(seen) - max(seen))::BIGINT AS minority_rows FROM per_value GROUP BY ALL)
JOIN (SELECT user_id, attribute, count(*) FILTER (kinds > 1) AS conflict_days
      FROM per_day GROUP BY ALL) USING (user_id, attribute)
WHERE value_count > 1"""
