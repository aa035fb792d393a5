"""DuckDB SQL reference queries for :mod:`feedlens.plans.ingest`."""

from feedlens.plans.shared_sql import LOGS_CTE

SCAN_FEED_ACTIONS = f"WITH {LOGS_CTE} SELECT * EXCLUDE (event_date, slot) FROM feed"

SCAN_MESSAGE_ACTIONS = f"WITH {LOGS_CTE} SELECT * EXCLUDE (event_date, slot) FROM sent"

_BAD_TIME = "WHEN event_date <= DATE '1970-01-01' OR time > ingested_at THEN 'bad_time'"
_BAD_ATTRIBUTES = """WHEN os IS NULL OR os NOT IN ('Android', 'iOS') THEN 'bad_os'
            WHEN source IS NULL OR source NOT IN ('organic', 'ads') THEN 'bad_source'"""

FEED_LOG_LOAD = f"""
WITH {LOGS_CTE}
SELECT event_date,
       CASE {_BAD_TIME}
            WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
            WHEN post_id IS NULL THEN 'no_post' WHEN exp_group IS NULL THEN 'no_group'
            {_BAD_ATTRIBUTES} ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT user_id) AS users
FROM feed GROUP BY ALL"""

MESSAGE_LOG_LOAD = f"""
WITH {LOGS_CTE}
SELECT event_date,
       CASE {_BAD_TIME} WHEN receiver_id IS NULL THEN 'no_receiver'
            {_BAD_ATTRIBUTES} ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT user_id) AS senders,
       count(DISTINCT receiver_id) AS receivers,
       count(*) FILTER (user_id = receiver_id) AS self_messages
FROM sent GROUP BY ALL"""


def _lines(table: str) -> str:
    return rf"""(
    SELECT *, string_split(line, chr(9)) AS fields
    FROM (SELECT extract_id, string_split(lines[1], chr(9)) AS header, unnest(lines) AS line,
                 generate_subscripts(lines, 1)::INT AS line_no
          FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM {table}))
    WHERE line_no > 1 AND line <> '')"""


def _strict_cast_sql(name: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return rf"""array_to_string(
            [CASE piece WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\\' THEN '\'
                        WHEN '\''' THEN '''' ELSE piece END
             FOR piece IN regexp_extract_all(raw_{name}, '(?s)\\[tn\\'']|[^\\]+|.')], '')"""
    cast_expr = f"try_cast(raw_{name} AS {sql_type})"
    if sql_type == "TIMESTAMP":
        format_check = f"length(raw_{name}) = 19 AND {cast_expr}::VARCHAR = raw_{name}"
    else:
        format_check = f"regexp_full_match(raw_{name}, '-?[0-9]+')"
    return f"CASE WHEN {format_check} THEN {cast_expr} END"


def _valid_rows_sql(table: str, **extra_types: str) -> str:
    types = {
        "time": "TIMESTAMP",
        "user_id": "BIGINT",
        **extra_types,
        "gender": "INT",
        "age": "INT",
    }
    types |= dict.fromkeys(("os", "country", "source"), "VARCHAR")
    header_expr = "[replace(name, 'reciever_id', 'receiver_id') FOR name IN header]"
    raw_columns = [
        rf"nullif(fields[list_position({header_expr}, '{n}')], '\N') AS raw_{n}"
        for n in types
    ]
    return f"""
    SELECT extract_id, line_no, {", ".join(types)}
    FROM (SELECT *, {", ".join(f"{_strict_cast_sql(name, t)} AS {name}" for name, t in types.items())}
          FROM (SELECT extract_id, line_no, {", ".join(raw_columns)}
                FROM {_lines(table)} WHERE len(fields) = len(header)))
    WHERE time IS NOT NULL AND user_id IS NOT NULL
      AND {" AND ".join(f"(raw_{name} IS NULL) = ({name} IS NULL)" for name in types)}"""


FEED_EXTRACT_INGEST = _valid_rows_sql(
    "feed_extracts", post_id="BIGINT", action="VARCHAR", exp_group="INT"
)

MESSAGE_EXTRACT_INGEST = _valid_rows_sql("message_extracts", receiver_id="BIGINT")


def _audit_sql(log_name: str, table: str) -> str:
    return rf"""
SELECT '{log_name}' AS log, extract_id, coalesce(filled, 0) AS data_lines,
       coalesce(ragged, 0) AS ragged_lines,
       CASE WHEN body IS NULL OR body = '' THEN 'empty'
            WHEN NOT list_has_all(string_split(string_split_regex(body, '\r?\n')[1], chr(9)),
                                  ['time', 'user_id']) THEN 'no_header'
            WHEN NOT ends_with(body, chr(10)) THEN 'cut_off'
            WHEN ragged > 0 THEN 'ragged' WHEN filled IS NULL THEN 'no_rows'
            ELSE 'ok' END AS status,
       CASE WHEN body <> ''
            THEN nullif(min(extract_id) OVER (PARTITION BY body), extract_id) END AS repeat_of
FROM {table} LEFT JOIN (
    SELECT extract_id, count(*) AS filled, count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM {_lines(table)} GROUP BY ALL) USING (extract_id)"""


EXTRACT_AUDIT = f"""{_audit_sql("feed", "feed_extracts")}
UNION ALL {_audit_sql("messages", "message_extracts")}"""

EXTRACT_TYPE_INFERENCE = rf"""
SELECT extract_id, position, column_name,
       CASE WHEN count(field) = 0 THEN 'void'
            WHEN count(field) = count(try_cast(field AS BIGINT))
                 AND bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS value_count, count(*) - count(field) AS null_count
FROM (SELECT extract_id, generate_subscripts(header, 1)::INT AS position,
             unnest(header) AS column_name,
             unnest([nullif(nullif(text, ''), '\N') FOR text IN fields]) AS field
      FROM {_lines("feed_extracts")} WHERE len(fields) = len(header))
GROUP BY extract_id, position, column_name"""

FEED_EXTRACT_MERGE = f"""
WITH {LOGS_CTE},
added AS (SELECT time, user_id, post_id, action FROM ({FEED_EXTRACT_INGEST})
          EXCEPT SELECT time, user_id, post_id, action FROM feed)
SELECT time::DATE AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after,
       count(DISTINCT user_id) AS users_after
FROM (SELECT time, user_id, false AS is_new FROM feed
      UNION ALL SELECT time, user_id, true FROM added)
GROUP BY ALL"""
