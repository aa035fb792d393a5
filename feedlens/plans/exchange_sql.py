"""DuckDB SQL equivalents of :mod:`feedlens.plans.exchange`."""

from feedlens.plans.shared_sql import (
    AB_WEEK,
    COUNTS,
    LOGS_CTE,
    POOLED_CTR_EXPR,
    sum_columns_sql,
)

SQL_QUERY = f"""
WITH {LOGS_CTE}
SELECT exp_group, os, count(*) AS users, {sum_columns_sql("views", "likes")}, {POOLED_CTR_EXPR} AS ctr,
       max(views) AS max_user_views
FROM (SELECT exp_group, os, user_id, {COUNTS} FROM feed
      WHERE {AB_WEEK} AND country IS DISTINCT FROM 'Île d''Orvane' GROUP BY ALL)
GROUP BY ALL"""


def _written(column: str) -> str:
    return rf"""coalesce(replace(replace(replace(regexp_replace({column}, '[\\'']', '\\\0', 'g'),
                     chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')"""


USER_DAY_TSV_EXPORT = f"""
WITH {LOGS_CTE}
SELECT *, concat_ws(chr(9), event_date, user_id, {_written("os")}, {_written("country")},
                    {_written("source")}, views, likes) AS line
FROM (SELECT event_date, user_id, os, country, source, {COUNTS} FROM feed GROUP BY ALL)"""
