"""Ad hoc SQL queries and TSV exports for external tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.metrics import action_counts
from feedlens.functions.times import event_date
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import AB_WEEK
from feedlens.sinks.tables import OutputFolder
from feedlens.sinks.tsv import write_tsv
from feedlens.sources.adhoc import register_tables, run_sql
from feedlens.sources.schemas import TABLE_SCHEMAS
from feedlens.sources.tables import CATALOG_PREFIX, read_feed
from feedlens.sources.tsv import read_tsv

EXAMPLE_SQL = """
WITH per_user AS (
    SELECT exp_group, os, user_id,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM {db}.feed_actions
    WHERE event_date BETWEEN :first_date AND :last_date
      AND time >= timestamp_seconds(unix_date(:first_date) * 86400L)
      AND time < timestamp_seconds((unix_date(:last_date) + 1) * 86400L)
      AND (country IS NULL OR country <> :excluded_country)
    GROUP BY ALL
)
SELECT exp_group, os, count(*) AS users, sum(views) AS views, sum(likes) AS likes,
       try_divide(sum(likes), sum(views)) AS ctr, max(views) AS max_user_views
FROM per_user
GROUP BY ALL
"""
EXAMPLE_PARAMETERS = {
    "first_date": AB_WEEK.first_day,
    "last_date": AB_WEEK.last_day,
    "excluded_country": "Île d'Orvane",
}


def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    database: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query with a ``{db}`` database placeholder and ``:name`` parameters.

    If ``database`` is omitted, ``{db}`` exposes the tables in ``data_dir``, and the log tables
    include an ``event_date`` column for filtering. If ``text`` is omitted, an example query
    aggregates the A/B week by group and OS, excluding one country.
    """
    if text is None:
        text, parameters = EXAMPLE_SQL, {**EXAMPLE_PARAMETERS, **(parameters or {})}
        data_dir = f"{CATALOG_PREFIX}{database}" if database else data_dir
        database = None
    if database is None:
        database = register_tables(
            spark, data_dir, [name for name in TABLE_SCHEMAS if name in text.lower()]
        )
    return run_sql(spark, text, database, parameters or {})


def user_day_tsv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Export daily views and likes per user as TSV, then read the files back into a DataFrame."""
    user_days = (
        read_feed(spark, data_dir, period)
        .groupBy(event_date(), "user_id", "os", "country", "source")
        .agg(*action_counts())
    )
    path = write_tsv(OutputFolder(spark, output), "user_days_tsv", user_days)
    return read_tsv(spark, path, user_days.schema, line_column="line")
