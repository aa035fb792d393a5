"""Ad-hoc SQL queries over the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.tables import qualify_name, read_with_event_date

DATABASE_PLACEHOLDER = "{db}"


class MissingParameterError(ValueError):
    """Raised when a SQL query references an unbound parameter."""


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Register tables as global temporary views and return the name of their database.

    Logs get an ``event_date`` column, which enables partition pruning on date-partitioned logs.
    """
    for name in names:
        read_with_event_date(spark, data_dir, name).createOrReplaceGlobalTempView(name)
    return spark.conf.get("spark.sql.globalTempDatabase")


def run_sql(
    spark: SparkSession, query: str, database: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run a SQL query, substituting ``database`` for ``{db}`` and binding ``:name`` parameters.

    Spark binds parameters after parsing, so values are treated as data even if they contain quotes.
    """
    identifier = qualify_name(database)
    try:
        return spark.sql(
            query.replace(DATABASE_PLACEHOLDER, identifier), args=dict(parameters)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise MissingParameterError(
            f"no value for :{name}; got {sorted(parameters)}"
        ) from error
