"""Text formatting for reports and alerts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit, nvl, when

from feedlens.functions import ColumnOrName, as_column
from feedlens.functions.metrics import round_ratio

UNDEFINED = "n/a"


def format_two_decimals(value: ColumnOrName) -> Column:
    return when(as_column(value).isNotNull(), format_string("%.2f", round_ratio(value)))


def format_percentage(ratio: ColumnOrName) -> Column:
    return concat(format_two_decimals(as_column(ratio) * 100), lit("%"))


def format_message(title: Column, metrics: Mapping[str, ColumnOrName]) -> Column:
    """Format a title followed by one ``label: value`` line per metric."""
    lines = [
        concat(lit(f"{label}: "), nvl(as_column(value).cast("string"), lit(UNDEFINED)))
        for label, value in metrics.items()
    ]
    return concat_ws("\n", title, *lines)
