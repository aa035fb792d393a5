"""Window operators on time series.

A series consists of the rows sharing the ``by`` key, ordered by ``slot``, each with a non-null
``value``. Windows are row-based rather than time-based, so they span gaps. A series has at most one
point per 15-minute slot regardless of log volume, so a single task can sort it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    lag,
    row_number,
    sort_array,
    try_divide,
    when,
)

from feedlens.functions import ColumnOrName

METRIC_KEY = ("metric",)


def in_order(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("slot")


def with_previous(series: DataFrame, by: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Add the ``previous`` value, the ``ratio`` to it and the relative ``change`` (0 if unchanged)."""
    ratio = try_divide("value", "previous")
    lagged_df = series.withColumn("previous", lag("value").over(in_order(by)))
    return lagged_df.withColumns({"ratio": ratio, "change": ratio - 1})


def with_history(series: DataFrame, by: Sequence[str], length: int) -> DataFrame:
    """Add ``history``: the previous ``length`` values, latest first, padded with nulls."""
    lagged_values = [
        lag("value", offset).over(in_order(by)) for offset in range(1, length + 1)
    ]
    return series.withColumn("history", array(*lagged_values))


def sorted_history(length: int) -> Column:
    """Return the latest ``length`` values of ``history`` sorted ascending, or null if too few exist."""
    is_full = col("history")[length - 1].isNotNull()
    return when(is_full, sort_array(F.slice("history", 1, length)))


def array_quantile(sorted_values: Column, length: int, quantile: float) -> Column:
    """Return a linearly interpolated quantile of a sorted array."""
    rank = (length - 1) * float(quantile)
    lower = sorted_values[int(rank)]
    upper = sorted_values[min(int(rank) + 1, length - 1)]
    return lower + (upper - lower) * (rank % 1)


def with_rolling_quantiles(
    series: DataFrame, by: Sequence[str], length: int, **quantiles: float
) -> DataFrame:
    """Add the named quantiles of the preceding ``length`` points, or null if too few exist."""
    if length < 1 or not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(
            f"need some history and shares from 0 to 1, got {length} and {quantiles}"
        )
    sorted_values = col("ordered")
    return (
        with_history(series, by, length)
        .withColumn("ordered", sorted_history(length))
        .withColumns(
            {
                name: array_quantile(sorted_values, length, q)
                for name, q in quantiles.items()
            }
        )
        .drop("history", "ordered")
    )


def moving_mean(
    value: ColumnOrName, by: Sequence[str], length: int, centered: bool
) -> Column:
    """Return the mean of the non-null values in a centered window of ``length`` points.

    If ``centered`` is false, the window is truncated at the current row, as it always is for the
    latest point.
    """
    following_rows = (length - 1) // 2 if centered else 0
    return avg(value).over(in_order(by).rowsBetween(-(length // 2), following_rows))


def get_latest_points(
    series: DataFrame, by: Sequence[str] = METRIC_KEY, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` points of each series."""
    recency_window = Window.partitionBy(*by).orderBy(desc("slot"))
    ranked_df = series.withColumn("recency", row_number().over(recency_window))
    return ranked_df.filter(col("recency") <= count).drop("recency")
