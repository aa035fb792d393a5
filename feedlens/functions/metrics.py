"""Product metrics. Undefined values are always null, never infinite or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rint, try_divide, when

from feedlens.functions import ColumnOrName, as_column
from feedlens.periods import Period

SMOOTHING_VIEWS = 5.0
ROUNDING_TOLERANCE = 1e-9


def is_view() -> Column:
    return col("action") == "view"


def is_like() -> Column:
    return col("action") == "like"


def action_counts() -> list[Column]:
    """Count feed events as ``views`` and ``likes``, ignoring actions that don't match exactly."""
    return [count_if(is_view()).alias("views"), count_if(is_like()).alias("likes")]


def action_counts_in(period: Period, prefix: str) -> list[Column]:
    """Count feed events within a period as ``<prefix>_views`` and ``<prefix>_likes``."""
    in_period = period.contains("time")
    return [
        count_if(in_period & is_view()).alias(f"{prefix}_views"),
        count_if(in_period & is_like()).alias(f"{prefix}_likes"),
    ]


def totals(*col_names: str) -> list[Column]:
    """Sum each column under its original name, replacing null sums with 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in col_names]


def sum_where(col_name: str, condition: Column) -> Column:
    """Sum a column over rows matching ``condition``; other rows contribute 0."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def ctr(likes: ColumnOrName = "likes", views: ColumnOrName = "views") -> Column:
    """Return the click-through rate. It can exceed 1 because some view events are never logged."""
    return try_divide(likes, views)


def pooled_ctr(condition: Column | None = None) -> Column:
    """Return total likes divided by total views, which gives active users more weight."""
    if condition is None:
        return ctr(F.sum("likes"), F.sum("views"))
    return ctr(
        F.sum(when(condition, col("likes"))), F.sum(when(condition, col("views")))
    )


def smoothed_ctr(
    prior: ColumnOrName, prior_weight: Column | float = SMOOTHING_VIEWS
) -> Column:
    """Smooth a user's CTR by adding ``prior_weight`` pseudo-views at the ``prior`` CTR."""
    return ctr(
        col("likes") + prior_weight * as_column(prior), col("views") + prior_weight
    )


def linearized_likes(baseline_ctr: ColumnOrName) -> Column:
    """Return a user's likes minus those expected at the baseline CTR (Budylin et al., 2018)."""
    return col("likes") - as_column(baseline_ctr) * col("views")


def round_ratio(value: ColumnOrName, decimals: int = 2) -> Column:
    """Scale in floating point, round half to even and scale back.

    ``bround`` rounds the decimal representation instead, so its results differ for some ratios.
    """
    return rint(as_column(value) * 10**decimals) / 10**decimals


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return when(F.abs(value) < ROUNDING_TOLERANCE, 0.0).otherwise(as_column(value))
