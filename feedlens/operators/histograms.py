"""Histograms as tables of bin counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    length,
    lit,
    percentile,
    try_divide,
    when,
)

from feedlens.functions.metrics import snap_to_zero
from feedlens.operators.ordering import exact_quantiles

_QUANTILES = {"least": 0.0, "q25": 0.25, "q75": 0.75, "most": 1.0}


def _auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    n, iqr = col("n"), col("q75") - col("q25")
    # The bit length of n - 1 is ceil(log2(n)), without rounding errors at powers of two.
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(try_divide(col("span") * F.pow(n, 1 / 3), 2 * iqr))
    return greatest(sturges, freedman_diaconis)


def compute_histogram(
    df: DataFrame,
    by: Sequence[str],
    series: Sequence[str] = (),
    bins: int | None = None,
    whole_numbers: bool = False,
    are_few: bool = False,
) -> DataFrame:
    """Count each chart's non-null ``value`` in equal-width bins numbered from 1, omitting empty bins.

    ``by`` identifies a chart and should have low cardinality. A chart's ``series``, such as
    experiment arms, share the same bin edges. If ``bins`` is omitted, the bin count is derived from
    the chart's exact quartiles. With ``whole_numbers``, the bin width is rounded up so that every
    bin covers the same number of integers. Set ``are_few`` when a chart's values, such as one per
    replicate, fit in a single task.
    """
    if not by or (bins is not None and bins < 1):
        raise ValueError(
            "a histogram needs a column that names the chart, and at least one bin"
        )
    df = df.filter(col("value").isNotNull())
    if bins:
        stats_df = (
            df.groupBy(*by)
            .agg(F.min("value"), F.max("value"))
            .toDF(*by, "least", "most")
        )
    elif are_few:
        agg_exprs = count("*"), *(percentile("value", q) for q in _QUANTILES.values())
        stats_df = df.groupBy(*by).agg(*agg_exprs).toDF(*by, "n", *_QUANTILES)
    else:
        stats_df = exact_quantiles(df, by, **_QUANTILES)

    min_value = col("least")
    span = col("span")
    num_bins = col("bins")
    target_bins = lit(bins) if bins else _auto_bin_count()
    bin_specs = stats_df.withColumn("span", col("most") - min_value).select(
        *by,
        min_value,
        span,
        when(span > 0, target_bins).otherwise(1).cast("long").alias("bins"),
    )
    if whole_numbers:
        bin_width = ceil((span + 1) / num_bins)
        required_bins = ceil((span + 1) / bin_width)
        bin_specs = bin_specs.withColumns(
            {"span": required_bins * bin_width, "bins": required_bins}
        )
    bin_index = floor(try_divide(num_bins * (col("value") - min_value), span)) + 1
    return (
        df.join(broadcast(bin_specs), list(by))
        .groupBy(
            *by,
            *series,
            least(bin_index, num_bins).alias("bin"),
            min_value,
            span,
            num_bins,
        )
        .count()
        .select(
            *by,
            *series,
            "bin",
            snap_to_zero(min_value + (col("bin") - 1) * span / num_bins).alias("low"),
            snap_to_zero(min_value + col("bin") * span / num_bins).alias("high"),
            "count",
        )
    )
