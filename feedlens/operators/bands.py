"""Anomaly detection that flags points outside a rolling interquartile range (IQR) band."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from feedlens.functions.text import (
    format_message,
    format_percentage,
    format_two_decimals,
)
from feedlens.functions.times import format_time_of_day, utc_date
from feedlens.operators.series import (
    METRIC_KEY,
    in_order,
    moving_mean,
    array_quantile,
    sorted_history,
    with_history,
    with_previous,
    with_rolling_quantiles,
)

_QUARTILES = {"q25": 0.25, "q75": 0.75}


@dataclass(frozen=True)
class BandRule:
    """Alert rule with bounds ``width`` IQRs beyond the quartiles of the previous ``length`` points.

    The bounds are then smoothed with a moving average of the same length.
    """

    width: float = 4.0
    length: int = 7

    def __post_init__(self) -> None:
        if self.width < 0 or self.length < 1:
            raise ValueError(
                f"a band needs a width of 0 or more and some history, got {self!r}"
            )

    def __str__(self) -> str:
        return f"{self.width:g}:{self.length}"

    @property
    def memory(self) -> int:
        """Number of preceding points that affect a point's evaluation."""
        return self.length + self.length // 2


DEFAULT_RULE = BandRule()


def with_bands(
    series: DataFrame,
    by: Sequence[str] = METRIC_KEY,
    rule: BandRule = DEFAULT_RULE,
    centered: bool = False,
) -> DataFrame:
    """Add ``q25``, ``q75``, ``iqr`` and the lower (``down``) and upper (``up``) bounds.

    By default a band has no lookahead, so later data never changes it. A ``centered`` band, meant
    for charts, is smoothed in both directions. The two agree on the last point.
    """
    margin = rule.width * col("iqr")
    bounds = {"down": col("q25") - margin, "up": col("q75") + margin}
    return (
        with_rolling_quantiles(series, by, rule.length, **_QUARTILES)
        .withColumn("iqr", col("q75") - col("q25"))
        .withColumns(
            {
                name: moving_mean(bound, by, rule.length, centered)
                for name, bound in bounds.items()
            }
        )
    )


def judged(
    series: DataFrame, by: Sequence[str] = METRIC_KEY, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Add each point's band, ``is_alert``, ``direction`` and ``ratio`` to the previous point."""
    value = col("value")
    direction = when(value < col("down"), "drop").when(value > col("up"), "spike")
    bands_df = with_bands(with_previous(series, by), by, rule)
    return bands_df.withColumns(
        {"is_alert": direction.isNotNull(), "direction": direction}
    )


def with_alert_text(evaluated_df: DataFrame) -> DataFrame:
    """Add the alert message as ``text``, which is null for non-alert rows."""
    date_and_time = utc_date("slot").cast("string"), format_time_of_day("slot")
    title = format_string(
        "Alert: %s in %s, %s %s UTC", "direction", "metric", *date_and_time
    )
    fields = {
        "Value": format_two_decimals("value"),
        "Against the previous slot": format_percentage("ratio"),
        "Expected range": concat_ws(
            " to ", format_two_decimals("down"), format_two_decimals("up")
        ),
    }
    return evaluated_df.withColumn(
        "text", when(col("is_alert"), format_message(title, fields))
    )


def alert_counts(
    series: DataFrame, by: Sequence[str], widths: Sequence[int], lengths: Sequence[int]
) -> DataFrame:
    """Count evaluated points, spikes and drops for each band width ``a`` and window length ``n``.

    The series is sorted once. A smoothed bound is linear in the width, so one set of window sums
    per length is reused for all widths.
    """
    lengths = sorted(set(lengths))

    def build_window_sums(length: int) -> Column:
        q25, q75 = (
            array_quantile(col(f"ordered_{length}"), length, q)
            for q in _QUARTILES.values()
        )
        trailing_window = in_order(by).rowsBetween(-(length // 2), 0)
        return struct(
            lit(length).alias("n"),
            count(q25).over(trailing_window).alias("bounds"),
            F.sum(q25).over(trailing_window).alias("q25"),
            F.sum(q75).over(trailing_window).alias("q75"),
        )

    margin = col("a") * (col("q75") - col("q25"))
    lower_bound = try_divide(col("q25") - margin, "bounds")
    upper_bound = try_divide(col("q75") + margin, "bounds")
    return (
        with_history(series, by, lengths[-1])
        .withColumns(
            {f"ordered_{length}": sorted_history(length) for length in lengths}
        )
        .withColumn("rules", array(*map(build_window_sums, lengths)))
        .select(*by, "value", inline("rules"))
        .withColumn("a", explode(lit(sorted(set(widths)))))
        .groupBy(*by, "a", "n")
        .agg(
            count("q25").alias("judged"),
            count_if(col("value") > upper_bound).alias("spikes"),
            count_if(col("value") < lower_bound).alias("drops"),
        )
    )
