"""Forecast traffic per 15-minute slot as (weekday level + shared trend) * daily seasonality.

Series must have a point for every slot. The model is fitted on those points only, so its cost is
independent of the size of the logs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    nvl,
    percentile,
    pmod,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from feedlens.functions.times import steps_since_epoch
from feedlens.periods import DAY, SLOT, Period

COVERAGE = 0.95

_WEEK = 7 * DAY
_TYPICAL_QUANTILES = (0.1, 0.9)


def _with_calendar(series: DataFrame) -> DataFrame:
    slot = steps_since_epoch("slot", SLOT)
    return series.withColumns(
        {
            "day": steps_since_epoch("slot", DAY),
            "slot_of_day": pmod(slot, DAY // SLOT),
            "slot_of_week": pmod(slot, _WEEK // SLOT),
        }
    )


def _fit_seasonal_model(series: DataFrame) -> DataFrame:
    """Fit ``level`` (at day ``centre``), ``trend`` and ``shape`` per metric and slot of the week."""
    metric_window = Window.partitionBy("metric")
    weekday_window = Window.partitionBy("metric", pmod("day", 7))
    time_of_day_window = Window.partitionBy("metric", "slot_of_day")
    seasonal_ratio = try_divide(
        "value", avg("value").over(Window.partitionBy("metric", "day"))
    )
    # Winsorize so that past spikes and outages do not distort the daily seasonality.
    lower, upper = (
        percentile("share", q).over(time_of_day_window) for q in _TYPICAL_QUANTILES
    )
    clipped_ratio = when(
        col("share").isNotNull(), least(greatest("share", lower), upper)
    )
    centered_day = col("day") - col("centre")
    return (
        _with_calendar(series)
        .repartition("metric")
        .withColumns(
            {
                "level": avg("value").over(weekday_window),
                "centre": avg("day").over(weekday_window),
                "share": seasonal_ratio,
            }
        )
        .withColumn("share", clipped_ratio)
        .withColumns(
            {
                "trend": regr_slope(col("value") - col("level"), centered_day).over(
                    metric_window
                ),
                "shape": avg("share").over(time_of_day_window),
            }
        )
        .groupBy("metric", "slot_of_week")
        .agg(
            *(
                nvl(F.max(c), lit(0.0)).alias(c)
                for c in ("level", "centre", "trend", "shape")
            )
        )
    )


def _with_expected_value(series: DataFrame, model: DataFrame) -> DataFrame:
    level = col("level") + col("trend") * (col("day") - col("centre"))
    points = _with_calendar(series).join(model, ["metric", "slot_of_week"])
    return points.withColumn("expected", greatest(level * col("shape"), lit(0.0)))


def _noise_scale() -> Column:
    """Return the Poisson noise scale, which grows with the square root of the expected count."""
    return sqrt(col("expected") + 1)


def fit_forecast(series: DataFrame, training_period: Period) -> DataFrame:
    """Fit the forecast model, returning one row per metric and slot of the week.

    The prediction interval is calibrated on out-of-sample errors from a backtest that holds out the
    last training week.
    """
    if training_period.end - training_period.start < 2 * _WEEK:
        raise ValueError("a forecast needs at least two weeks to learn from")

    def filter_to_period(period: Period) -> DataFrame:
        return series.filter(period.contains("slot"))

    last_week = Period(training_period.end - _WEEK, training_period.end)
    backtest_model = _fit_seasonal_model(
        filter_to_period(Period(training_period.start, last_week.start))
    )
    scaled_error = F.abs(col("value") - col("expected")) / _noise_scale()
    margins = (
        _with_expected_value(filter_to_period(last_week), backtest_model)
        .groupBy("metric")
        .agg(percentile(scaled_error, COVERAGE).alias("margin"))
    )
    return _fit_seasonal_model(filter_to_period(training_period)).join(
        margins, "metric"
    )


def forecast(series: DataFrame, model: DataFrame) -> DataFrame:
    """Return each point with its ``expected`` value and prediction interval (``down``, ``up``)."""
    expected = col("expected")
    half_width = col("margin") * _noise_scale()
    forecast_cols = {
        "expected": expected,
        "down": greatest(expected - half_width, lit(0.0)),
        "up": expected + half_width,
    }
    rounded_cols = [
        F.round(column, 6).alias(name) for name, column in forecast_cols.items()
    ]
    return _with_expected_value(series, model).select(
        "metric", "slot", "value", *rounded_cols
    )


def forecast_quality(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error, interval coverage and mean interval width per metric."""
    value = col("value")
    return predictions.groupBy("metric").agg(
        avg(F.abs(value - col("expected"))).alias("mean_absolute_error"),
        avg(value.between(col("down"), col("up")).cast("double")).alias("coverage"),
        avg(col("up") - col("down")).alias("mean_width"),
    )
