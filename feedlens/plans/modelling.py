"""Jobs that train models on the event logs and evaluate them on held-out data."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens.lineage import materialize
from feedlens.models import forecast, like_rate, priors, uplift
from feedlens.operators.slots import fill_gaps, build_monitored_series
from feedlens.operators.units import build_units
from feedlens.periods import DAY, Period
from feedlens.plans.defaults import AB_GROUPS, AB_WEEK, SEED, TRAINING_DAYS
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed, read_logs


def _save_and_reload_model(
    model: PipelineModel, folder: OutputFolder, name: str
) -> PipelineModel:
    """Save and reload a model so that scoring uses the same artifact as downstream jobs."""
    path = folder.claim(name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Estimate each group's CTR smoothing strength to replace the fixed prior of five views."""
    return priors.fit_smoothing_strength(
        build_units(read_feed(spark, data_dir, period))
    )


def ctr_mixture_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    iterations: int = priors.EM_ITERATIONS,
) -> DataFrame:
    """Fit a low/high-CTR binomial mixture per group to detect heterogeneous treatment effects."""
    return priors.fit_binomial_mixture(
        build_units(read_feed(spark, data_dir, period)), iterations
    )


def like_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_DAYS.end,
    output: str | None = None,
) -> DataFrame:
    """Train a user-level CTR model on data before ``cutoff`` and score users with later views.

    Writes ``like_rate_model`` and ``like_rate_errors`` (model error vs. the smoothing baseline).
    """
    folder = OutputFolder(spark, output)
    users = materialize(like_rate.split_users(read_feed(spark, data_dir), cutoff))
    scored = _save_and_reload_model(
        like_rate.fit_like_rate(users), folder, "like_rate_model"
    ).transform(users)
    folder.save("like_rate_errors", like_rate.held_out_errors(scored))
    return scored.filter(col("later_views") > 0).select(
        "user_id",
        col("later_views").alias("views"),
        col("later_likes").alias("likes"),
        (col("past_views") > 0).alias("has_history"),
        "predicted_ctr",
    )


def uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict each user's CTR uplift from the treatment to guide a partial rollout.

    Each row includes the observed uplift and its standard error among held-out users whose
    prediction has the same sign. If these don't confirm the prediction, ``advice`` is
    ``undecided`` and ``roll_out`` is null. Writes ``uplift_model`` and ``uplift_validation``.
    """
    folder = OutputFolder(spark, output)
    users = materialize(
        uplift.build_uplift_population(read_feed(spark, data_dir), period, groups, seed)
    )
    model = _save_and_reload_model(uplift.fit_uplift(users), folder, "uplift_model")
    scored = model.transform(users)
    validation = folder.save("uplift_validation", uplift.held_out_uplift(scored))
    metric_columns = ("predicted_uplift", "observed_uplift", "standard_error")
    rounded = (F.round(name, 6).alias(name) for name in metric_columns)
    recommendations = uplift.with_recommendation(scored, validation)
    return recommendations.select(
        "user_id", "arm", "is_held_out", *rounded, "roll_out", "advice"
    )


def slot_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_DAYS,
    days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual values of the monitored metrics for the days after ``training``.

    Writes ``forecast_model`` and ``forecast_quality`` (error and coverage per metric).
    """
    folder = OutputFolder(spark, output)
    horizon = Period(training.end, training.end + days * DAY)
    full_period = Period(training.start, horizon.end)
    series = materialize(
        fill_gaps(
            build_monitored_series(*read_logs(spark, data_dir, full_period)),
            full_period,
        )
    )
    model = folder.save("forecast_model", forecast.fit_forecast(series, training))
    predictions = forecast.forecast(series.filter(horizon.contains("slot")), model)
    folder.save("forecast_quality", forecast.forecast_quality(predictions))
    return predictions
