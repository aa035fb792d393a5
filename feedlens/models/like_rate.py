"""Predict each user's CTR by shrinking their historical CTR toward that of similar users."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, try_divide, when

from feedlens.functions.metrics import SMOOTHING_VIEWS, ctr
from feedlens.models.regression import (
    feature_hasher,
    fit_ridge,
    reliability_weight,
    build_user_table,
)
from feedlens.periods import DAY, Period

CANDIDATE_STRENGTHS = (5.0, 2.0, 8.0, 12.0, 20.0, 30.0, 50.0, 80.0, 150.0)
_TUNING_DAYS = 7

_PREDICTION_SQL = """
SELECT *, round(least((past_likes + {strength} * least(greatest(prior, 0), 1))
                      / (past_views + {strength}), 1), 6) AS predicted_ctr
FROM __THIS__
"""


def split_users(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Split per-user counts at ``cutoff`` into ``past``, its ``recent`` subset, and ``later``."""
    past = Period(end=cutoff)
    periods = {"past": past, "recent": Period(cutoff - _TUNING_DAYS * DAY, cutoff)}
    return build_user_table(
        feed, {**periods, "later": Period(start=cutoff)}, known=past
    )


def _squared_error(prediction: Column, period: str) -> Column:
    """Return the view-weighted mean squared error against a period's CTR."""
    views = col(f"{period}_views")
    error = prediction - ctr(f"{period}_likes", views)
    return try_divide(F.sum(views * error**2), F.sum(views))


def fit_like_rate(users: DataFrame) -> PipelineModel:
    """Fit the model on ``past`` counts only, tuning the smoothing strength on their last week."""
    hasher = feature_hasher()
    users = hasher.transform(users)
    label = when(
        col("past_views") > 0, least(ctr("past_likes", "past_views"), lit(1.0))
    )
    prior_model = fit_ridge(
        users, label, reliability_weight("past_views"), "prior", prior_weight=20
    )

    likes, views = (
        col(f"past_{name}") - col(f"recent_{name}") for name in ("likes", "views")
    )
    error_exprs = [
        _squared_error(ctr(likes + strength * col("prior"), views + strength), "recent")
        for strength in CANDIDATE_STRENGTHS
    ]
    errors = dict(
        zip(CANDIDATE_STRENGTHS, prior_model.transform(users).agg(*error_exprs).first())
    )
    strength = min(errors, key=lambda candidate: errors[candidate] or 0.0)
    shrinkage = SQLTransformer(
        statement=_PREDICTION_SQL.format(strength=f"{strength}D")
    )
    return PipelineModel([hasher, prior_model, shrinkage])


def held_out_errors(predictions: DataFrame) -> DataFrame:
    """Compare the model's error on ``later`` counts with a baseline smoothed toward pooled CTR."""
    pooled_ctr = (
        predictions.agg(ctr(F.sum("past_likes"), F.sum("past_views"))).first()[0] or 0.0
    )
    baseline = ctr(
        col("past_likes") + SMOOTHING_VIEWS * pooled_ctr,
        col("past_views") + SMOOTHING_VIEWS,
    )
    return predictions.filter(col("later_views") > 0).agg(
        count("*").alias("users"),
        _squared_error(col("predicted_ctr"), "later").alias("model_error"),
        _squared_error(baseline, "later").alias("baseline_error"),
    )
