"""Estimate per-user treatment effects (uplift) on CTR.

Implements the R-learner (Nie and Wager, 2021) for a randomized test: an outcome model predicts CTR
regardless of arm, and an effect model learns how the residuals depend on the treatment.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from feedlens.functions.distributions import SIGNIFICANCE_LEVEL, is_significant
from feedlens.functions.metrics import ctr
from feedlens.models.regression import (
    feature_hasher,
    fit_ridge,
    fit_tuned_ridge,
    reliability_weight,
    build_user_table,
)
from feedlens.operators.significance import welch_test
from feedlens.operators.units import in_arm, label_arms
from feedlens.periods import Period

HELD_OUT_SHARE = 0.25
_HISTORY_FEATURES = ("activity", "earlier_weight", "earlier_ctr")


def build_uplift_population(
    feed: DataFrame, period: Period, groups: tuple[int, int], seed: int
) -> DataFrame:
    """Build pre-test features for all users, plus an arm and an outcome for test participants.

    Users seen in multiple groups during the test have a null arm. ``is_held_out`` flags the random
    fraction of users excluded from training and reserved for evaluation.
    """
    pre_period = Period(end=period.start)
    users = build_user_table(
        feed, {"earlier": pre_period, "test": period}, known=pre_period
    )
    unique_group = when(F.min("exp_group") == F.max("exp_group"), F.min("exp_group"))
    test_events = feed.filter(period.contains("time"))
    assignments = test_events.groupBy("user_id").agg(unique_group.alias("exp_group"))
    uniform_hash = xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5
    weight = reliability_weight("earlier_views")
    return users.join(label_arms(assignments, groups), "user_id", "left").withColumns(
        {
            "activity": log1p("earlier_views"),
            "earlier_weight": weight,
            "earlier_ctr": weight
            * least(ctr("earlier_likes", "earlier_views"), lit(1.0)),
            "outcome": when(col("arm").isNotNull(), ctr("test_likes", "test_views")),
            "is_held_out": uniform_hash < HELD_OUT_SHARE,
        }
    )


def fit_uplift(users: DataFrame) -> PipelineModel:
    """Fit a model that adds ``predicted_uplift``: a user's CTR in arm b minus that in arm a."""
    hasher = feature_hasher(_HISTORY_FEATURES)
    train_df = hasher.transform(
        users.filter(col("outcome").isNotNull() & ~col("is_held_out"))
    )
    weight = reliability_weight("test_views")
    treatment = in_arm("b").cast("double")
    outcome_model = fit_ridge(
        train_df, col("outcome"), weight, "expected", prior_weight=20
    )

    treatment_residual = treatment - (train_df.agg(avg(treatment)).first()[0] or 0.0)
    pseudo_outcome = try_divide(col("outcome") - col("expected"), treatment_residual)
    scored_df = outcome_model.transform(train_df)
    effect_model = fit_tuned_ridge(
        scored_df, pseudo_outcome, weight * treatment_residual**2, "predicted_uplift"
    )
    return PipelineModel([hasher, effect_model])


def _has_positive_predicted_uplift() -> Column:
    return (col("predicted_uplift") > 0).alias("is_promising")


def held_out_uplift(
    predictions: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Measure uplift on held-out users, segmented by whether their predicted uplift is positive.

    ``roll_out`` follows the prediction only when a significance test confirms it, and is otherwise
    null. Each segment gets a one-sided test in its predicted direction at ``alpha / 2``, so a
    treatment with no effect yields a recommendation with a probability of about ``alpha``.
    """
    held_out = predictions.filter(col("is_held_out") & col("outcome").isNotNull())
    mean_prediction = avg("predicted_uplift").alias("predicted_uplift")
    segmented = held_out.select("*", _has_positive_predicted_uplift())
    test_results = welch_test(segmented, "outcome", ["is_promising"], [mean_prediction])
    observed_uplift = col("mean_b") - col("mean_a")
    is_confirmed = is_significant("p_value", alpha) & (
        (observed_uplift > 0) == col("is_promising")
    )
    return test_results.select(
        "is_promising",
        "n_a",
        "n_b",
        "predicted_uplift",
        observed_uplift.alias("observed_uplift"),
        sqrt(try_divide("var_a", "n_a") + try_divide("var_b", "n_b")).alias(
            "standard_error"
        ),
        "p_value",
        when(is_confirmed, col("is_promising")).alias("roll_out"),
    )


def with_recommendation(predictions: DataFrame, validation: DataFrame) -> DataFrame:
    """Join each user to their segment's :func:`held_out_uplift` results and add ``advice``."""
    segment_results = validation.select(
        "is_promising", "observed_uplift", "standard_error", "roll_out"
    )
    recommendation = when(col("roll_out"), "roll_out").when(
        ~col("roll_out"), "hold_back"
    )
    joined = predictions.select("*", _has_positive_predicted_uplift()).join(
        broadcast(segment_results), "is_promising", "left"
    )
    return joined.withColumn("advice", recommendation.otherwise("undecided"))
