"""Feature engineering and ridge regression shared by the per-user models."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, pmod, when, xxhash64

from feedlens.functions.metrics import action_counts_in, totals
from feedlens.periods import Period
from feedlens.sources.schemas import ATTRIBUTES, FEED_MEASURES
from feedlens.threads import run_concurrently

USER_ATTRIBUTES = ("gender", "age_band", "os", "country", "source")

_AGE_BAND_YEARS = 5
_PLAUSIBLE_AGES = (10, 99)
# Feature hashing keeps the model size fixed regardless of country or campaign tag cardinality.
_HASHED_FEATURES = 256
_VIEWS_FOR_HALF_WEIGHT = 20
_CANDIDATE_PRIOR_WEIGHTS = (250.0, 25.0, 2.5)


def build_user_table(
    feed: DataFrame, periods: Mapping[str, Period], known: Period
) -> DataFrame:
    """Return each user's ``USER_ATTRIBUTES`` and per-period ``<name>_views`` and ``<name>_likes``.

    Attributes come from events in the ``known`` period, falling back to other events only for users
    with none in that period.
    """
    count_exprs = [
        expr
        for name, period in periods.items()
        for expr in action_counts_in(period, name)
    ]
    count_cols = [f"{name}_{measure}" for name in periods for measure in FEED_MEASURES]
    attribute_exprs = [
        when(bool_or("is_known"), F.max(when(col("is_known"), col(name))))
        .otherwise(F.max(name))
        .alias(name)
        for name in ATTRIBUTES
    ]
    valid_age = when(col("age").between(*_PLAUSIBLE_AGES), col("age"))
    return (
        feed.groupBy("user_id", *ATTRIBUTES, known.contains("time").alias("is_known"))
        .agg(*count_exprs)
        .groupBy("user_id")
        .agg(*totals(*count_cols), *attribute_exprs)
        .withColumn("age_band", floor(valid_age / _AGE_BAND_YEARS))
        .select("user_id", *count_cols, *USER_ATTRIBUTES)
    )


def feature_hasher(numeric_cols: Sequence[str] = ()) -> FeatureHasher:
    """Create a hasher that maps categorical user attributes and ``numeric_cols`` to ``features``."""
    return FeatureHasher(
        inputCols=[*USER_ATTRIBUTES, *numeric_cols],
        categoricalCols=list(USER_ATTRIBUTES),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )


def reliability_weight(views_col: str) -> Column:
    """Return the sample weight of a user's CTR. It saturates at 1 so heavy users don't dominate."""
    return col(views_col) / (col(views_col) + _VIEWS_FOR_HALF_WEIGHT)


def fit_ridge(
    rows: DataFrame, label: Column, weight: Column, prediction: str, prior_weight: float
) -> Transformer:
    """Fit a ridge regression on ``features``, solved in one distributed pass over labelled rows.

    Each coefficient is shrunk toward 0 as if ``prior_weight`` rows had shown no effect, which
    suppresses rare categories. If the labels are missing or all equal, the model predicts a constant.
    """
    train_df = rows.select(
        "features", label.alias("label"), weight.alias("weight")
    ).dropna()
    moments = [F.sum(col("weight") * col("label") ** power) for power in range(3)]
    summary = train_df.agg(F.min("label"), F.max("label"), *moments).first()
    min_label, max_label, total_weight, label_sum, square_sum = summary
    if min_label == max_label:
        return SQLTransformer(
            statement=f"SELECT *, {min_label or 0.0}D AS {prediction} FROM __THIS__"
        )
    # Spark divides the penalty by the label's standard deviation, which is undone here.
    label_stddev = math.sqrt(
        abs(square_sum / total_weight - (label_sum / total_weight) ** 2)
    )
    return LinearRegression(
        weightCol="weight",
        predictionCol=prediction,
        solver="normal",
        standardization=False,
        regParam=label_stddev * prior_weight / total_weight,
        # A tiny L1 penalty selects the solver that can handle the hasher's unused columns.
        elasticNetParam=1e-6,
        maxIter=500,
        tol=1e-12,
    ).fit(train_df)


def fit_tuned_ridge(
    rows: DataFrame, label: Column, weight: Column, prediction: str
) -> Transformer:
    """Run :func:`fit_ridge` with the prior weight tuned on a validation set of a third of users.

    Tuning preserves strong effects while shrinking noise toward 0.
    """
    is_validation = pmod(xxhash64("user_id"), 3) == 0
    fit_candidate = partial(fit_ridge, rows.filter(~is_validation), label, weight)
    candidates = {
        f"candidate_{n}": prior for n, prior in enumerate(_CANDIDATE_PRIOR_WEIGHTS)
    }
    validation_df = rows.filter(is_validation)
    for model in run_concurrently(
        rows.sparkSession, *(partial(fit_candidate, *c) for c in candidates.items())
    ):
        validation_df = model.transform(validation_df)
    errors = validation_df.agg(
        *(F.sum(weight * (label - col(c)) ** 2).alias(c) for c in candidates)
    )
    errors = errors.fillna(0).first().asDict()
    return fit_ridge(
        rows, label, weight, prediction, candidates[min(errors, key=errors.get)]
    )
