"""Estimate the distribution of users' true CTRs within each experiment group.

Both models treat a unit's likes as binomial given its views, so they exclude units with no views or
with more likes than views. They iterate over frequency tables, which stay small relative to the
number of users.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from feedlens.functions.distributions import log_gamma
from feedlens.functions.metrics import ctr
from feedlens.lineage import cached, materialize
from feedlens.operators.frames import create_literal_df
from feedlens.operators.joins import lookup

STRENGTH_RANGE = (0.1, 1000.0)
STARTING_RATES = (0.1, 0.3)
EM_ITERATIONS = 30

_GRID_RADIUS = 32
_GRID_PASSES = 3
_RATE_MARGIN = 1e-6


def _filter_valid_binomial_counts(units: DataFrame) -> DataFrame:
    return units.filter((col("views") > 0) & (col("likes") <= col("views")))


def fit_smoothing_strength(units: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood strength ``alpha`` of a beta prior around each group's CTR ``g``.

    The beta-binomial likelihood decomposes into terms for likes, unliked views and views, so three
    histograms are sufficient statistics. A log-scale grid search is refined around its best point,
    for all groups at once. Groups with a CTR of 0 or 1 get a null ``alpha``.
    """
    count = col("count")
    users = col("users")
    g = col("g")
    is_likes = col("term") == "likes"
    is_views = col("term") == "views"
    histograms = materialize(
        _filter_valid_binomial_counts(units)
        .withColumn("unliked", col("views") - col("likes"))
        .unpivot("exp_group", ["likes", "unliked", "views"], "term", "count")
        .groupBy("exp_group", "term", "count")
        .agg(F.count("*").alias("users"))
    )
    group_stats = histograms.groupBy("exp_group").agg(
        F.sum(when(is_views, users)).alias("users"),
        ctr(*(F.sum(when(term, users * count)) for term in (is_likes, is_views))).alias(
            "g"
        ),
    )
    pseudo_count = col("alpha") * when(is_views, 1.0).when(is_likes, g).otherwise(1 - g)
    term = when(is_views, -users).otherwise(users) * (
        log_gamma(count + pseudo_count) - log_gamma(pseudo_count)
    )

    min_alpha, max_alpha = STRENGTH_RANGE
    best_fit = group_stats.filter((g > 0) & (g < 1)).withColumn(
        "alpha", lit(math.sqrt(min_alpha * max_alpha))
    )
    step = math.log(max_alpha / min_alpha) / 2
    for _ in range(_GRID_PASSES):
        step /= _GRID_RADIUS
        candidate = col("alpha") * exp(step * col("offset"))
        best_fit = (
            histograms.join(
                lookup(best_fit.select("exp_group", "g", "alpha")), "exp_group"
            )
            .withColumn(
                "offset", explode(sequence(lit(-_GRID_RADIUS), lit(_GRID_RADIUS)))
            )
            .withColumn(
                "alpha", least(greatest(candidate, lit(min_alpha)), lit(max_alpha))
            )
            .withColumn("log_likelihood", term)
            .groupBy("exp_group", "g", "offset", "alpha")
            .agg(F.sum("log_likelihood").alias("log_likelihood"))
            .groupBy("exp_group", "g")
            .agg(
                max_by("alpha", "log_likelihood").alias("alpha"),
                F.max("log_likelihood").alias("log_likelihood"),
            )
        )
    return group_stats.join(best_fit.drop("g"), "exp_group", "left")


class _Component(NamedTuple):
    weight: float
    rate: float

    def log_density_terms(self) -> list[float]:
        """Return the log-density intercept and the coefficients for likes and unliked views."""
        intercept = math.log(self.weight) if self.weight else -math.inf
        return [intercept, math.log(self.rate), math.log1p(-self.rate)]

    def log_odds_terms(self, other: "_Component") -> list[float]:
        return [
            a - b for a, b in zip(self.log_density_terms(), other.log_density_terms())
        ]

    def refitted(self, num_users: int, stats: Row) -> "_Component":
        rate = stats.likes / stats.views if stats.views else self.rate
        return _Component(
            stats.members / num_users, min(max(rate, _RATE_MARGIN), 1 - _RATE_MARGIN)
        )


def fit_binomial_mixture(
    units: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Fit the ``weight`` and ``rate`` of two components per group by expectation-maximization.

    Each iteration runs a single aggregation over all groups and collects only six sums per group.
    """
    likes = col("likes")
    views = col("views")
    terms = col("terms")
    log_odds = terms[0] + likes * terms[1] + (views - likes) * terms[2]
    responsibilities = [
        col("count") / (1 + exp(sign * col("log_odds"))) for sign in (-1, 1)
    ]
    sufficient_stats = array(
        *(
            struct(
                F.sum(responsibility).alias("members"),
                F.sum(responsibility * likes).alias("likes"),
                F.sum(responsibility * views).alias("views"),
            )
            for responsibility in responsibilities
        )
    )

    histogram = materialize(
        _filter_valid_binomial_counts(units)
        .groupBy("exp_group", "views", "likes")
        .count()
    )
    with cached(histogram):
        user_counts = dict(histogram.groupBy("exp_group").sum("count").collect())
        mixtures = {
            group: [_Component(0.5, rate) for rate in STARTING_RATES]
            for group in user_counts
        }
        for _ in range(iterations if user_counts else 0):
            coefficients = {
                group: low.log_odds_terms(high)
                for group, (low, high) in mixtures.items()
            }
            # Pass the parameters as a single literal so the generated code is unchanged and cached.
            coefficient_map = from_json(
                lit(json.dumps(coefficients)), "map<string,array<double>>"
            )
            with_terms = histogram.withColumn(
                "terms", coefficient_map[col("exp_group").cast("string")]
            )
            totals = (
                with_terms.withColumn("log_odds", log_odds)
                .groupBy("exp_group")
                .agg(sufficient_stats)
            )
            mixtures = {
                group: [
                    component.refitted(user_counts[group], stats)
                    for component, stats in zip(mixtures[group], group_stats)
                ]
                for group, group_stats in totals.collect()
            }

    rows = [
        (group, component_id, user_counts[group], *component)
        for group, components in mixtures.items()
        for component_id, component in enumerate(components, start=1)
    ]
    schema = "exp_group int, component int, users long, weight double, rate double"
    return create_literal_df(units.sparkSession, rows, schema)
