"""Statistical power simulation for CTR testing methods at known effect sizes.

Each subsample is reduced to sums and cross-product sums. The mean and variance of every metric
at every simulated lift are derived from those, so the sampled rows are scanned only once.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from feedlens.functions.hashing import hash_bucket
from feedlens.functions.metrics import SMOOTHING_VIEWS, ctr, totals
from feedlens.operators.significance import with_welch_test
from feedlens.operators.units import ARMS, in_arm

# Every per-user metric is a linear combination of the terms in one group.
_TERM_GROUPS = (("ctr",), ("own_part", "prior_part"), ("likes", "views"))
# A sum of squared deviations this small relative to its terms is rounding error on constant data.
_CANCELLATION_TOLERANCE = 1e-12


def _product_name(left: str, right: str) -> str:
    return "_by_".join(sorted([left, right]))


def _sample_sums(samples: DataFrame) -> DataFrame:
    """Return one row per replicate, with a struct of sums for each arm."""
    products = {
        _product_name(left, right): col(left) * col(right)
        for group in _TERM_GROUPS
        for left, right in combinations_with_replacement(group, 2)
    }
    sum_cols = [*(term for group in _TERM_GROUPS for term in group), *products]
    smoothed_views = col("views") + SMOOTHING_VIEWS
    arm_sums = (
        samples.withColumns(
            {name: col(name).cast("double") for name in ("views", "likes")}
        )
        .withColumn("own_part", col("likes") / smoothed_views)
        .withColumn("prior_part", SMOOTHING_VIEWS / smoothed_views)
        .withColumns(products)
        .groupBy("replicate", "arm", hash_bucket("user_id"))
        .agg(count("*").alias("users"), *totals(*sum_cols))
        .withColumn("bucket", ctr())
        .groupBy("replicate", "arm")
        .agg(
            *totals("users", "bucket", *sum_cols),
            count("*").alias("buckets"),
            F.sum(col("bucket") ** 2).alias(_product_name("bucket", "bucket")),
        )
    )
    stats = struct(*arm_sums.drop("replicate", "arm").columns)
    arm_aggs = (
        first(when(in_arm(arm), stats), ignorenulls=True).alias(arm) for arm in ARMS
    )
    return arm_sums.groupBy("replicate").agg(*arm_aggs)


def _moments(arm: str, count_field: str, **weights: Column) -> list[Column]:
    """Return the sample size, mean and variance of a weighted sum of terms."""
    sums, n = col(arm), col(arm)[count_field]
    total = sum(weight * sums[term] for term, weight in weights.items())
    products = [
        weights[left] * weights[right] * sums[_product_name(left, right)]
        for left, right in product(weights, repeat=2)
    ]
    sum_sq_dev = sum(products) - total**2 / n
    sum_sq_dev = when(
        sum_sq_dev > _CANCELLATION_TOLERANCE * sum(map(F.abs, products)), sum_sq_dev
    ).otherwise(0.0)
    stats = {"n": n, "mean": total / n, "var": try_divide(sum_sq_dev, n - 1)}
    return [stat.alias(f"{name}_{arm}") for name, stat in stats.items()]


def _moments_by_method(arm: str, scale: Column) -> dict[str, list[Column]]:
    """Return each method's moments for an arm whose likes are multiplied by ``scale``."""
    arm_ctr, control_ctr = (
        ctr(f"{name}.likes", f"{name}.views") for name in (arm, "a")
    )
    return {
        "ctr": _moments(arm, "users", ctr=scale),
        "smoothed": _moments(arm, "users", own_part=scale, prior_part=scale * arm_ctr),
        "linearized": _moments(arm, "users", likes=scale, views=-control_ctr),
        "bucket": _moments(arm, "buckets", bucket=scale),
    }


def simulate_lift_tests(samples: DataFrame, lifts: Sequence[int]) -> DataFrame:
    """Compute the ``p_value`` per ``replicate``, ``method`` and ``lift_pct`` applied to arm b's likes.

    ``samples`` holds subsamples of both arms, drawn from units with at least one view.
    """
    control = _moments_by_method("a", lit(1.0))
    treatment = _moments_by_method("b", 1 + col("lift_pct") / 100)
    method_structs = [
        struct(lit(name).alias("method"), *control[name], *treatment[name])
        for name in control
    ]
    moments = (
        _sample_sums(samples)
        .withColumn("lift_pct", explode(lit(sorted(set(lifts)))))
        .withColumn("sample_size", col("a.users").cast("int"))
        .select("replicate", "lift_pct", "sample_size", inline(array(*method_structs)))
    )
    return with_welch_test(moments).select(
        "method", "lift_pct", "sample_size", "replicate", "p_value"
    )
