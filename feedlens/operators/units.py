"""Experiment units: one row per user and experiment group, with view and like counts.

Downstream analysis reads this table instead of the event log. In a comparison, ``arm`` is
``'a'`` for the control group and ``'b'`` for the treatment group.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    nvl,
    regr_slope,
    sequence,
    struct,
    when,
)

from feedlens.functions import metrics
from feedlens.functions.hashing import BUCKETS, hash_bucket
from feedlens.functions.metrics import (
    SMOOTHING_VIEWS,
    action_counts,
    action_counts_in,
    ctr,
    pooled_ctr,
    totals,
)
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import unpivot_dimensions, create_literal_df
from feedlens.operators.joins import lookup
from feedlens.periods import ALL_TIME, Period, midnight
from feedlens.sources.schemas import FEED_MEASURES

ARMS = ("a", "b")
GROUP_PAIR_KEY = ("group_a", "group_b")
EXPERIMENT_KEY = ("experiment_id",)

_JoinHint = Callable[[DataFrame], DataFrame]


def in_arm(arm: str) -> Column:
    return col("arm") == arm


def build_units(feed: DataFrame) -> DataFrame:
    """Aggregate events to one row per group and user. A user in two groups is a unit in each."""
    return (
        feed.filter(col("exp_group").isNotNull())
        .groupBy("exp_group", "user_id")
        .agg(*action_counts())
        .withColumn("ctr", ctr())
    )


def viewers(units: DataFrame) -> DataFrame:
    """Filter to units with at least one view, for which CTR is defined."""
    return units.filter(col("views") > 0)


def label_arms(df: DataFrame, groups: tuple[int, int]) -> DataFrame:
    """Filter to the (control, treatment) groups and add the ``arm`` column."""
    control, treatment = groups
    if control == treatment:
        raise ValueError(f"a comparison needs two different groups, got {groups}")
    arm = when(col("exp_group") == control, "a").otherwise("b")
    return df.filter(col("exp_group").isin(control, treatment)).withColumn("arm", arm)


def build_group_pairs(
    spark: SparkSession, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return distinct (control, treatment) pairs using the experiment registry's group columns."""
    return create_literal_df(
        spark, dict.fromkeys(map(tuple, pairs)), "group_a int, group_b int"
    )


def unpivot_arms(comparisons: DataFrame) -> DataFrame:
    """Unpivot ``group_a`` and ``group_b`` into two rows with ``arm`` and ``exp_group``."""
    arms = [
        struct(lit(a).alias("arm"), col(f"group_{a}").alias("exp_group")) for a in ARMS
    ]
    return comparisons.select("*", inline(array(*arms)))


def last_day() -> Column:
    """Return a registered experiment's end date, or ``date.max`` if it is still running."""
    return nvl("end_date", lit(date.max))


def get_experiments_period(experiments: DataFrame) -> Period:
    """Return the period covering all experiments, so scans can skip the rest of the log."""
    end = greatest("start_date", last_day())
    min_date, max_date = experiments.agg(F.min("start_date"), F.max(end)).first()
    if min_date is None:
        return ALL_TIME
    return (
        Period(start=midnight(min_date))
        if max_date == date.max
        else Period.of_days(min_date, max_date)
    )


def build_experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Build units for both arms of every registered experiment, each over its own date range.

    The log is scanned once and aggregated to user-days, however many experiments overlap.
    """
    user_days = feed.groupBy("exp_group", "user_id", event_date()).agg(*action_counts())
    arms = unpivot_arms(experiments).select(
        *EXPERIMENT_KEY, "arm", "exp_group", "start_date", "end_date"
    )
    return (
        user_days.join(lookup(arms), "exp_group")
        .filter(col("event_date").between(col("start_date"), last_day()))
        .groupBy(*EXPERIMENT_KEY, "arm", "user_id")
        .agg(*totals(*FEED_MEASURES))
        .withColumn("ctr", ctr())
    )


def summarize_groups(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute sample sizes, totals, pooled CTR and mean per-user CTR for each group."""
    return units.groupBy(*by).agg(
        count("*").alias("users"),
        count_if(col("views") > 0).alias("viewers"),
        *totals(*FEED_MEASURES),
        pooled_ctr().alias("pooled_ctr"),
        avg(ctr()).alias("mean_ctr"),
    )


def with_group_metrics(
    units: DataFrame, smoothing: float = SMOOTHING_VIEWS, as_side: _JoinHint = lookup
) -> DataFrame:
    """Add each unit's group totals and group CTR, plus the metrics derived from them.

    Callers that select a small, explicit set of groups can pass ``F.broadcast`` as ``as_side``.
    """
    group_totals = units.groupBy("exp_group").agg(
        F.sum("views").alias("group_views"),
        F.sum("likes").alias("group_likes"),
        pooled_ctr().alias("group_ctr"),
    )
    return units.join(as_side(group_totals), "exp_group").withColumns(
        _own_group_metrics(smoothing)
    )


def with_arm_metrics(
    units: DataFrame,
    by: Sequence[str],
    smoothing: float = SMOOTHING_VIEWS,
    as_side: _JoinHint = lookup,
) -> DataFrame:
    """Add ``smoothed``, ``linearized_own`` and ``linearized`` to each comparison's units.

    Only ``linearized``, which uses the control CTR as the baseline for both arms, can show an
    effect. Against an arm's own CTR, linearized likes average 0 by construction.
    """
    arm_ctrs = units.groupBy(*by).agg(
        *(pooled_ctr(in_arm(a)).alias(f"ctr_{a}") for a in ARMS)
    )
    return (
        units.join(as_side(arm_ctrs), list(by))
        .withColumn(
            "group_ctr", when(in_arm("a"), col("ctr_a")).otherwise(col("ctr_b"))
        )
        .withColumns(_own_group_metrics(smoothing))
        .withColumn("linearized", metrics.linearized_likes("ctr_a"))
    )


def _own_group_metrics(smoothing: float) -> dict[str, Column]:
    return {
        "smoothed": metrics.smoothed_ctr("group_ctr", smoothing),
        "linearized_own": metrics.linearized_likes("group_ctr"),
    }


def aggregate_by_bucket(
    units: DataFrame, by: Sequence[str], num_buckets: int = BUCKETS
) -> DataFrame:
    """Aggregate each group's units by user ID hash bucket. Bucket CTRs are approximately normal."""
    return units.groupBy(*by, hash_bucket("user_id", num_buckets).alias("bucket")).agg(
        count("*").alias("users"),
        *totals(*FEED_MEASURES),
        pooled_ctr().alias("bucket_ctr"),
    )


def build_segment_units(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build units per non-null dimension value, using the attributes recorded on each event."""
    counts = feed.groupBy("exp_group", "user_id", *dimensions).agg(*action_counts())
    return (
        unpivot_dimensions(counts, dimensions)
        .filter(col("dimension_value").isNotNull())
        .groupBy("dimension", "dimension_value", "exp_group", "user_id")
        .agg(*totals(*FEED_MEASURES))
        .withColumn("ctr", ctr())
    )


def build_cumulative_units(feed: DataFrame, end_date: date) -> DataFrame:
    """Compute running totals per unit and ``through_date``, from its first day through ``end_date``."""
    unit_window = Window.partitionBy("user_id", "exp_group").orderBy("event_date")
    valid_to = nvl(date_sub(lead("event_date").over(unit_window), 1), lit(end_date))
    return (
        feed.groupBy("exp_group", "user_id", event_date())
        .agg(*action_counts())
        .filter(col("event_date") <= end_date)
        .withColumns({name: F.sum(name).over(unit_window) for name in FEED_MEASURES})
        .withColumns({"ctr": ctr(), "holds_until": valid_to})
        .withColumn("through_date", explode(sequence("event_date", "holds_until")))
        .drop("event_date", "holds_until")
    )


def build_cuped_units(
    feed: DataFrame, groups: tuple[int, int], period: Period, pre_period: Period
) -> tuple[DataFrame, float]:
    """Return viewers with their ``raw`` and CUPED ``adjusted`` CTR, and the coefficient theta.

    The covariate is each user's pre-period CTR across all groups (CUPED; Deng et al., 2013).
    The adjustment reduces variance without changing the expected difference between the arms.
    """
    user_window = Window.partitionBy("user_id")
    pre_ctr = ctr(
        F.sum("earlier_likes").over(user_window),
        F.sum("earlier_views").over(user_window),
    )
    all_units = (
        feed.filter(period.contains("time") | pre_period.contains("time"))
        .groupBy("user_id", "exp_group")
        .agg(
            *action_counts_in(period, "test"), *action_counts_in(pre_period, "earlier")
        )
        .withColumns({"raw": ctr("test_likes", "test_views"), "earlier": pre_ctr})
    )
    arm_viewers = label_arms(all_units, groups).filter(col("raw").isNotNull())
    units = materialize(arm_viewers.select("arm", "raw", "earlier"))
    slope = when(F.min("earlier") < F.max("earlier"), regr_slope("raw", "earlier"))
    theta, pre_mean = (
        value or 0.0 for value in units.agg(slope, avg("earlier")).first()
    )
    correction = nvl(theta * (col("earlier") - pre_mean), lit(0.0))
    return units.withColumn("adjusted", col("raw") - correction), theta
