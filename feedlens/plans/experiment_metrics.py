"""Per-user, per-bucket and per-group experiment metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
)

from feedlens.functions import metrics
from feedlens.functions.hashing import BUCKETS, hash_bucket
from feedlens.functions.metrics import SMOOTHING_VIEWS, action_counts, ctr, snap_to_zero
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import (
    unpivot_metrics,
    fill_missing_keys,
    create_literal_df,
)
from feedlens.operators.histograms import compute_histogram
from feedlens.operators.units import (
    EXPERIMENT_KEY,
    unpivot_arms,
    aggregate_by_bucket,
    summarize_groups,
    build_units,
    viewers,
    with_group_metrics,
)
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import AB_GROUPS, AB_PAIRS, AB_WEEK
from feedlens.plans.inputs import read_arm_units, read_experiment_units
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.schemas import FEED_MEASURES
from feedlens.sources.tables import read_feed, read_table

_UNIT = ("exp_group", "user_id", "views", "likes")
_QUANTILE_ACCURACY = 1000


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Write the unit table for significance tests: views, likes and CTR per group and user."""
    units = build_units(read_feed(spark, data_dir, period))
    return OutputFolder(spark, output).save("units", units)


def group_sizes(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Count distinct users per group. The null group counts users with unassigned events."""
    user_count = count_distinct("user_id").alias("users")
    return read_feed(spark, data_dir, period).groupBy("exp_group").agg(user_count)


def pooled_ctr(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Return size, totals, pooled CTR and mean CTR per group, including unregistered groups."""
    return summarize_groups(
        build_units(read_feed(spark, data_dir, period)), ["exp_group"]
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, totals, pooled CTR and mean CTR for both arms of each registered experiment."""
    experiments = read_table(spark, data_dir, "experiments")
    key_cols = [*EXPERIMENT_KEY, "arm"]
    totals = summarize_groups(
        read_experiment_units(spark, data_dir, experiments), key_cols
    )
    arms = unpivot_arms(experiments).select(*key_cols, "exp_group")
    return fill_missing_keys(totals, arms, users=0, viewers=0, views=0, likes=0)


def group_totals(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Return each unit with its group's totals, CTR and leave-one-out CTR.

    A large gap between the two CTRs indicates an outlier account that dominates a pooled
    comparison.
    """
    units = materialize(build_units(read_feed(spark, data_dir, period)))
    loo_ctr = ctr(col("group_likes") - col("likes"), col("group_views") - col("views"))
    return with_group_metrics(units).select(
        *_UNIT,
        "group_views",
        "group_likes",
        "group_ctr",
        loo_ctr.alias("ctr_of_others"),
    )


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    strength: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Shrink each unit's CTR toward its group's CTR to reduce noise from users with few views."""
    units = materialize(build_units(read_feed(spark, data_dir, period)))
    smoothed_col = col("smoothed").alias("smoothed_ctr")
    return with_group_metrics(units, strength).select(*_UNIT, "group_ctr", smoothed_col)


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: tuple[tuple[int, int], ...] = AB_PAIRS,
) -> DataFrame:
    """Compute each unit's linearized likes against its own group's CTR and its control's CTR.

    Linearization (actual minus expected likes) turns a ratio metric into a per-user value suitable
    for a t-test. A group absent from ``pairs`` has no control, and a group in several pairs uses
    the control from the last one.
    """
    units = materialize(build_units(read_feed(spark, data_dir, period)))
    control_by_group = {group: pair[0] for pair in pairs for group in pair}
    controls = create_literal_df(
        spark, control_by_group.items(), "exp_group int, control int"
    )
    ctrs = units.groupBy(col("exp_group").alias("control")).agg(
        metrics.pooled_ctr().alias("k")
    )
    # Safe to broadcast: at most one row per group listed in pairs.
    baselines = broadcast(controls.join(ctrs, "control"))
    return (
        with_group_metrics(units)
        .join(baselines, "exp_group", "left")
        .select(
            *_UNIT,
            "group_views",
            "group_likes",
            snap_to_zero("linearized_own").alias("linearized_own"),
            snap_to_zero(metrics.linearized_likes("k")).alias("linearized_control"),
        )
    )


def user_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    buckets: int = BUCKETS,
    id_bytes: int = 8,
) -> DataFrame:
    """Return each feed user's hash bucket, for reconciling bucketed results with another system."""
    users = read_feed(spark, data_dir, period).select("user_id").distinct()
    return users.withColumn("bucket", hash_bucket("user_id", buckets, id_bytes))


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Compute pooled CTR per group and user hash bucket."""
    return aggregate_by_bucket(
        build_units(read_feed(spark, data_dir, period)), ["exp_group"], buckets
    )


def metric_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    bins: int | None = None,
) -> DataFrame:
    """Compute histograms of raw CTR, smoothed CTR and linearized likes; both groups share bins."""
    units = with_group_metrics(read_arm_units(spark, data_dir, period, groups))
    units = units.withColumnRenamed("linearized_own", "linearized")
    values = unpivot_metrics(units, ["exp_group"], ["ctr", "smoothed", "linearized"])
    return compute_histogram(values, ["metric"], ["exp_group"], bins).withColumnRenamed(
        "count", "users"
    )


def activity_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    bins: int | None = None,
) -> DataFrame:
    """Compute histograms of views and likes per user; all groups share bins."""
    units = materialize(build_units(read_feed(spark, data_dir, period)))
    values = unpivot_metrics(units, ["exp_group"], FEED_MEASURES)
    bin_counts = compute_histogram(
        values, ["metric"], ["exp_group"], bins, whole_numbers=True
    )
    return bin_counts.withColumnRenamed("count", "users")


def approx_ctr_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    percents: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of user CTR per day and group to show distribution shifts.

    The quantiles come from a bounded-size sketch with a relative rank error of at most 0.1%.
    """
    probabilities = [percent / 100 for percent in percents]
    user_days = (
        read_feed(spark, data_dir, period)
        .filter(col("exp_group").isNotNull())
        .groupBy(event_date("day"), "exp_group", "user_id")
        .agg(*action_counts())
    )
    return (
        viewers(user_days)
        .groupBy("day", "exp_group")
        .agg(
            count("*").alias("users"),
            lit(list(percents)).alias("percent"),
            percentile_approx(ctr(), probabilities, _QUANTILE_ACCURACY).alias("ctr"),
        )
        .select("day", "exp_group", "users", inline(arrays_zip("percent", "ctr")))
        .select("day", "exp_group", "percent", "users", "ctr")
    )
