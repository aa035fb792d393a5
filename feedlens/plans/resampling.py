"""Subsampling and bootstrapping of experiment units. Results are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, percentile

from feedlens.functions.distributions import SIGNIFICANCE_LEVEL
from feedlens.lineage import materialize
from feedlens.operators.frames import fill_missing_keys
from feedlens.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    PAIR_DRAWS,
    SUBSAMPLE_SIZE,
    SUBSAMPLE_TESTS,
    arm_difference,
    arm_sizes,
    bootstrap_ctr,
    draw_with_replacement,
    rejection_rate,
    subsample_arms,
    subsample_tests,
)
from feedlens.operators.units import (
    EXPERIMENT_KEY,
    summarize_groups,
    label_arms,
    build_units,
    viewers,
)
from feedlens.periods import Period
from feedlens.plans.defaults import AA_GROUPS, AA_WEEK, AB_GROUPS, AB_WEEK, SEED
from feedlens.plans.inputs import read_arm_units, read_experiment_units
from feedlens.sources.tables import read_feed, read_table


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    draws: int = PAIR_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample viewers from each group independently, with replacement.

    Rows with the same draw number form a random pair.
    """
    units = viewers(read_arm_units(spark, data_dir, period, groups))
    samples = draw_with_replacement(units, ["exp_group"], draws, seed)
    return samples.select("exp_group", "draw", "user_id", "ctr")


def sample_without_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: tuple[int, int] = AA_GROUPS,
    sample_size: int = SUBSAMPLE_SIZE,
    replicates: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Repeatedly subsample each group's viewers, capping sample size at half the smaller group."""
    units = viewers(read_arm_units(spark, data_dir, period, groups))
    samples = subsample_arms(
        units, [], arm_sizes(units, [], sample_size), replicates, seed
    )
    return samples.select("replicate", "exp_group", "position", "user_id", "ctr")


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: tuple[int, int] = AA_GROUPS,
    sample_size: int = SUBSAMPLE_SIZE,
    replicates: int = SUBSAMPLE_TESTS,
    seed: int = SEED,
) -> DataFrame:
    """Run t-tests on random subsamples of A/A groups; an unbiased split gives uniform p-values."""
    units = viewers(read_arm_units(spark, data_dir, period, groups))
    tests = subsample_tests(
        units, "ctr", [], arm_sizes(units, [], sample_size), replicates, seed
    )
    n = col("n_a").cast("int").alias("n")
    return tests.select(
        "replicate", n, "mean_a", "mean_b", "var_a", "var_b", "t", "p_value"
    )


def false_positive_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = SUBSAMPLE_SIZE,
    replicates: int = SUBSAMPLE_TESTS,
    level: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the false positive rate of subsample t-tests for each registered A/A experiment."""
    aa_experiments = read_table(spark, data_dir, "experiments").filter(
        col("kind") == "aa"
    )
    units = materialize(viewers(read_experiment_units(spark, data_dir, aa_experiments)))
    sizes = materialize(arm_sizes(units, EXPERIMENT_KEY, sample_size))
    tests = subsample_tests(units, "ctr", EXPERIMENT_KEY, sizes, replicates, seed)
    rates = sizes.join(
        rejection_rate(tests, EXPERIMENT_KEY, level), list(EXPERIMENT_KEY), "left"
    )
    return fill_missing_keys(
        rates, aa_experiments.select(*EXPERIMENT_KEY), n_a=0, n_b=0, sample_size=0
    )


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return bootstrap replicates of each group's pooled CTR, resampling users, not events."""
    units = label_arms(build_units(read_feed(spark, data_dir, period)), groups)
    rates = bootstrap_ctr(units, ["exp_group"], replicates, seed)
    return rates.select(
        "replicate", "exp_group", "weighted_views", "weighted_likes", "ctr"
    )


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = BOOTSTRAP_REPLICATES,
    level: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Return each experiment's pooled CTR difference with a bootstrap confidence interval.

    The difference is treatment minus control.
    """
    experiments = read_table(spark, data_dir, "experiments")
    units = materialize(read_experiment_units(spark, data_dir, experiments))
    arm_key = [*EXPERIMENT_KEY, "arm"]
    difference = col("difference")
    observed = arm_difference(
        summarize_groups(units, arm_key), "pooled_ctr", EXPERIMENT_KEY
    )
    rates = bootstrap_ctr(units, arm_key, replicates, seed)
    intervals = (
        arm_difference(rates, "ctr", [*EXPERIMENT_KEY, "replicate"])
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            percentile(difference, level / 2).alias("ci_low"),
            percentile(difference, 1 - level / 2).alias("ci_high"),
            avg((difference < 0).cast("double")).alias("negative_share"),
        )
    )
    return observed.filter(difference.isNotNull()).join(intervals, list(EXPERIMENT_KEY))
