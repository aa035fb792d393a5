"""Checks for balance and contamination between experiment groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from feedlens.functions.distributions import SIGNIFICANCE_LEVEL, is_significant
from feedlens.operators.assignment import find_crossover_users, message_spillover
from feedlens.operators.contacts import find_contact_clusters, find_mutual_contacts
from feedlens.operators.frames import unpivot_dimensions, fill_missing_keys
from feedlens.operators.profiles import aggregate_max_attributes
from feedlens.operators.significance import (
    sample_ratio_mismatch_test,
    independence_test,
)
from feedlens.operators.units import ARMS, EXPERIMENT_KEY, in_arm
from feedlens.periods import Period
from feedlens.plans.defaults import AA_WEEK
from feedlens.plans.inputs import read_experiment_units
from feedlens.sources.schemas import ATTRIBUTES
from feedlens.sources.tables import read_feed, read_logs, read_messages, read_table


def sample_ratio_check(
    spark: SparkSession, data_dir: str, *, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test each experiment for sample ratio mismatch and count users who appear in both arms."""
    experiments = read_table(spark, data_dir, "experiments")
    sizes = (
        read_experiment_units(spark, data_dir, experiments)
        .groupBy(*EXPERIMENT_KEY, "user_id")
        .agg(*(bool_or(in_arm(arm)).alias(arm) for arm in ARMS))
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            *(count_if(arm).alias(f"users_{arm}") for arm in ARMS),
            count_if(col("a") & col("b")).alias("users_both"),
        )
    )
    sizes = fill_missing_keys(
        sizes, experiments.select(*EXPERIMENT_KEY), users_a=0, users_b=0, users_both=0
    )
    return sample_ratio_mismatch_test(sizes).withColumn(
        "is_mismatch", is_significant("p_value", level)
    )


def split_balance(
    spark: SparkSession, data_dir: str, *, period: Period = AA_WEEK
) -> DataFrame:
    """Test whether each user attribute was balanced across groups before treatment."""
    feed = read_feed(spark, data_dir, period).filter(col("exp_group").isNotNull())
    units = aggregate_max_attributes(feed, ["user_id", "exp_group"], ATTRIBUTES)
    categories = unpivot_dimensions(units, ATTRIBUTES).withColumnRenamed(
        "dimension", "attribute"
    )
    return independence_test(categories, ["attribute"], "exp_group", "dimension_value")


def group_crossover_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who appear in more than one group and therefore contaminate comparisons."""
    return find_crossover_users(read_feed(spark, data_dir))


def group_message_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages within and between groups to measure potential treatment spillover."""
    return message_spillover(*read_logs(spark, data_dir))


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutual contacts, for use in cluster randomization."""
    return find_contact_clusters(find_mutual_contacts(read_messages(spark, data_dir)))
