"""Significance tests that compare the arms of an experiment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, least, lit, when

from feedlens.functions.distributions import SIGNIFICANCE_LEVEL, is_significant
from feedlens.functions.hashing import BUCKETS
from feedlens.functions.metrics import pooled_ctr
from feedlens.functions.times import utc_date
from feedlens.lineage import materialize
from feedlens.operators.frames import (
    unpivot_metrics,
    fill_missing_keys,
    create_literal_df,
)
from feedlens.operators.joins import lookup
from feedlens.operators.significance import (
    WELCH_COLUMNS,
    interim_significance_level,
    mann_whitney_test,
    pooled_ctr_test,
    probability_of_superiority,
    welch_test,
    pairwise_welch_test,
    with_detectable_effect,
    with_q_values,
)
from feedlens.operators.units import (
    ARMS,
    EXPERIMENT_KEY,
    aggregate_by_bucket,
    build_cumulative_units,
    in_arm,
    last_day,
    build_cuped_units,
    get_experiments_period,
    build_segment_units,
    label_arms,
    build_units,
    with_arm_metrics,
)
from feedlens.operators.user_days import aggregate_message_user_periods
from feedlens.periods import Period, date_literal
from feedlens.plans.defaults import AA_GROUPS, AA_WEEK, AB_GROUPS, AB_WEEK
from feedlens.plans.inputs import read_experiment_units
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.schemas import ATTRIBUTES
from feedlens.sources.tables import read_feed, read_messages, read_table

SCORECARD_METRICS = ("views", "likes", "ctr", "smoothed", "linearized")
GUARDRAIL_METRICS = ("messages_sent", "users_sent", "messages_received")


def _fill_missing_tests(
    experiments: DataFrame, tests: DataFrame, metrics: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per experiment and metric, with zero sample sizes where there is no data."""
    keys = experiments.select(*EXPERIMENT_KEY)
    if metrics:
        keys = keys.withColumn("metric", explode(lit(list(metrics))))
    return fill_missing_keys(tests, keys, n_a=0, n_b=0)


def _welch_per_metric(
    experiments: DataFrame, units: DataFrame, metrics: tuple[str, ...]
) -> DataFrame:
    key_cols = [*EXPERIMENT_KEY, "metric"]
    tests = welch_test(
        unpivot_metrics(units, [*EXPERIMENT_KEY, "arm"], metrics), "value", key_cols
    )
    return _fill_missing_tests(
        experiments, tests.select(*key_cols, *WELCH_COLUMNS), metrics
    )


def _get_last_observed_day(feed: DataFrame) -> date:
    """Return the latest event date, capping event time at ingestion time to handle clock skew."""
    return (
        feed.agg(utc_date(F.max(least("time", "ingested_at")))).first()[0] or date.min
    )


def welch_ttest(
    spark: SparkSession, data_dir: str, *, period: Period = AB_WEEK
) -> DataFrame:
    """Run Welch's t-test on per-user CTR for every pair of groups."""
    return pairwise_welch_test(build_units(read_feed(spark, data_dir, period)), "ctr")


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on per-user CTR for each experiment.

    The test can detect distribution shifts that a comparison of means would miss.
    """
    experiments = read_table(spark, data_dir, "experiments")
    units = read_experiment_units(spark, data_dir, experiments)
    return _fill_missing_tests(
        experiments, mann_whitney_test(units, "ctr", EXPERIMENT_KEY)
    )


def bucket_tests(
    spark: SparkSession, data_dir: str, *, buckets: int = BUCKETS
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on hash bucket CTR for each experiment."""
    experiments = read_table(spark, data_dir, "experiments")
    units = read_experiment_units(spark, data_dir, experiments)
    bucket_totals = materialize(
        aggregate_by_bucket(units, [*EXPERIMENT_KEY, "arm"], buckets)
    )
    t_tests = welch_test(bucket_totals, "bucket_ctr", EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY, "n_a", "n_b", "t", col("p_value").alias("t_p")
    )
    u_tests = mann_whitney_test(bucket_totals, "bucket_ctr", EXPERIMENT_KEY).select(
        *EXPERIMENT_KEY, "u", col("p_value").alias("u_p")
    )
    return _fill_missing_tests(
        experiments, t_tests.join(u_tests, list(EXPERIMENT_KEY), "left")
    )


def delta_method_test(
    spark: SparkSession, data_dir: str, *, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Estimate each experiment's pooled CTR difference with a delta method confidence interval."""
    experiments = read_table(spark, data_dir, "experiments")
    units = materialize(read_experiment_units(spark, data_dir, experiments))
    return _fill_missing_tests(
        experiments, pooled_ctr_test(units, EXPERIMENT_KEY, level)
    )


def prob_superiority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per experiment, the exact probability that control user CTR exceeds treatment."""
    experiments = read_table(spark, data_dir, "experiments")
    metrics = ("ctr", "smoothed")
    units = materialize(read_experiment_units(spark, data_dir, experiments))
    values = unpivot_metrics(
        with_arm_metrics(units, EXPERIMENT_KEY), [*EXPERIMENT_KEY, "arm"], metrics
    )
    return _fill_missing_tests(
        experiments,
        probability_of_superiority(values, "value", [*EXPERIMENT_KEY, "metric"]),
        metrics,
    )


def experiment_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    level: float = SIGNIFICANCE_LEVEL,
    output: str | None = None,
) -> DataFrame:
    """Test five per-user metrics for all registered experiments and write the scorecard.

    A rerun overwrites each experiment's partition. Partitions of experiments that are no longer
    registered are preserved.
    """
    experiments = read_table(spark, data_dir, "experiments")
    units = materialize(read_experiment_units(spark, data_dir, experiments))
    tests = _welch_per_metric(
        experiments, with_arm_metrics(units, EXPERIMENT_KEY), SCORECARD_METRICS
    )
    results = tests.withColumn("significant", is_significant("p_value", level))
    scorecard = OutputFolder(spark, output).table(
        "scorecard", results.schema, *EXPERIMENT_KEY
    )
    scorecard.replace_partitions(results)
    return scorecard.read()


def messaging_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each feed experiment changed its users' messaging guardrail metrics."""
    experiments = read_table(spark, data_dir, "experiments")
    periods = experiments.select(
        *EXPERIMENT_KEY, "start_date", last_day().alias("end_date")
    )
    messages = read_messages(spark, data_dir, get_experiments_period(experiments))
    message_counts = aggregate_message_user_periods(messages, periods)
    units = (
        read_experiment_units(spark, data_dir, experiments)
        .join(lookup(periods), list(EXPERIMENT_KEY))
        .join(message_counts, ["user_id", "start_date", "end_date"], "left")
        .fillna(0, list(GUARDRAIL_METRICS))
    )
    return _welch_per_metric(experiments, units, GUARDRAIL_METRICS)


def ab_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
) -> DataFrame:
    """Run the CTR test per segment, with q-values to correct for multiple comparisons."""
    segment_cols = ["dimension", "dimension_value"]
    units = label_arms(
        build_segment_units(read_feed(spark, data_dir, period), ATTRIBUTES), groups
    )
    tests = welch_test(units, "ctr", segment_cols).withColumn("metric", lit("ctr"))
    return with_q_values(tests, ["metric"]).select(
        *segment_cols, *WELCH_COLUMNS, "q_value"
    )


def ab_cumulative_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
) -> DataFrame:
    """Run the CTR test on cumulative data for each day. P-values are not corrected for peeking."""
    units = label_arms(
        build_cumulative_units(read_feed(spark, data_dir, period), period.last_day),
        groups,
    )
    pooled_ctr_exprs = [pooled_ctr(in_arm(arm)).alias(f"pooled_{arm}") for arm in ARMS]
    tests = welch_test(units, "ctr", ["through_date"], also=pooled_ctr_exprs)
    date_spine = create_literal_df(
        spark, [(day,) for day in period.days()], "through_date date"
    )
    results = fill_missing_keys(tests, date_spine, n_a=0, n_b=0)
    return results.select("through_date", *WELCH_COLUMNS, "pooled_a", "pooled_b")


def ab_early_stopping(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Flag the days of the planned period on which the CTR test meets its early stopping threshold.

    Stopping at the first p-value below ``level`` would inflate the false positive rate to several
    times that level. Days after the last observed day have a threshold but null results.
    """
    last_observed_day = _get_last_observed_day(read_feed(spark, data_dir, period))
    is_observed = col("through_date") <= date_literal(last_observed_day)
    daily_tests = ab_cumulative_by_day(spark, data_dir, period=period, groups=groups)
    look_number = datediff("through_date", lit(period.first_day)) + 1
    threshold = interim_significance_level(look_number, len(period.days()), level)
    return daily_tests.select(
        "through_date",
        when(is_observed, col("mean_b") - col("mean_a")).alias("difference"),
        when(is_observed, col("p_value")).alias("p_value"),
        threshold.alias("threshold"),
        when(is_observed, is_significant("p_value", threshold)).alias("may_stop"),
    )


def minimum_detectable_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: tuple[int, int] = AA_GROUPS,
    level: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the minimum detectable effect for each test duration in days, using A/A groups.

    Durations that extend past the last observed day are omitted.
    """
    feed = read_feed(spark, data_dir, period)
    units = label_arms(build_cumulative_units(feed, period.last_day), groups)
    units = units.filter(
        col("through_date") <= date_literal(_get_last_observed_day(feed))
    )
    units = units.withColumn(
        "days", datediff("through_date", lit(period.first_day)) + 1
    )
    values = unpivot_metrics(units, ["days", "arm"], ["views", "likes", "ctr"])
    tests = with_detectable_effect(
        welch_test(values, "value", ["metric", "days"]), level, power
    )
    return tests.select(
        "metric", "days", "n_a", "n_b", "mean_a", "effect", "relative_effect"
    )


def ab_pre_period_adjusted(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pre_period: Period = AA_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
) -> DataFrame:
    """Run the CTR test with and without CUPED adjustment, using pre-period CTR as the covariate."""
    feed = read_feed(spark, data_dir, Period(pre_period.start, period.end))
    units, theta = build_cuped_units(feed, groups, period, pre_period)
    metrics = ("raw", "adjusted")
    tests = welch_test(unpivot_metrics(units, ["arm"], metrics), "value", ["metric"])
    keys = create_literal_df(
        spark, [(name, theta) for name in metrics], "metric string, theta double"
    )
    return fill_missing_keys(tests.select("metric", *WELCH_COLUMNS), keys, n_a=0, n_b=0)
