"""End-to-end experiment reports. Each scans the log once, and a rerun overwrites its tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    stddev,
    when,
)

from feedlens.lineage import materialize
from feedlens.operators.frames import (
    unpivot_metrics,
    fill_missing_keys,
    combine_single_rows,
    union_by_name,
)
from feedlens.operators.histograms import compute_histogram
from feedlens.operators.power import simulate_lift_tests
from feedlens.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    PAIR_DRAWS,
    SUBSAMPLE_SIZE,
    SUBSAMPLE_TESTS,
    arm_difference,
    arm_sizes,
    bootstrap_ctr,
    rejection_rate,
    sampled_superiority,
    subsample_arms,
    subsample_tests,
)
from feedlens.operators.significance import WELCH_COLUMNS, mann_whitney_test, welch_test
from feedlens.operators.units import (
    ARMS,
    GROUP_PAIR_KEY,
    unpivot_arms,
    aggregate_by_bucket,
    build_group_pairs,
    in_arm,
    build_units,
    viewers,
    with_arm_metrics,
    with_group_metrics,
)
from feedlens.periods import Period
from feedlens.plans.defaults import (
    AA_GROUPS,
    AA_WEEK,
    AB_GROUPS,
    AB_PAIRS,
    AB_WEEK,
    SEED,
)
from feedlens.plans.inputs import read_arm_units
from feedlens.sinks.tables import OutputFolder
from feedlens.sources.tables import read_feed
from feedlens.threads import run_concurrently

_GROUP = ("exp_group", "arm")
_PER_USER = ("ctr", "smoothed")
_TESTED = (*_PER_USER, "bucket")


def _users(units: DataFrame) -> DataFrame:
    return units.agg(*(count_if(in_arm(arm)).alias(f"users_{arm}") for arm in ARMS))


def _pivot_metrics(
    rows: DataFrame, metrics: tuple[str, ...], **columns: str
) -> DataFrame:
    """Project each metric's values into columns named ``<metric>_<keyword>``."""
    return rows.select(
        *(
            when(col("metric") == metric, col(column)).alias(f"{metric}_{suffix}")
            for suffix, column in columns.items()
            for metric in metrics
        )
    )


def _as_metric(rows: DataFrame, column: str, metric: str) -> DataFrame:
    return rows.withColumnRenamed(column, "value").withColumn("metric", lit(metric))


def _histograms(values: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    return compute_histogram(values, by, series=["exp_group"])


def _save_report(
    folder: OutputFolder,
    name: str,
    summary: DataFrame,
    build_histograms: Callable[[], DataFrame],
) -> DataFrame:
    """Write the summary and histograms concurrently, and return the saved summary."""
    saved_summary, _ = run_concurrently(
        summary.sparkSession,
        lambda: folder.save(f"{name}_summary", summary),
        lambda: folder.save(f"{name}_histograms", build_histograms()),
    )
    return saved_summary


def aa_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: tuple[int, int] = AA_GROUPS,
    sample_size: int = SUBSAMPLE_SIZE,
    replicates: int = SUBSAMPLE_TESTS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Run an A/A test on two untreated groups to validate user randomization.

    With a valid split, the groups are similar in size, the probability of superiority is just
    under 50%, and about 5% of subsample tests are significant. Writes ``aa_summary``,
    ``aa_p_values`` and ``aa_histograms``.
    """
    folder = OutputFolder(spark, output)
    units = read_arm_units(spark, data_dir, period, groups)
    sizes = arm_sizes(viewers(units), [], sample_size)

    def save_subsample_tests() -> DataFrame:
        tests = subsample_tests(viewers(units), "ctr", [], sizes, replicates, seed)
        return folder.save("aa_p_values", tests)

    tests, superiority, ctr_histogram = run_concurrently(
        spark,
        save_subsample_tests,
        lambda: materialize(sampled_superiority(units, "ctr", [], PAIR_DRAWS, seed)),
        lambda: _histograms(unpivot_metrics(units, ["exp_group"], ["ctr"])),
    )

    def build_histograms() -> DataFrame:
        p_values = unpivot_metrics(tests, ["replicate"], ["p_value"])
        return union_by_name(
            ctr_histogram, compute_histogram(p_values, ["metric"], are_few=True)
        )

    summary = combine_single_rows(
        _users(units),
        welch_test(units, "ctr").select("t", "p_value"),
        superiority.toDF("a_greater_pct"),
        sizes.select("sample_size"),
        rejection_rate(tests),
    )
    return _save_report(folder, "aa", summary, build_histograms)


def ab_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    groups: tuple[int, int] = AB_GROUPS,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compare control and treatment on raw, smoothed, bucketed and bootstrapped CTR.

    Per-user CTR is skewed and noisy, so a single t-test can miss an effect that the other methods
    detect. Writes ``ab_summary``, which also includes the t statistics, and ``ab_histograms``.
    """
    units = read_arm_units(spark, data_dir, period, groups)
    smoothed_units = with_group_metrics(units, as_side=broadcast)
    user_metrics, bucket_ctrs, bootstrap_ctrs = run_concurrently(
        spark,
        lambda: materialize(
            unpivot_metrics(smoothed_units, [*_GROUP, "user_id"], _PER_USER)
        ),
        lambda: materialize(
            _as_metric(aggregate_by_bucket(units, _GROUP), "bucket_ctr", "bucket")
        ),
        lambda: materialize(bootstrap_ctr(units, _GROUP, replicates, seed)),
    )
    superiority, u_tests = run_concurrently(
        spark,
        lambda: sampled_superiority(
            user_metrics, "value", ["metric"], PAIR_DRAWS, seed
        ),
        lambda: mann_whitney_test(bucket_ctrs, "value", ["metric"]),
    )
    values = union_by_name(user_metrics, bucket_ctrs)
    t_tests = welch_test(values, "value", ["metric"])
    differences = arm_difference(bootstrap_ctrs, "ctr", ["replicate"])
    differences = _as_metric(differences, "difference", "bootstrap_difference")

    hist_data = union_by_name(
        values, _as_metric(bootstrap_ctrs, "ctr", "bootstrap"), differences
    )
    summary = combine_single_rows(
        _users(units),
        _pivot_metrics(t_tests, _TESTED, welch_t="t", welch_p="p_value"),
        u_tests.select("u", "p_value").toDF("bucket_u", "bucket_u_p"),
        _pivot_metrics(superiority, _PER_USER, greater_pct="greater_pct"),
        differences.agg(avg("value"), stddev("value")).toDF(
            "bootstrap_mean", "bootstrap_sd"
        ),
    )
    saved_summary = _save_report(
        OutputFolder(spark, output), "ab", summary, lambda: _histograms(hist_data)
    )
    return saved_summary.drop(*(f"{metric}_welch_t" for metric in _TESTED))


def linearized_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: tuple[tuple[int, int], ...] = AB_PAIRS,
    output: str | None = None,
) -> DataFrame:
    """Run t-tests on linearized likes for each group pair, using two CTR baselines.

    Use the ``control`` rows for inference. The ``own`` baseline linearizes each arm against its own
    CTR, so its mean is always 0; those rows are included only for comparison. Writes
    ``linearized_summary`` and ``linearized_histograms``.
    """
    folder = OutputFolder(spark, output)
    key_cols = [*GROUP_PAIR_KEY, "baseline"]
    group_pairs = build_group_pairs(spark, pairs)
    group_filter = col("exp_group").isin([group for pair in pairs for group in pair])
    units = build_units(read_feed(spark, data_dir, period).filter(group_filter))
    units = materialize(units.join(broadcast(unpivot_arms(group_pairs)), "exp_group"))
    baselines = {"linearized_own": "own", "linearized": "control"}
    values = unpivot_metrics(
        with_arm_metrics(units, GROUP_PAIR_KEY, as_side=broadcast).withColumnsRenamed(
            baselines
        ),
        [*GROUP_PAIR_KEY, "arm", "exp_group"],
        list(baselines.values()),
    ).withColumnRenamed("metric", "baseline")

    tests = welch_test(values, "value", key_cols).select(*key_cols, *WELCH_COLUMNS)
    expected_keys = group_pairs.withColumn(
        "baseline", explode(lit(list(baselines.values())))
    )
    summary = fill_missing_keys(tests, expected_keys, n_a=0, n_b=0)
    return _save_report(
        folder, "linearized", summary, lambda: _histograms(values, key_cols)
    )


def ab_method_power(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    groups: tuple[int, int] = AA_GROUPS,
    lifts: tuple[int, ...] = (0, 5, 10, 20),
    sample_size: int = SUBSAMPLE_SIZE,
    replicates: int = SUBSAMPLE_TESTS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Estimate the statistical power of tests on raw, smoothed, linearized and bucketed CTR.

    Subsamples two untreated groups and simulates each percentage lift in ``lifts`` on the second
    group's likes. Writes ``power_p_values``, ``power_histograms`` and ``power_summary``.
    """
    folder = OutputFolder(spark, output)
    key_cols = ["method", "lift_pct"]
    units = viewers(read_arm_units(spark, data_dir, period, groups))
    sizes = arm_sizes(units, [], sample_size).filter(col("sample_size") >= 2)
    samples = subsample_arms(units, [], sizes, replicates, seed)
    tests = folder.save("power_p_values", simulate_lift_tests(samples, lifts))
    summary = rejection_rate(tests, [*key_cols, "sample_size"]).toDF(
        *key_cols, "sample_size", "detected_pct"
    )
    p_values = tests.withColumnRenamed("p_value", "value")
    return _save_report(
        folder,
        "power",
        summary,
        lambda: compute_histogram(p_values, key_cols, are_few=True),
    )
