"""Statistical tests implemented as aggregations, so any number of comparisons run in one pass.

Two-sample tests take rows with an ``arm`` and a value, ignore null values and return one row per
comparison, keyed by ``by``. Undefined results are null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    nvl,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from feedlens.functions.distributions import (
    chi_square_p,
    normal_quantile,
    normal_two_sided_p,
    student_two_sided_p,
)
from feedlens.functions.metrics import sum_where, snap_to_zero
from feedlens.lineage import materialize
from feedlens.operators.joins import lookup
from feedlens.operators.ordering import (
    cumulative_counts,
    magnitude_block,
    with_running_aggregate,
)
from feedlens.operators.units import ARMS, in_arm, with_arm_metrics

WELCH_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b", "t", "p_value")


def _moments(value: Column, suffix: str = "") -> list[Column]:
    # Merging partial variances of a constant leaves rounding error that would look like real variance.
    has_variance = (F.min(value) < F.max(value)).cast("double")
    return [
        count(value).alias(f"n{suffix}"),
        avg(value).alias(f"mean{suffix}"),
        (var_samp(value) * has_variance).alias(f"var{suffix}"),
    ]


def with_welch_test(moments: DataFrame) -> DataFrame:
    """Add ``t``, ``dof`` and ``p_value`` to rows with both arms' ``n``, ``mean`` and ``var``."""
    n_a, n_b = col("n_a"), col("n_b")
    se_sq_a = try_divide("var_a", n_a)
    se_sq_b = try_divide("var_b", n_b)
    t = try_divide(col("mean_a") - col("mean_b"), sqrt(se_sq_a + se_sq_b))
    dof_denominator = try_divide(se_sq_a**2, n_a - 1) + try_divide(se_sq_b**2, n_b - 1)
    dof = try_divide((se_sq_a + se_sq_b) ** 2, dof_denominator)
    return (
        moments.withColumns(
            {f"mean_{arm}": snap_to_zero(f"mean_{arm}") for arm in ARMS}
        )
        .withColumns({"t": snap_to_zero(t), "dof": dof})
        .withColumn("p_value", student_two_sided_p("t", "dof"))
    )


def welch_test(
    df: DataFrame, value: str, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Run Welch's two-sided t-test (unequal variances) on arm a minus arm b.

    Returns each arm's ``n``, ``mean`` and ``var``, plus ``t``, ``dof`` and ``p_value``. The last three
    are null if an arm has fewer than two values or both are constant. ``also`` adds extra aggregates.
    """
    moments = [
        m for arm in ARMS for m in _moments(when(in_arm(arm), col(value)), f"_{arm}")
    ]
    return with_welch_test(df.groupBy(*by).agg(*moments, *also))


def welch_test_from_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test by merging partial summary statistics.

    Each row has the ``count``, ``mean``, sample variance ``var``, ``min`` and ``max`` of part of a sample.
    """

    def merge_moments(arm: str) -> list[Column]:
        def aggregate_arm(
            agg_func: Callable[[Column], Column], value: Column
        ) -> Column:
            return agg_func(when(in_arm(arm), value))

        n, total, weighted_sq = (
            aggregate_arm(F.sum, col("count") * col("mean") ** k) for k in range(3)
        )
        ss_within = aggregate_arm(F.sum, (col("count") - 1) * zeroifnull("var"))
        ss_between = greatest(weighted_sq - total**2 / n, lit(0.0))
        has_variance = (
            aggregate_arm(F.min, col("min")) < aggregate_arm(F.max, col("max"))
        ).cast("double")
        return [
            n.cast("long").alias(f"n_{arm}"),
            (total / n).alias(f"mean_{arm}"),
            (try_divide(ss_within + ss_between, n - 1) * has_variance).alias(
                f"var_{arm}"
            ),
        ]

    return with_welch_test(
        summaries.groupBy(*by).agg(*merge_moments("a"), *merge_moments("b"))
    )


def pairwise_welch_test(df: DataFrame, value: str) -> DataFrame:
    """Run Welch's t-test on every ``exp_group`` pair (a < b), using one summary per group."""
    summaries = (
        df.filter(col(value).isNotNull())
        .groupBy(col("exp_group").alias("group"))
        .agg(*_moments(col(value)))
    )
    remaining_groups = F.slice("groups", col("offset") + 2, size("groups"))
    pairs = (
        summaries.agg(sort_array(collect_list(struct("*"))).alias("groups"))
        .select("groups", posexplode("groups").alias("offset", "a"))
        .select("a", explode(remaining_groups).alias("b"))
    )
    arm_cols = [
        col(arm)[name].alias(f"{name}_{arm}")
        for name in summaries.columns
        for arm in ARMS
    ]
    return with_welch_test(pairs.select(*arm_cols))


def pooled_ctr_test(units: DataFrame, by: Sequence[str], level: float) -> DataFrame:
    """Compute a delta-method z-test and confidence interval for arm b's pooled CTR minus arm a's.

    A user's views aren't independent, so the variance is estimated from per-user linearized likes
    (Deng et al., 2018). The bootstrap converges to this result for large arms. Units are read twice.
    """

    def estimate_ctr_variance(arm: str) -> Column:
        n, _, variance = _moments(when(in_arm(arm), snap_to_zero("linearized_own")))
        return try_divide(n * variance, sum_where("views", in_arm(arm)) ** 2)

    difference = col("ctr_b") - col("ctr_a")
    std_error = col("standard_error")
    margin = normal_quantile(1 - level / 2) * std_error
    return (
        with_arm_metrics(units, by)
        .groupBy(*by)
        .agg(
            *(count_if(in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
            *(F.max(f"ctr_{arm}").alias(f"ctr_{arm}") for arm in ARMS),
            sqrt(estimate_ctr_variance("a") + estimate_ctr_variance("b")).alias(
                "standard_error"
            ),
        )
        .withColumns(
            {
                "difference": difference,
                "ci_low": difference - margin,
                "ci_high": difference + margin,
                "p_value": normal_two_sided_p(try_divide(F.abs(difference), std_error)),
            }
        )
    )


def with_detectable_effect(tests: DataFrame, level: float, power: float) -> DataFrame:
    """Add the minimum detectable effect (MDE) at the given level and power to Welch test results."""
    std_error = sqrt(try_divide("var_a", "n_a") + try_divide("var_b", "n_b"))
    mde = (normal_quantile(1 - level / 2) + normal_quantile(power)) * std_error
    return tests.withColumns(
        {"effect": mde, "relative_effect": try_divide(mde, "mean_a")}
    )


def interim_significance_level(look: Column, num_looks: int, level: float) -> Column:
    """Return the p-value threshold for interim analysis ``look`` out of ``num_looks``.

    The thresholds sum to ``level``, which bounds the type I error under any dependence between looks.
    They follow a cubic alpha-spending function (Kim and DeMets, 1987), which reserves most of the
    alpha for the final looks.
    """
    return level * (look**3 - (look - 1) ** 3) / num_looks**3


def _pair_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count the cross-arm pairs where a > b and where a == b, without a cross join."""
    counts = cumulative_counts(
        df.select(*by, "arm", col(value).alias("value")),
        by,
        **{arm: count_if(in_arm(arm)) for arm in ARMS},
    )
    # Cast to double because products of counts can overflow 64-bit integers.
    count_a = col("a").cast("double")
    tie_size = (col("a") + col("b")).cast("double")
    return counts.groupBy(*by).agg(
        *(nvl(F.sum(arm), lit(0)).alias(f"n_{arm}") for arm in ARMS),
        nullif(F.sum(count_a) * F.sum("b"), lit(0.0)).alias("pairs"),
        F.sum(count_a * col("b_before")).alias("greater"),
        F.sum(count_a * col("b")).alias("equal"),
        F.sum(tie_size**3 - tie_size).alias("tie_term"),
        count("*").alias("distinct_values"),
    )


def mann_whitney_test(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Run a two-sided Mann-Whitney U test, returning ``u`` for arm a, ``z`` and ``p_value``.

    The normal approximation, with tie and continuity corrections, is used at every sample size.
    """
    num_pairs = col("pairs")
    n = (col("n_a") + col("n_b")).cast("double")
    variance = num_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    z = try_divide(F.abs(col("u") - num_pairs / 2) - 0.5, sqrt(variance))
    return (
        _pair_counts(df, value, by)
        .withColumn("u", when(num_pairs > 0, col("greater") + col("equal") / 2))
        .withColumn("z", when(col("distinct_values") > 1, z))
        .select(*by, "n_a", "n_b", "u", "z", normal_two_sided_p("z").alias("p_value"))
    )


def probability_of_superiority(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact percentages of cross-arm pairs where a > b, a == b and a < b."""
    counts = _pair_counts(df, value, by).withColumn(
        "less", col("pairs") - col("greater") - col("equal")
    )
    pct_cols = [
        (100 * col(name) / col("pairs")).alias(f"{name}_pct")
        for name in ("greater", "equal", "less")
    ]
    return counts.select(*by, "n_a", "n_b", *pct_cols)


def with_q_values(tests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` within each family of tests, keyed by ``by``."""
    tests = materialize(tests)
    p, scaled_p = col("value"), col("scaled")
    rank = col("tests_before") + col("tests")
    ranked_df = cumulative_counts(
        tests.select(*by, col("p_value").alias("value")), by, tests=count("*")
    ).select(*by, p, (p * col("tests_overall") / rank).alias("scaled"))
    adjusted_df = with_running_aggregate(
        materialize(ranked_df),
        F.min,
        {"least": scaled_p},
        by=by,
        order=[-p],
        block=magnitude_block(-p),
    ).select(*by, p.alias("p_value"), least(scaled_p, "least_before").alias("q_value"))
    return tests.join(lookup(adjusted_df), [*by, "p_value"], "left").select(
        *tests.columns, "q_value"
    )


def sample_ratio_mismatch_test(sizes: DataFrame) -> DataFrame:
    """Test ``users_a`` and ``users_b`` against a 50/50 split, adding ``chi2`` and ``p_value``."""
    a, b = col("users_a"), col("users_b")
    chi2_df = sizes.withColumn("chi2", try_divide((a - b) ** 2, a + b))
    return chi2_df.withColumn("p_value", chi_square_p("chi2", lit(1)))


def independence_test(
    units: DataFrame, by: Sequence[str], group_col: str, category_col: str
) -> DataFrame:
    """Run Pearson's chi-square test on the group-by-category contingency table.

    Null counts as a category. Empty cells are never materialized, since together they contribute
    exactly their total expected count to the statistic.
    """
    cells = materialize(
        units.groupBy(*by, group_col, category_col).agg(count("*").alias("observed"))
    )
    table_window = Window.partitionBy(*by)
    group_totals = (
        cells.groupBy(*by, group_col)
        .agg(F.sum("observed").alias("group_size"))
        .withColumn("units", F.sum("group_size").over(table_window))
        .withColumn("group_count", count("*").over(table_window))
    )
    category_share = F.sum("observed").over(
        Window.partitionBy(*by, category_col)
    ) / col("units")
    nonempty_chi2 = F.sum((col("observed") - col("expected")) ** 2 / col("expected"))
    empty_chi2 = F.sum("observed") / col("units") * (col("units") - F.sum("group_size"))
    return (
        cells.join(lookup(group_totals), [*by, group_col])
        .withColumn("expected", category_share * col("group_size"))
        .groupBy(*by, category_col, "units", "group_count")
        .agg((nonempty_chi2 + empty_chi2).alias("deviation"))
        .groupBy(*by, "units", "group_count")
        .agg(
            count("*").alias("category_count"),
            ((col("group_count") - 1) * (count("*") - 1)).alias("dof"),
            snap_to_zero(F.sum("deviation")).alias("chi2"),
        )
        .withColumn("p_value", chi_square_p("chi2", "dof"))
    )
