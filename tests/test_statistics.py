"""Check metrics and statistical tests against hand-computed and brute-force results."""

from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    randn,
    when,
)

from feedlens.lineage import materialize
from feedlens.operators import resampling, significance
from feedlens.operators.frames import create_literal_df
from feedlens.operators.histograms import compute_histogram
from feedlens.operators.ordering import exact_quantiles, with_row_index
from feedlens.operators.units import with_arm_metrics
from tests.support import (
    assert_rows_equal,
    records,
    collect_sorted_rows,
    collect_single_row,
)

_VALUES = st.sampled_from([0.0, -0.0, 0.5, 1.0, 1.0000001, 5e-324]) | st.floats(
    -1e9, 1e9
)
_SAMPLES = st.lists(_VALUES, min_size=1, max_size=30)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def make_arms(spark, a, b):
    rows = [("a", value) for value in a] + [("b", value) for value in b]
    return create_literal_df(spark, rows, "arm string, value double")


def select_fields(row: dict, *names: str) -> list:
    return [row[name] for name in names]


def test_smoothed_and_linearized_metrics(spark):
    counts = [
        ("a", 1, 4),
        ("a", 2, 6),
        ("a", 3, 10),
        ("b", 0, 5),
        ("b", 1, 10),
        ("b", 3, 5),
    ]
    units_df = create_literal_df(spark, counts, "arm string, likes long, views long")
    metrics_df = with_arm_metrics(units_df.withColumn("test", lit(1)), ["test"])
    expected = [
        (0.277778, -0.2, -0.2),
        (0.318182, 0.2, 0.2),
        (0.3, 0, 0),
        (0.1, -1, -1.5),
        (0.133333, -1, -2),
        (0.4, 2, 1.5),
    ]
    assert_rows_equal(
        collect_sorted_rows(metrics_df, "smoothed", "linearized_own", "linearized"),
        expected,
        1e-6,
    )


def test_welch_mann_whitney_and_superiority_match_worked_example(spark):
    arms_df = make_arms(spark, [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10])
    welch = collect_single_row(significance.welch_test(arms_df, "value"))
    mann_whitney = collect_single_row(significance.mann_whitney_test(arms_df, "value"))
    superiority = collect_single_row(
        significance.probability_of_superiority(arms_df, "value")
    )
    assert select_fields(welch, "n_a", "t", "dof", "p_value") == pytest.approx(
        [5, -1.897367, 5.882353, 0.107531], abs=1e-6
    )
    assert select_fields(mann_whitney, "u", "z", "p_value") == pytest.approx(
        [5, 1.471196, 0.141238], abs=1e-6
    )
    assert select_fields(superiority, "greater_pct", "equal_pct", "less_pct") == [
        16,
        8,
        76,
    ]


def test_swapping_arms_negates_t_and_preserves_p_value(spark):
    a, b = [0.1, 0.4, 0.2], [0.9, 0.3, 0.5, 0.8]
    original = collect_single_row(
        significance.welch_test(make_arms(spark, a, b), "value")
    )
    swapped = collect_single_row(
        significance.welch_test(make_arms(spark, b, a), "value")
    )
    assert [-original["t"], original["p_value"]] == pytest.approx(
        select_fields(swapped, "t", "p_value")
    )


@pytest.mark.parametrize("a, b", [([], []), ([1], [1, 2]), ([0.1] * 31, [0.7] * 17)])
def test_t_is_null_for_insufficient_samples_or_zero_variance(spark, a, b):
    result = collect_single_row(
        significance.welch_test(make_arms(spark, a, b), "value")
    )
    assert select_fields(result, "t", "dof", "p_value") == [None] * 3


@pytest.mark.parametrize("a", [[0.1, 0.5, 3.0, 0.0, 0.0, 0.2, 0.9], [0.1] * 7])
def test_full_size_subsample_matches_welch_test(spark, monkeypatch, a):
    monkeypatch.setattr(resampling, "_UNITS_PER_BLOCK", 2)
    units_df = make_arms(spark, a, [0.7] * 7).withColumn(
        "user_id", monotonically_increasing_id()
    )
    sizes_df = create_literal_df(
        spark, [(7, 7, 7)], "n_a long, n_b long, sample_size int"
    )
    sampled_df = resampling.subsample_tests(
        materialize(units_df), "value", [], sizes_df, 1, seed=1
    )
    expected_df = significance.welch_test(units_df, "value")
    assert_rows_equal(
        collect_sorted_rows(sampled_df.drop("replicate")),
        collect_sorted_rows(expected_df),
    )


def test_mann_whitney_z_and_p_are_null_when_all_values_tie(spark):
    result = collect_single_row(
        significance.mann_whitney_test(make_arms(spark, [1, 1], [1, 1, 1]), "value")
    )
    assert select_fields(result, "u", "z", "p_value") == [3, None, None]


@few_examples
@given(a=_SAMPLES, b=_SAMPLES)
@example(a=[-0.0, -1e-300, 1e300, -2.0], b=[0.0, 5e-324, -2.0000001])
def test_u_matches_brute_force_pair_count(spark, a, b):
    u = collect_single_row(
        significance.mann_whitney_test(make_arms(spark, a, b), "value")
    )["u"]
    assert u == sum((x > y) + (x == y) / 2 for x, y in product(a, b))


@few_examples
@given(a=_SAMPLES, b=_SAMPLES)
def test_exact_quantiles_match_numpy(spark, a, b):
    quantiles_df = exact_quantiles(
        make_arms(spark, a, b), ["arm"], least=0, q25=0.25, q90=0.9, most=1
    )
    expected = [
        (arm, len(sample), *np.quantile(sample, [0, 0.25, 0.9, 1]))
        for arm, sample in {"a": a, "b": b}.items()
    ]
    assert_rows_equal(collect_sorted_rows(quantiles_df), expected, 1e-6)


def test_row_index_is_contiguous_and_independent_of_input_order(spark):
    df = spark.range(3000).select("id", (col("id") < 10).alias("is_small"))
    indexed_rows = collect_sorted_rows(
        with_row_index(df, ["is_small"], "id"), "is_small", "index", "id"
    )
    assert [index for _, index, _ in indexed_rows] == [*range(2990), *range(10)]
    reordered_df = with_row_index(
        df.orderBy(desc("id")).repartition(3), ["is_small"], "id"
    )
    assert collect_sorted_rows(reordered_df, "is_small", "index", "id") == indexed_rows


def test_q_values_match_worked_example(spark):
    p_values_df = make_arms(spark, [0.01, 0.04, 0.03, 0.03, 0.9, None], [0.02]).toDF(
        "family", "p_value"
    )
    adjusted = collect_sorted_rows(
        significance.with_q_values(p_values_df, ["family"]), "p_value", "q_value"
    )
    expected = [(0.01, 0.05), (0.03, 0.05), (0.03, 0.05), (0.04, 0.05), (0.9, 0.9)]
    assert_rows_equal(adjusted, [*expected, (None, None), (0.02, 0.02)])


def test_chi_square_includes_empty_cells(spark):
    units_df = create_literal_df(
        spark, [(1, 1, "x")] * 3 + [(1, 2, None)] * 5, "t int, g int, c string"
    )
    result = collect_single_row(
        significance.independence_test(units_df, ["t"], "g", "c")
    )
    assert select_fields(result, "dof", "chi2", "p_value") == pytest.approx(
        [1, 8, 0.004678], abs=1e-6
    )


def test_interim_significance_levels_sum_to_overall_alpha(spark):
    looks_df = spark.range(1, 15).select(
        significance.interim_significance_level(col("id"), 14, 0.05).alias("level")
    )
    levels = [row["level"] for row in records(looks_df)]
    assert levels == sorted(levels) and sum(levels) == pytest.approx(0.05)


def test_minimum_detectable_effect_achieves_target_power(spark):
    samples_df = spark.range(1000 * 400, numPartitions=4).select(
        floor(col("id") / 400).alias("trial"),
        when(col("id") % 2 == 0, "a").otherwise("b").alias("arm"),
        randn(1).alias("value"),
    )
    baseline_df = significance.welch_test(samples_df, "value", ["trial"])
    effect = (
        significance.with_detectable_effect(baseline_df, 0.05, 0.8)
        .agg(avg("effect"))
        .first()
    )
    lift = when(col("arm") == "b", effect[0]).otherwise(0)
    treated_df = samples_df.withColumn("value", col("value") + lift)
    result_df = significance.welch_test(treated_df, "value", ["trial"])
    assert result_df.filter("p_value <= 0.05").count() == pytest.approx(800, abs=45)


def test_histogram_edges(spark):
    arms_df = make_arms(spark, [0, 1, 2, 2, 4, None], [7, 7])
    assert collect_sorted_rows(compute_histogram(arms_df, ["arm"], bins=4)) == [
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 1),
        ("a", 3, 2, 3, 2),
        ("a", 4, 3, 4, 1),
        ("b", 1, 7, 7, 2),
    ]


def test_count_histogram_uses_integer_bin_widths(spark):
    arms_df = make_arms(spark, [0, 1, 2, 2], [0, 4, 5, 9])
    assert collect_sorted_rows(
        compute_histogram(arms_df, ["arm"], bins=7, whole_numbers=True)
    ) == [
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 1),
        ("a", 3, 2, 3, 2),
        ("b", 1, 0, 2, 1),
        ("b", 3, 4, 6, 2),
        ("b", 5, 8, 10, 1),
    ]
