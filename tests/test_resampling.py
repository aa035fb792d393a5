"""Test the statistical properties of resampling jobs, which have no exact expected output."""

import math
import random
from datetime import date
from itertools import combinations, pairwise, product

import numpy as np
import pytest
import xxhash

from feedlens.functions.metrics import ctr
from feedlens.operators.frames import create_literal_df
from feedlens.operators.joins import BROADCAST_LIMIT_SETTING
from feedlens.operators.power import simulate_lift_tests
from feedlens.operators.significance import welch_test
from feedlens.plans import comparisons_sql, experiment_reports, resampling
from feedlens.plans.catalog import JOBS
from tests.datasets import (
    AA_NOON,
    AB_NOON,
    make_feed_events,
    append_file,
    view,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    run_selected_jobs,
    query_duckdb,
    collect_sorted_rows,
    session_with,
    collect_single_row,
    to_pandas,
)

USERS_PER_GROUP = 1200
# Mean CTR by week and group. The treatment in the second week lowers CTR.
RATES = {(AA_NOON, 2): 0.2, (AA_NOON, 3): 0.2, (AB_NOON, 1): 0.2, (AB_NOON, 2): 0.17}
EXPERIMENTS = [
    dict(
        zip(
            ("experiment_id", "kind", "start_date", "end_date", "group_a", "group_b"),
            row,
        )
    )
    for row in [
        (1, "aa", date(2022, 6, 6), date(2022, 6, 12), 2, 3),
        (2, "ab", date(2022, 6, 13), None, 1, 2),
        (3, "aa", date(2022, 6, 6), date(2022, 6, 12), 2, 7),
    ]
]
RANDOM_JOBS = {
    "sample_with_replacement": {"draws": 300},
    "sample_without_replacement": {"replicates": 3},
    "aa_pvalues": {"replicates": 50},
    "false_positive_rate": {"replicates": 200},
    "poisson_bootstrap": {"replicates": 50},
    "bootstrap_difference": {"replicates": 50},
    "aa_report": {"replicates": 200},
    "ab_report": {"replicates": 50},
    "ab_method_power": {"replicates": 20},
}


def counts_of(event_time, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate user IDs, views and likes for a group. The first user has a like but no views."""
    rng = np.random.default_rng([event_time.day, group])
    views = rng.geometric(1 / 12, USERS_PER_GROUP)
    rate = RATES[event_time, group]
    likes = rng.binomial(views, rng.beta(20 * rate, 20 * (1 - rate), USERS_PER_GROUP))
    views[0], likes[0] = 0, 1
    return np.arange(USERS_PER_GROUP) + (group - 2) * 2**40, views, likes


def ctrs_of(event_time, group: int) -> dict[int, float]:
    return {
        user_id: likes / views
        for user_id, views, likes in zip(*counts_of(event_time, group))
        if views
    }


def feed_rows() -> list[dict]:
    rows = [
        view(-5, AB_NOON, exp_group=None),
        view(0, AA_NOON, exp_group=2, action=None),
    ]
    for event_time, group in RATES:
        for user_id, views, likes in zip(*counts_of(event_time, group)):
            rows += make_feed_events(
                int(user_id), views, likes, event_time, exp_group=group
            )
    return rows


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("groups")
    return write_tables(data_dir, feed_actions=feed_rows(), experiments=EXPERIMENTS)


def assert_averages(values, expected: float) -> None:
    standard_error = np.std(values) / math.sqrt(len(values))
    assert np.mean(values) == pytest.approx(expected, abs=5 * standard_error)


def greater_pct(a, b) -> float:
    return 100 * np.greater.outer(list(a), list(b)).mean()


def welch_t(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Welch's t-statistic for each pair of rows, assuming equal sample sizes."""
    diff_variance = (a.var(axis=1, ddof=1) + b.var(axis=1, ddof=1)) / a.shape[1]
    return (a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(diff_variance)


def test_draws_with_replacement_are_uniform_and_independent(spark, data):
    sampled = to_pandas(resampling.sample_with_replacement(spark, data))
    for group in (1, 2):
        population = ctrs_of(AB_NOON, group)
        rows = sampled[sampled.exp_group == group]
        population_size = len(population)
        assert sorted(rows.draw) == list(range(1, 10_001))
        assert rows.ctr.equals(rows.user_id.map(population))
        assert_averages(rows.ctr, np.mean(list(population.values())))
        draw_counts = rows.user_id.value_counts().reindex(population, fill_value=0)
        chi_square = (
            (draw_counts - draw_counts.mean()) ** 2 / draw_counts.mean()
        ).sum()
        assert chi_square == pytest.approx(
            population_size, abs=5 * math.sqrt(2 * population_size)
        )
    pairs = sampled.pivot(index="draw", columns="exp_group", values="user_id")
    assert abs(pairs[1].corr(pairs[2])) < 0.05


def test_subsamples_are_distinct_uniform_and_independent(spark, data):
    sampled = to_pandas(resampling.sample_without_replacement(spark, data))
    for group in (2, 3):
        population = ctrs_of(AA_NOON, group)
        rows = sampled[sampled.exp_group == group]
        keys = sorted(zip(rows.replicate, rows.position))
        assert keys == list(product(range(1, 201), range(1, 501)))
        assert rows.ctr.equals(rows.user_id.map(population))
        samples = rows.groupby("replicate").user_id.apply(set)
        assert set(samples.map(len)) == {500} and set().union(*samples) == set(
            population
        )
        assert_averages(
            [len(a & b) for a, b in pairwise(samples)], 500**2 / len(population)
        )


@pytest.mark.parametrize("units_per_block", [100, 10_000])
def test_subsample_statistics_match_sampling_theory(
    spark, data, units_per_block, monkeypatch
):
    monkeypatch.setattr(
        "feedlens.operators.resampling._UNITS_PER_BLOCK", units_per_block
    )
    results = to_pandas(resampling.aa_pvalues(spark, data))
    assert sorted(results.replicate) == list(range(1, 10_001)) and set(results.n) == {
        500
    }
    for arm, group in (("a", 2), ("b", 3)):
        values = np.array(list(ctrs_of(AA_NOON, group).values()))
        assert_averages(results[f"mean_{arm}"], values.mean())
        assert_averages(results[f"var_{arm}"], values.var(ddof=1))
        standard_error = math.sqrt(values.var(ddof=1) * (1 / 500 - 1 / len(values)))
        assert results[f"mean_{arm}"].std() == pytest.approx(standard_error, rel=0.05)
    t = (results.mean_a - results.mean_b) / np.sqrt(
        (results.var_a + results.var_b) / 500
    )
    assert np.allclose(results.t, t)
    assert np.allclose(
        results.p_value, [math.erfc(abs(x) / math.sqrt(2)) for x in t], atol=1e-3
    )


@pytest.fixture(scope="module")
def simulated_rate():
    """Return the locally simulated false-positive percentage, with a sampling error tolerance."""
    rng, trials = np.random.default_rng(0), 10_000
    arms = [
        np.tile(list(ctrs_of(AA_NOON, group).values()), (trials, 1)) for group in (2, 3)
    ]
    a, b = (rng.permuted(values, axis=1)[:, :500] for values in arms)
    fpr = (abs(welch_t(a, b)) > 1.9623).mean()
    return pytest.approx(100 * fpr, abs=500 * math.sqrt(2 * fpr * (1 - fpr) / trials))


def test_false_positive_rate_matches_simulation(spark, data, simulated_rate):
    viewer_count = USERS_PER_GROUP - 1
    assert collect_sorted_rows(resampling.false_positive_rate(spark, data)) == [
        (1, viewer_count, viewer_count, 500, simulated_rate),
        (3, viewer_count, 0, 0, None),
    ]


def test_every_subset_of_a_small_arm_is_equally_likely(spark, tmp_path):
    feed = [view(user_id, AA_NOON, exp_group=2 + user_id // 5) for user_id in range(10)]
    data = write_tables(tmp_path, feed_actions=feed)
    sampled = to_pandas(
        resampling.sample_without_replacement(spark, data, replicates=3000)
    )
    samples = (
        sampled[sampled.exp_group == 2].groupby("replicate").user_id.apply(frozenset)
    )
    expected = {frozenset(pair): 300 for pair in combinations(range(5), 2)}
    assert samples.value_counts().to_dict() == pytest.approx(expected, abs=80)


def test_bootstrap_variance_matches_per_user_poisson_weights(spark, data):
    replicates = to_pandas(resampling.poisson_bootstrap(spark, data))
    for group in (1, 2):
        _, views, likes = counts_of(AB_NOON, group)
        rows = replicates[replicates.exp_group == group]
        rate = likes.sum() / views.sum()
        assert sorted(rows.replicate) == list(range(1, 2001))
        assert_averages(rows.weighted_views, views.sum())
        assert_averages(rows.weighted_likes, likes.sum())
        assert rows.weighted_views.std() == pytest.approx(
            np.linalg.norm(views), rel=0.1
        )
        residuals = rows.weighted_likes - rate * rows.weighted_views
        assert residuals.std() == pytest.approx(
            np.linalg.norm(likes - rate * views), rel=0.1
        )


def test_bootstrap_confidence_interval_matches_delta_method(spark, data):
    actual = to_pandas(resampling.bootstrap_difference(spark, data)).set_index(
        "experiment_id"
    )
    delta_method = query_duckdb(data, comparisons_sql.DELTA_METHOD_TEST).set_index(
        "experiment_id"
    )
    assert sorted(actual.index) == [1, 2]
    for experiment_id, row in actual.iterrows():
        expected = delta_method.loc[experiment_id]
        standard_error = expected.standard_error
        ci_cols = ["ci_low", "ci_high"]
        assert row.difference == pytest.approx(expected.difference)
        assert list(row[ci_cols]) == pytest.approx(
            list(expected[ci_cols]), abs=0.25 * standard_error
        )
        prob_negative = math.erfc(row.difference / standard_error / math.sqrt(2)) / 2
        assert row.negative_share == pytest.approx(prob_negative, abs=0.05)
    assert actual.ci_high[2] < 0


def test_aa_report(spark, data, output, simulated_rate):
    report = collect_single_row(
        experiment_reports.aa_report(spark, data, output=output)
    )
    a, b = (list(ctrs_of(AA_NOON, group).values()) for group in (2, 3))
    assert (report["users_a"], report["users_b"]) == (USERS_PER_GROUP, USERS_PER_GROUP)
    assert report["t"] == pytest.approx(welch_t(np.array([a]), np.array([b]))[0])
    assert report["a_greater_pct"] == pytest.approx(greater_pct(a, b), abs=2.5)
    assert (report["sample_size"], report["false_positive_pct"]) == (
        500,
        simulated_rate,
    )
    histograms = spark.read.parquet(f"{output}/aa_histograms").groupBy(
        "metric", "exp_group"
    )
    assert collect_sorted_rows(histograms.sum("count")) == [
        ("ctr", 2, len(a)),
        ("ctr", 3, len(b)),
        ("p_value", None, 10_000),
    ]
    p_values = to_pandas(spark.read.parquet(f"{output}/aa_p_values")).p_value
    bins_df = spark.read.parquet(f"{output}/aa_histograms").where("metric = 'p_value'")
    assert bins_df.count() == len(np.histogram_bin_edges(p_values, "fd")) - 1


def test_ab_report(spark, data, output):
    def get_reference_row(sql: str, metric: str | None = None):
        rows = query_duckdb(data, f"SELECT * FROM ({sql}) WHERE experiment_id = 2")
        return rows.set_index("metric").loc[metric] if metric else rows.iloc[0]

    report = collect_single_row(
        experiment_reports.ab_report(spark, data, output=output)
    )
    for metric in ("ctr", "smoothed"):
        scorecard = get_reference_row(comparisons_sql.EXPERIMENT_SCORECARD, metric)
        superiority = get_reference_row(comparisons_sql.PROB_SUPERIORITY, metric)
        assert report[f"{metric}_welch_p"] == pytest.approx(
            scorecard.p_value, rel=1e-6, abs=0
        )
        assert report[f"{metric}_greater_pct"] == pytest.approx(
            superiority.greater_pct, abs=2.5
        )
    buckets, delta_method = map(
        get_reference_row,
        (comparisons_sql.BUCKET_TESTS, comparisons_sql.DELTA_METHOD_TEST),
    )
    bucket_stats = [report[f"bucket_{name}"] for name in ("welch_p", "u", "u_p")]
    assert bucket_stats == pytest.approx(
        [buckets.t_p, buckets.u, buckets.u_p], rel=1e-6, abs=0
    )
    assert [report["bootstrap_mean"], report["bootstrap_sd"]] == pytest.approx(
        [delta_method.difference, delta_method.standard_error],
        abs=0.15 * delta_method.standard_error,
    )
    totals_df = (
        spark.read.parquet(f"{output}/ab_histograms").groupBy("metric").sum("count")
    )
    assert dict(collect_sorted_rows(totals_df)) == {
        "ctr": 2 * (USERS_PER_GROUP - 1),
        "smoothed": 2 * USERS_PER_GROUP,
        "bucket": 100,
        "bootstrap": 4000,
        "bootstrap_difference": 2000,
    }


def test_simulated_lift_p_values_match_welch_test_on_sampled_rows(spark):
    def compute_metrics(views, likes, user_ids, control_ctr) -> dict[str, np.ndarray]:
        buckets = [
            xxhash.xxh64_intdigest(user_id.tobytes()) % 50 for user_id in user_ids
        ]
        bucket_sums = [
            np.bincount(buckets, counts)[np.unique(buckets)]
            for counts in (likes, views)
        ]
        return {
            "ctr": likes / views,
            "smoothed": (likes + 5 * likes.sum() / views.sum()) / (views + 5),
            "linearized": likes - control_ctr * views,
            "bucket": bucket_sums[0] / bucket_sums[1],
        }

    arms = {
        arm: [x[1:80] for x in counts_of(AA_NOON, group)]
        for arm, group in zip("ab", (2, 3))
    }
    sampled = [
        (1, arm, *map(int, unit))
        for arm, columns in arms.items()
        for unit in zip(*columns)
    ]
    sampled += [(2, arm, user_id, 3, 1) for arm in "ab" for user_id in range(7)]
    control_ctr = sum(arms["a"][2]) / sum(arms["a"][1])
    values = [
        (method, lift, arm, float(value))
        for lift in (0, 20)
        for arm, (user_ids, views, likes) in arms.items()
        for scaled_likes in [likes * (1 + lift / 100 * (arm == "b"))]
        for method, metric_values in compute_metrics(
            views, scaled_likes, user_ids, control_ctr
        ).items()
        for value in metric_values
    ]
    values = create_literal_df(
        spark, values, "method string, lift_pct int, arm string, value double"
    )
    expected_df = welch_test(values, "value", ["method", "lift_pct"])

    schema = "replicate int, arm string, user_id long, views long, likes long"
    samples_df = create_literal_df(spark, sampled, schema)
    results = collect_sorted_rows(
        simulate_lift_tests(samples_df.withColumn("ctr", ctr()), (0, 20))
    )
    actual = [
        (method, lift, p) for method, lift, _, replicate, p in results if replicate == 1
    ]
    assert_rows_equal(
        actual, collect_sorted_rows(expected_df, "method", "lift_pct", "p_value")
    )
    assert [row[-1] for row in results if row[3] == 2] == [None] * 8


def test_power_starts_at_false_positive_rate_and_grows_with_lift(
    spark, data, output, simulated_rate
):
    power = to_pandas(experiment_reports.ab_method_power(spark, data, output=output))
    detected_pct = power.pivot(
        index="lift_pct", columns="method", values="detected_pct"
    )
    assert set(power.sample_size) == {500} and detected_pct.ctr[0] == simulated_rate
    assert (detected_pct.loc[20] > detected_pct.loc[10]).all() and (
        detected_pct.loc[20] > 70
    ).all()
    histograms = spark.read.parquet(f"{output}/power_histograms").groupBy(
        "method", "lift_pct"
    )
    assert [row[-1] for row in collect_sorted_rows(histograms.sum("count"))] == [
        10_000
    ] * 16


@pytest.fixture(scope="module")
def both_layouts(request, spark, data, tmp_path_factory):
    rows = feed_rows()
    random.Random(1).shuffle(rows)
    shuffled_dir = write_tables(
        tmp_path_factory.mktemp("scattered"), experiments=EXPERIMENTS
    )
    for part in range(3):
        append_file(shuffled_dir, "feed_actions", rows[part::3])
    other_session = session_with(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            BROADCAST_LIMIT_SETTING: "-1",
        },
    )

    def run_on_both_layouts(job):
        runs = (spark, data), (other_session, shuffled_dir)
        return [
            collect_sorted_rows(JOBS[job](*args, **RANDOM_JOBS[job])) for args in runs
        ]

    return run_selected_jobs(request, run_on_both_layouts)


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_seeded_results_are_independent_of_partitioning(both_layouts, job):
    assert_rows_equal(*both_layouts[job].result())


def test_different_seeds_produce_different_samples(spark, data):
    runs = [
        resampling.poisson_bootstrap(spark, data, replicates=5, seed=seed)
        for seed in (1, 2)
    ]
    assert not set(collect_sorted_rows(runs[0])) & set(collect_sorted_rows(runs[1]))


@pytest.fixture(scope="module")
def without_events(request, spark, empty_dir):
    return run_selected_jobs(
        request, lambda job: collect_sorted_rows(JOBS[job](spark, empty_dir))
    )


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_empty_logs_return_no_samples(without_events, job):
    expected_summaries = {
        "aa_report": [(0, 0, None, None, None, 0, None)],
        "ab_report": [(0, 0, *[None] * 9)],
    }
    assert without_events[job].result() == expected_summaries.get(job, [])
