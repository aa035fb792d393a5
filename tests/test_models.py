"""Test fitted models against local brute-force fits and held-out data."""

import math
from datetime import datetime

import numpy as np
import pytest

from feedlens.models import uplift
from feedlens.plans import modelling
from feedlens.plans.catalog import JOBS
from feedlens.plans.experiment_metrics_sql import USER_CTR
from feedlens.plans.shared_sql import COUNTS, LOGS_CTE
from feedlens.plans.traffic_sql import METRIC_SERIES
from tests.datasets import (
    AA_NOON,
    AB_NOON,
    make_edge_case_tables,
    make_feed_events,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    run_selected_jobs,
    query_duckdb,
    records,
    collect_sorted_rows,
    collect_single_row,
    to_pandas,
)

CUTOFF = datetime(2022, 6, 27)
MODEL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == modelling.__name__
]


def binomial_units(data_dir: str):
    units = query_duckdb(
        data_dir, f"FROM ({USER_CTR}) WHERE views > 0 AND likes <= views"
    )
    return {
        group: (u.views.values, u.likes.values)
        for group, u in units.groupby("exp_group")
    }


@pytest.fixture(scope="module")
def groups_dir(tmp_path_factory):
    """Write groups 1 (beta prior of strength 12) and 2 (bimodal CTR), plus edge-case groups."""
    rng, feed = np.random.default_rng(1), []
    rates = {
        1: rng.beta(3, 9, 500),
        2: rng.choice([0.05, 0.4], 500, p=[0.7, 0.3]),
        3: [0, 0],
        4: [1],
    }
    for group, user_rates in rates.items():
        for user_id, rate in enumerate(user_rates):
            views = 5000 if user_id == 0 else rng.integers(0, 60)
            feed += make_feed_events(
                user_id, views, rng.binomial(views, rate), AB_NOON, exp_group=group
            )
    feed += make_feed_events(-1, 1, 3, AB_NOON, exp_group=5) + make_feed_events(
        -2, 3, 1, AB_NOON, exp_group=None
    )
    return write_tables(tmp_path_factory.mktemp("groups"), feed_actions=feed)


def log_likelihood(strength: float, views: np.ndarray, likes: np.ndarray) -> float:
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a = strength * likes.sum() / views.sum()
    b = strength - a
    return sum(
        log_beta(k + a, n - k + b) - log_beta(a, b) for n, k in zip(views, likes)
    )


def test_smoothing_strength_maximizes_likelihood(spark, groups_dir):
    fits = {
        r["exp_group"]: r
        for r in records(modelling.smoothing_prior_fit(spark, groups_dir))
    }
    units = binomial_units(groups_dir)
    assert {g: fit["users"] for g, fit in fits.items()} == {
        g: len(u[0]) for g, u in units.items()
    }
    for group in (1, 2):
        fitted_loglik = log_likelihood(fits[group]["alpha"], *units[group])
        assert fits[group]["log_likelihood"] == pytest.approx(fitted_loglik, rel=1e-9)
        max_loglik = max(
            log_likelihood(s, *units[group]) for s in np.geomspace(0.1, 1000, 1000)
        )
        assert fitted_loglik >= max_loglik - 1e-9 * abs(max_loglik)
    assert fits[1]["alpha"] == pytest.approx(12, rel=0.25)
    assert fits[3]["alpha"] is None and fits[4]["log_likelihood"] is None


def test_mixture_fit_matches_per_user_em(spark, groups_dir):
    expected = []
    for group, (views, likes) in binomial_units(groups_dir).items():
        weights, rates = np.array([0.5, 0.5]), np.array([0.1, 0.3])
        for _ in range(30):
            with np.errstate(divide="ignore"):
                log_density = np.log(weights) + np.outer(likes, np.log(rates))
            log_density += np.outer(views - likes, np.log1p(-rates))
            posterior = np.exp(log_density - np.logaddexp(*log_density.T)[:, None])
            weights, weighted_views = posterior.mean(axis=0), views @ posterior
            rates = np.divide(
                likes @ posterior, weighted_views, out=rates, where=weighted_views > 0
            ).clip(1e-6, 1 - 1e-6)
        expected += [(group, k + 1, len(views), weights[k], rates[k]) for k in range(2)]
    fit_df = modelling.ctr_mixture_fit(spark, groups_dir)
    assert_rows_equal(collect_sorted_rows(fit_df), expected, 1e-9)
    bimodal_components = collect_sorted_rows(
        fit_df.where("exp_group = 2"), "rate", "weight"
    )
    assert_rows_equal(bimodal_components, [(0.05, 0.7), (0.4, 0.3)], 0.06)


def test_like_rate_model_beats_smoothing_baseline_on_holdout(
    spark, large_sample_dir, output
):
    predictions = to_pandas(
        modelling.like_rate_model(spark, large_sample_dir, output=output)
    )
    sql = f"WITH {LOGS_CTE} SELECT user_id, time < '{CUTOFF}' AS past, {COUNTS} FROM feed GROUP BY ALL"
    counts = query_duckdb(large_sample_dir, sql).set_index("user_id").sort_index()
    train, holdout = counts[counts.past], counts[~counts.past & (counts.views > 0)]
    pooled_ctr, predictions = (
        train.likes.sum() / train.views.sum(),
        predictions.set_index("user_id").sort_index(),
    )
    train = train[["views", "likes"]].reindex(holdout.index, fill_value=0)
    assert predictions[["views", "likes"]].equals(holdout[["views", "likes"]])
    assert (
        predictions.has_history.equals(train.views > 0)
        and predictions.predicted_ctr.between(0, 1).all()
    )

    model_mse, baseline_mse = (
        np.average(
            (prediction - holdout.likes / holdout.views) ** 2, weights=holdout.views
        )
        for prediction in (
            predictions.predicted_ctr,
            (train.likes + 5 * pooled_ctr) / (train.views + 5),
        )
    )
    assert model_mse < baseline_mse
    stored_errors = collect_sorted_rows(
        spark.read.parquet(f"{output}/like_rate_errors")
    )
    assert_rows_equal(stored_errors, [(len(holdout), model_mse, baseline_mse)])


def test_holdout_events_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    feed = make_edge_case_tables(seed=1)["feed_actions"]
    holdout_likes = [{**row, "action": "like"} for row in feed if row["time"] >= CUTOFF]
    modified_dir = write_tables(tmp_path, feed_actions=feed + holdout_likes)
    original, modified = (
        collect_sorted_rows(
            modelling.like_rate_model(spark, data_dir), "user_id", "predicted_ctr"
        )
        for data_dir in (awkward_dir, modified_dir)
    )
    assert original == modified and all(0 <= ctr <= 1 for _, ctr in original)


def test_uplift_model_detects_positive_and_negative_treatment_effects(
    spark, tmp_path, output
):
    rng = np.random.default_rng(2)
    feed = []
    effects = {"iOS": 0.1, "Android": -0.1}
    for user_id in range(1500):
        os = list(effects)[user_id % 2]
        group = user_id % 3
        age = [None, 20, 999, 45, 60][user_id % 5]
        for event_time, rate in (
            (AA_NOON, 0.25),
            (AB_NOON, 0.25 + effects[os] * (group == 2)),
        ):
            views = rng.integers(0, 30)
            likes = rng.binomial(views, rate)
            feed += make_feed_events(
                user_id, views, likes, event_time, os=os, age=age, exp_group=group
            )
    data_dir = write_tables(tmp_path, feed_actions=feed)
    users = to_pandas(modelling.uplift_model(spark, data_dir, output=output))
    users["is_promising"] = users.predicted_uplift > 0
    assert (users.is_promising == (users.user_id % 2 == 0)).mean() > 0.99
    validation_df = spark.read.parquet(f"{output}/uplift_validation")
    predicted = collect_sorted_rows(validation_df, "is_promising", "predicted_uplift")
    assert_rows_equal(predicted, [(False, -0.1), (True, 0.1)], 0.05)
    holdout = users[users.is_held_out].merge(
        query_duckdb(data_dir, USER_CTR), on="user_id"
    )
    means = holdout.pivot_table("ctr", "is_promising", "arm")
    observed = collect_sorted_rows(validation_df, "is_promising", "observed_uplift")
    assert_rows_equal(observed, list((means.b - means.a).items()))
    assert observed[0][1] < 0 < observed[1][1]
    is_significant = users.observed_uplift.abs() > 2 * users.standard_error
    assert is_significant.any() and (users.roll_out.notna() == is_significant).all()
    assert (users.roll_out == users.is_promising)[is_significant].all()


@pytest.mark.parametrize(
    "truth, advice", [(1, ["hold_back", "roll_out"]), (-1, ["undecided", "undecided"])]
)
def test_recommendation_requires_holdout_to_confirm_prediction(spark, truth, advice):
    scored_df = spark.range(400).selectExpr(
        "true AS is_held_out",
        "if(id % 2 = 0, 'a', 'b') AS arm",
        "if(id < 200, -0.1D, 0.1D) AS predicted_uplift",
        f"id % 7 / 10 + if(arm = 'b', {truth} * predicted_uplift, 0) AS outcome",
    )
    recommendations_df = uplift.with_recommendation(
        scored_df, uplift.held_out_uplift(scored_df)
    )
    assert collect_sorted_rows(
        recommendations_df.select("predicted_uplift", "advice").distinct()
    ) == [*zip((-0.1, 0.1), advice)]


def test_zero_treatment_effect_gives_no_recommendation(spark, tmp_path):
    rng, feed = np.random.default_rng(3), []
    for user_id in range(1500):
        for event_time in (AA_NOON, AB_NOON):
            attributes = {
                "os": ["iOS", "Android"][user_id % 2],
                "exp_group": user_id % 3,
            }
            feed += make_feed_events(
                user_id, 10, rng.binomial(10, 0.25), event_time, **attributes
            )
    users_df = modelling.uplift_model(spark, write_tables(tmp_path, feed_actions=feed))
    assert set(collect_sorted_rows(users_df, "roll_out", "advice")) == {
        (None, "undecided")
    }


def test_forecast_beats_time_of_day_mean_baseline(spark, large_sample_dir, output):
    forecast = to_pandas(
        modelling.slot_forecast(spark, large_sample_dir, output=output)
    )
    series = query_duckdb(
        large_sample_dir, f"FROM ({METRIC_SERIES}) WHERE slot >= '2022-06-04'"
    )
    series = (
        series.pivot(index="slot", columns="metric", values="value")
        .asfreq("15min")
        .fillna(0)
    )
    train = series[series.index < CUTOFF]
    baseline = train.groupby(train.index.time).mean()
    assert forecast.groupby("metric").size().to_dict() == dict.fromkeys(
        series.columns, 672
    )
    for metric, week in forecast.groupby("metric"):
        assert list(week.value) == list(series[metric].reindex(week.slot, fill_value=0))
        mae = (week.value - week.expected).abs().mean()
        assert (
            mae < (week.value - baseline[metric][week.slot.dt.time].values).abs().mean()
        )
        assert (
            week.expected.between(week.down, week.up).all() and (week.down >= 0).all()
        )
        assert week.value.between(week.down, week.up).mean() > 0.88
        assert (week.up - week.down).mean() < 4 * train[metric].std()
        quality_df = spark.read.parquet(f"{output}/forecast_quality").where(
            f"metric = '{metric}'"
        )
        assert collect_single_row(quality_df)["mean_absolute_error"] == pytest.approx(
            mae
        )


@pytest.fixture(scope="module")
def without_events(request, spark, empty_dir):
    return run_selected_jobs(
        request, lambda job: collect_sorted_rows(JOBS[job](spark, empty_dir))
    )


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_logs_return_no_fit_and_zero_forecast(without_events, job):
    values = {row[2:] for row in without_events[job].result()}
    assert values == ({(0, 0, 0, 0)} if job == "slot_forecast" else set())
