"""Spark backtest and tuning tests: exact results use brute-force references, the rest use holdout accuracy."""

import os
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col, lit, sequence, struct, transform, when

from hourtide.columns import PANEL_LAYOUT
from hourtide.forecasting.backtest import Backtest
from hourtide.forecasting.pooled import Features, PooledBoosting
from hourtide.functions.metrics import mean_absolute_error, root_mean_squared_error
from hourtide.plans import backtests
from hourtide.queries import cohorts, forecasts, inputs
from hourtide.session import checkpoint, make_run_path
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import read_table
from tests.support import (
    at,
    collect_by_key,
    make_commuter_demand,
    packed,
    rows,
    series_by_sql,
)

SERIES_KEYS = PANEL_LAYOUT.keys
QUICK_SETTINGS = {
    "pooled_forecast": {"n_trees": 10, "max_depth": 4, "learning_rate": 0.2},
    "cluster_forecast": {"n_trees": 10, "max_depth": 4, "learning_rate": 0.2},
    "featured_forecast": {"n_trees": 8, "learning_rate": 0.2},
    "wide_grid_search": {"n_trees": 10, "n_bins": 16},
    "tuned_request_forecasts": {"n_trees": 5, "learning_rate": 0.5, "max_depth": 3},
}


def load_backtestable_series(data_dir):
    return {
        key: splits
        for key, splits in series_by_sql(data_dir).items()
        if len(splits[0]) >= 168 and len(splits[1])
    }


def seasonal_naive_scale(train):
    return np.abs(train[24:] - train[:-24]).mean()


def fit_least_squares(values, window):
    design = np.array(
        [[1, *values[hour - window : hour]] for hour in range(window, len(values))]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design, values[window:])
    return coefficients if rank == window + 1 else None


@cache
def run(spark, name, data_dir):
    """Run a forecast query and return its result and job output, cached for reuse across tests."""
    output = JobOutput(spark, make_run_path(spark, name))
    return (
        getattr(forecasts, name)(
            spark, data_dir, output.path, **QUICK_SETTINGS.get(name, {})
        ),
        output,
    )


def by_series(df, keys=SERIES_KEYS):
    grouped = defaultdict(list)
    for row in df.orderBy("transit_timestamp").collect():
        grouped[tuple(row[key] for key in keys)].append(row)
    return grouped


@pytest.fixture(scope="module")
def network(spark):
    demand = {
        str(seed): make_commuter_demand(400, seed, size=40 * seed)
        for seed in range(1, 5)
    }
    return packed(
        spark, {**demand, "constant": [7] * 400, "short": range(100)}, n_test=48
    )


def test_linear_forecasts_match_reference_recursion(spark, data_dir):
    result_df, output = run(spark, "recursive_linear_forecast", data_dir)
    actual = by_series(result_df)
    excluded = collect_by_key(output.read("left_out"), *SERIES_KEYS)
    assert actual.keys() ^ excluded.keys() == series_by_sql(data_dir).keys()
    for key, (train, test) in load_backtestable_series(data_dir).items():
        coefficients = fit_least_squares(train, 24)
        values = list(train)
        if coefficients is None:
            assert excluded[key].reason == "no_unique_fit"
            continue
        for _ in test:
            values.append(coefficients @ [1, *values[-24:]])
        np.testing.assert_allclose(
            [row.predicted for row in actual[key]], values[len(train) :], atol=1e-7
        )
        assert all(row.forecast == round(row.predicted) for row in actual[key])


@pytest.mark.parametrize(
    ("name", "limits"),
    [
        ("arima_backtest", {1: 0.5, None: 1.15}),
        ("sarima_backtest", {1: 0.5, None: 1.0}),
        ("boosted_forecast", {24: 1.0}),
        ("tuned_boosted_backtest", {24: 1.0}),
        ("pooled_forecast", {None: 0.9}),
        ("cluster_forecast", {24: 1.0}),
        ("featured_forecast", {None: 0.8}),
        ("additive_seasonal_forecast", {None: 0.8}),
    ],
)
def test_backtests_cover_all_test_hours_and_meet_error_limits_vs_mean_baseline(
    spark, sample_dir, name, limits
):
    result_df, output = run(spark, name, sample_dir)
    actual = by_series(result_df)
    series = load_backtestable_series(sample_dir)
    assert actual.keys() == series.keys()
    model_errors, baseline_errors = [], []
    for key, (train, test) in series.items():
        assert [row.ridership for row in actual[key]] == list(test)
        model_errors.append(
            np.abs([row.forecast for row in actual[key]] - test)
            / seasonal_naive_scale(train)
        )
        baseline_errors.append(
            np.abs(train.mean() - test) / seasonal_naive_scale(train)
        )
        assert all(
            row.error_value == pytest.approx(model_errors[-1].mean())
            for row in actual[key]
        )
    for horizon, limit in limits.items():
        assert np.median(
            [e[:horizon].mean() for e in model_errors]
        ) < limit * np.median([e[:horizon].mean() for e in baseline_errors])
    assert output.read("models").count() == output.read("errors").count() == len(series)
    assert output.read("fits").count() == sum(
        len(train) for train, _ in series.values()
    )


def test_model_comparison_matches_individual_backtests(spark, sample_dir):
    comparison = collect_by_key(
        run(spark, "model_comparison", sample_dir)[0], *SERIES_KEYS
    )
    queries = {
        "naive": "seasonal_naive_backtest",
        "sarima": "sarima_backtest",
        "boosted": "tuned_boosted_backtest",
    }
    for model, query_name in queries.items():
        errors = collect_by_key(
            run(spark, query_name, sample_dir)[1].read("errors"), *SERIES_KEYS
        )
        assert comparison.keys() == errors.keys()
        assert all(
            row[f"{model}_error"] == errors[key].error_value
            for key, row in comparison.items()
        )
    assert all(
        (row.better_model == "boosted") == (row.boosted_error < row.sarima_error)
        for row in comparison.values()
    )


def test_writes_errors_pivoted_by_period(spark, sample_dir):
    first_period_df = run(spark, "sarima_backtest", sample_dir)[1].read(
        "errors_by_period"
    )
    all_periods_df = run(spark, "tuned_boosted_backtest", sample_dir)[1].read(
        "errors_by_period"
    )
    assert all_periods_df.columns[1:4] == [
        "error_value_mar_22",
        "error_value_feb_23",
        "error_value_jan_24",
    ]
    assert (
        first_period_df.count()
        == all_periods_df.filter("in_first_period").count()
        < all_periods_df.count()
    )


def test_model_summary_matches_backtest_models(spark, data_dir):
    summary = collect_by_key(forecasts.model_summary(spark, data_dir), *SERIES_KEYS)
    fits = by_series(run(spark, "arima_backtest", data_dir)[1].read("fits"))
    orders_df = (
        run(spark, "arima_backtest", data_dir)[0]
        .select(*SERIES_KEYS, "p", "q")
        .distinct()
    )
    assert sorted(
        (*key, len(row.ar), len(row.ma)) for key, row in summary.items()
    ) == rows(orders_df)
    for key, (train, _) in load_backtestable_series(data_dir).items():
        assert summary[key].mean_level == pytest.approx(train.mean())
        assert (
            (summary[key].aic is None)
            == (summary[key].sigma2 == 0)
            == (np.ptp(train) == 0)
        )
        residuals = [fit.ridership - fit.predicted for fit in fits[key][24:]]
        assert summary[key].sigma2 == pytest.approx(
            np.square(residuals).mean(), rel=0.25, abs=1e-9
        )
    within_bound = [
        summary[key].sigma2 <= 1.05 * train.var()
        for key, (train, _) in load_backtestable_series(data_dir).items()
    ]
    assert np.mean(within_bound) >= 0.95


@pytest.mark.parametrize("name", ["auto_arima", "auto_sarima"])
def test_differenced_models_fit_better_than_naive_baseline(spark, sample_dir, name):
    errors_df, output = run(spark, name, sample_dir)
    assert (
        collect_by_key(errors_df.dropna(), *SERIES_KEYS).keys()
        == load_backtestable_series(sample_dir).keys()
    )
    lag = 1 if name == "auto_arima" else 24
    fits = by_series(output.read("fits"))
    for key, (train, _) in load_backtestable_series(sample_dir).items():
        residuals = [row.predicted - row.ridership for row in fits[key][48:]]
        assert (
            np.square(residuals).mean()
            < np.square(train[48:] - train[48 - lag : -lag]).mean()
        )


def test_residual_diagnostics_match_ljung_box_for_every_sarima_model(spark, sample_dir):
    fits = by_series(run(spark, "sarima_backtest", sample_dir)[1].read("fits"))
    models = collect_by_key(
        run(spark, "sarima_backtest", sample_dir)[1].read("models"), *SERIES_KEYS
    )
    actual = collect_by_key(
        forecasts.residual_diagnostics(spark, sample_dir), *SERIES_KEYS
    )
    assert actual.keys() == fits.keys()
    for key, row in actual.items():
        z = np.array([fit.ridership - fit.predicted for fit in fits[key][24:]])
        z -= z.mean()
        terms = [
            (z[lag:] @ z[:-lag] / (z @ z)) ** 2 / (len(z) - lag) for lag in range(1, 49)
        ]
        assert row.statistic == pytest.approx(len(z) * (len(z) + 2) * sum(terms))
        dof = 48 - sum(
            models[key][order] for order in ("p", "q", "seasonal_p", "seasonal_q")
        )
        simulated_p_value = (
            np.random.default_rng(0).chisquare(dof, 200_000) > row.statistic
        ).mean()
        assert (row.degrees_of_freedom, row.p_value) == (
            dof,
            pytest.approx(simulated_p_value, abs=0.005),
        )


def test_cohorts_are_tuned_separately_and_compared_with_sample(spark, sample_dir):
    result_df, output = run(spark, "cohort_backtest", sample_dir)
    series = load_backtestable_series(sample_dir)
    actual = by_series(result_df, ("cohort", "station_complex_id"))
    members = rows(
        cohorts.hard_station_cohorts(spark, sample_dir), "cohort", "station_complex_id"
    )
    assert actual.keys() == {
        (cohort, station)
        for cohort, station in members
        if ("Mar 22", station) in series
    }
    assert result_df.select("cohort", "window_length").distinct().count() == 3
    first_steps = [
        (series_rows[0], series["Mar 22", station][0])
        for (_, station), series_rows in actual.items()
    ]
    errors = [
        abs(np.array([row.forecast, y.mean()]) - row.ridership)
        / seasonal_naive_scale(y)
        for row, y in first_steps
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= baseline_error / 2
    assert {"error_value_leisure", "error_value_sample"} < set(
        output.read("errors_by_cohort").columns
    )


@pytest.mark.parametrize(
    ("anchor", "early_anchor"), [((24, 168), ()), ((48, 168), (24,))]
)
def test_pooled_tree_numpy_predictions_match_mllib(
    network, output, anchor, early_anchor
):
    hours_of_day = transform(
        sequence(lit(0), lit(399)), lambda hour: when(hour % 50 != 0, hour % 24)
    )
    series_df = network.filter("station_complex_id = '2'").withColumn(
        "clock", hours_of_day
    )
    features = Features(
        lags=(1, 24),
        anchor=anchor,
        early_anchor=early_anchor,
        means=(24,),
        known=("clock",),
    )
    (result,) = Backtest.run(
        series_df, PooledBoosting(output.path, features=features, n_trees=3)
    ).results.collect()
    with_level_df = series_df.withColumn(
        "model", struct(lit(result.model.level).alias("level"))
    )
    training_df = features.training_rows(with_level_df, SERIES_KEYS)
    scored = GBTRegressionModel.load(result.model.path).transform(training_df).collect()
    sqrt_scaled = np.sqrt(np.array(result.history) / result.model.level) + [
        row.prediction - row.label for row in scored
    ]
    np.testing.assert_allclose(
        result.fitted, sqrt_scaled * abs(sqrt_scaled) * result.model.level, atol=1e-9
    )


def test_falls_back_to_early_anchor_only_until_an_anchor_lag_is_available():
    features = Features(lags=(1,), anchor=(2, 4), early_anchor=(1,))
    lag_windows = np.array(
        [[np.nan] * (4 - n_obs) + [10, 20, 40, 80][:n_obs] for n_obs in range(5)]
    )
    assert features.inputs_and_anchor(lag_windows, np.empty((5, 0)))[1].tolist() == [
        0,
        10,
        10,
        20,
        25,
    ]


def test_featured_forecast_outperforms_seasonal_naive(spark, sample_dir):
    featured_forecasts = by_series(
        run(spark, "featured_forecast", sample_dir)[0]
    ).values()
    naive_errors = [
        np.abs(np.resize(train[-24:], len(test)) - test).mean()
        / seasonal_naive_scale(train)
        for train, test in load_backtestable_series(sample_dir).values()
    ]
    assert np.median(
        [series_rows[0].error_value for series_rows in featured_forecasts]
    ) < np.median(naive_errors)


def test_pooled_model_ignores_zero_weight_hours_in_training(spark, output):
    is_closed = np.random.default_rng(1).random(400) < 0.4
    series_df = packed(spark, {"1": np.where(is_closed, 0, 100)}, n_test=10).withColumn(
        "weights", lit(1.0 - is_closed)
    )
    forecaster = PooledBoosting(
        output.path,
        features=Features(lags=(1,), anchor=(999,)),
        weight="weights",
        n_trees=1,
    )
    assert set(rows(Backtest.run(series_df, forecaster).forecasts(), "forecast")) == {
        (100,)
    }


def refit_and_forecast(forecaster, history, horizon):
    series = {"history": np.array(history, float), "steps": np.arange(1, horizon + 1)}
    return forecaster.extend(
        [{**series, "model": forecaster.fit_models([series])[0]}], horizon
    )[0]


def test_every_series_is_forecast_or_reported_as_excluded(spark, awkward_dir):
    forecast_df, output = run(spark, "forecast_panel", awkward_dir)
    excluded = collect_by_key(output.read("left_out"), *SERIES_KEYS)
    assert (
        excluded
        and by_series(forecast_df).keys() ^ excluded.keys()
        == series_by_sql(awkward_dir).keys()
    )


def test_holdout_ridership_does_not_leak_into_exogenous_models(
    spark, sample_dir, output
):
    facts_df = inputs.facts(spark, sample_dir)
    windows_df = inputs.windows(spark, sample_dir).filter("period_id = 'Mar 22'")
    table_names = ("holidays", "weather_readings", "station_closures")
    holidays_df, *exogenous_dfs = (
        read_table(spark, sample_dir, name) for name in table_names
    )
    is_holdout = (
        col("transit_timestamp")
        >= windows_df.selectExpr("end_date - test_len").first()[0]
    )
    perturbed_df = facts_df.withColumn(
        "ridership", when(is_holdout, 999).otherwise(col("ridership"))
    )
    for run_backtest in [
        lambda df: backtests.run_additive_backtest(df, windows_df, holidays_df, output),
        lambda df: backtests.run_exogenous_backtest(
            df, windows_df, holidays_df, *exogenous_dfs, output, n_trees=2, max_depth=3
        ),
    ]:
        before_df, after_df = (
            run_backtest(df)["forecasts"] for df in (facts_df, perturbed_df)
        )
        assert rows(before_df, "ridership") != rows(after_df, "ridership")
        assert rows(before_df.drop("ridership", "error_value")) == rows(
            after_df.drop("ridership", "error_value")
        )


def test_prediction_intervals_preserve_boosted_forecasts_and_cover_most_hours(
    spark, sample_dir
):
    intervals_df, point_df = (
        run(spark, name, sample_dir)[0]
        for name in ("forecast_intervals", "boosted_forecast")
    )
    assert rows(intervals_df, *point_df.columns[:5]) == rows(
        point_df.drop("error_value")
    )
    assert 0.55 <= np.mean(rows(intervals_df, "covered")) <= 0.9


def test_each_series_uses_model_with_lowest_cross_validation_error(spark, sample_dir):
    model_names = ["naive", "additive", "sarima", "boosted"]
    query_names = [
        "seasonal_naive_backtest",
        "additive_seasonal_forecast",
        "sarima_backtest",
        "boosted_forecast",
    ]
    per_model = [
        by_series(run(spark, name, sample_dir)[1].read("forecasts"))
        for name in query_names
    ]
    actual = by_series(run(spark, "best_model_forecast", sample_dir)[0])
    series = load_backtestable_series(sample_dir)
    assert actual.keys() == series.keys()
    for key, (train, _) in series.items():
        initial_size = (
            min(
                len(history)
                for (period, _), (history, _) in series.items()
                if period == key[0]
            )
            * 7
            // 10
        )
        fold_errors = [
            train[n:] - np.resize(train[n - 24 : n], len(train) - n)
            for n in range(initial_size, len(train), 24)
        ]
        scores = [actual[key][0][f"{name}_mae"] for name in model_names]
        assert scores[0] == pytest.approx(np.abs(np.concatenate(fold_errors)).mean())
        assert actual[key][0].model_name == model_names[np.argmin(scores)]
        assert [row.forecast for row in actual[key]] == [
            row.forecast for row in per_model[np.argmin(scores)][key]
        ]


def test_fit_report_matches_individual_backtests(spark, sample_dir):
    report_df = run(spark, "model_fit_report", sample_dir)[0]
    key_cols = [*SERIES_KEYS, "transit_timestamp"]
    ground_truth = rows(
        forecasts.fit_vs_truth(spark, sample_dir).filter("data_type = 'ground_truth'"),
        *key_cols,
        "ridership",
    )
    for model in ("arima", "sarima", "boosted"):
        output = run(
            spark, f"{model}_backtest".replace("boosted", "tuned_boosted"), sample_dir
        )[1]
        model_df = report_df.filter(col("model_name") == model)
        assert rows(model_df, *key_cols, "ridership") == ground_truth
        predictions = rows(output.read("fits"), *key_cols, "predicted") + rows(
            output.read("forecasts"), *key_cols, "forecast"
        )
        assert set(rows(model_df, *key_cols, "prediction")) <= set(predictions)
