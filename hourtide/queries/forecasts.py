"""Backtests of each model across all stations and study windows, and related forecasting jobs.

A series is eligible if it has at least one week of training data and one test hour. Each backtest also
writes its models, fits, forecasts, errors and excluded series (see ``plans.backtests``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourtide.columns import FACT_ROLES, MEASURE, PANEL_LAYOUT, PERIOD, TIME
from hourtide.forecasting.additive import AdditiveSeasonal
from hourtide.forecasting.arima import ARIMA, SARIMA, WARM_UP_HOURS
from hourtide.forecasting.backtest import Backtest
from hourtide.forecasting.base import Forecaster
from hourtide.forecasting.naive import SeasonalNaive
from hourtide.forecasting.recursive import LeastSquares, RecursiveForecaster, Regressor
from hourtide.forecasting.trees import BoostedTrees
from hourtide.forecasting.tuning import (
    BOOSTED,
    LAG_WINDOWS,
    SPACED_FOLDS,
    GridSearch,
    Tuned,
    boosted_search,
    linear_search,
)
from hourtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from hourtide.functions.metrics import DAILY_SCALED_ERROR, Metric, mean_absolute_error
from hourtide.operators import clustering
from hourtide.operators.diagnostics import ljung_box
from hourtide.operators.series import repartition_series, filter_backtestable
from hourtide.operators.shape import ExpandingFolds
from hourtide.operators.stations import tier_sample
from hourtide.operators.tiers import station_tiers
from hourtide.operators.weekly import NamedStations
from hourtide.plans import assessment, backtests, panels, reports, retraining, study
from hourtide.queries import inputs
from hourtide.queries.inputs import PANEL_CTES
from hourtide.session import run_concurrently
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import read_table

COHORT_PERIOD = "Mar 22"
CANDIDATE_MODELS = {
    "naive": SeasonalNaive(),
    "additive": AdditiveSeasonal(),
    "sarima": SARIMA,
    "boosted": BOOSTED,
}
STUDY_MODELS = {"arima": ARIMA, "sarima": SARIMA, "boosted": Tuned(boosted_search())}

NAIVE_CTES = f"""{PANEL_CTES},
hours AS (SELECT *, hour(transit_timestamp) AS hour FROM numbered JOIN testable USING (period_id, station_complex_id)),
last_day AS (
    SELECT period_id, station_complex_id, hour, ridership AS repeated
    FROM hours WHERE t BETWEEN n_train - 23 AND n_train),
naive AS (
    SELECT *, if(test_ind = 0, day_before, repeated) AS predicted
    FROM hours JOIN last_day USING (period_id, station_complex_id, hour))
"""


def _rounded(tables: backtests.Tables) -> DataFrame:
    return tables["forecasts"].drop("predicted")


def seasonal_naive_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forecaster: Forecaster = SeasonalNaive(),
    metric: Metric = DAILY_SCALED_ERROR,
) -> DataFrame:
    """Measure each station's predictability as the scaled error of a forecast that repeats its last training day."""
    job_output = JobOutput.for_job(spark, "seasonal_naive_backtest", output)
    return backtests.run_backtest(
        inputs.series(spark, data_dir), forecaster, job_output, metric=metric
    )["errors"].drop("bias")


SEASONAL_NAIVE_BACKTEST_SQL = f"""
WITH {NAIVE_CTES}
SELECT period_id, station_complex_id, n_train, n_test, avg(abs(predicted - ridership)) AS mae, scale,
    mae / nullif(scale, 0) AS error_value
FROM naive WHERE test_ind = 1 GROUP BY period_id, station_complex_id, n_train, n_test, scale
"""


def fit_vs_truth(
    spark: SparkSession,
    data_dir: str,
    days: int = 14,
    forecaster: Forecaster = SeasonalNaive(),
) -> DataFrame:
    """Return chart-ready actuals and predictions for the test period and the preceding ``days`` days."""
    return assessment.fit_chart(
        Backtest.run(inputs.series(spark, data_dir), forecaster), days
    )


FIT_VS_TRUTH_SQL = f"""
WITH {NAIVE_CTES},
shown AS (
    SELECT *, if(test_ind = 1, 'test', 'train') AS error_type FROM naive
    QUALIFY transit_timestamp::DATE + 14
        >= min(if(test_ind = 1, transit_timestamp::DATE, NULL)) OVER (PARTITION BY period_id))
SELECT period_id, station_complex_id, transit_timestamp, 'ground_truth' AS data_type, error_type,
    ridership::DOUBLE AS ridership
FROM shown
UNION ALL
SELECT period_id, station_complex_id, transit_timestamp, 'prediction', error_type, predicted FROM shown
"""


def forecast_panel(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days past the end of each series by repeating its last week, and write ``outlook``.

    Series shorter than one week have insufficient history and are listed in ``left_out``.
    """
    job_output = JobOutput.for_job(spark, "forecast_panel", output)
    steps = range(1, days * HOURS_PER_DAY + 1)
    return backtests.forecast_ahead(
        inputs.series(spark, data_dir), SeasonalNaive(HOURS_PER_WEEK), steps, job_output
    )


FORECAST_PANEL_SQL = f"""
WITH {PANEL_CTES}
SELECT period_id, station_complex_id, date_diff('hour', last_hour, transit_timestamp) + shift AS step,
    transit_timestamp + to_hours(shift) AS transit_timestamp, ridership AS forecast
FROM panel JOIN spans USING (period_id, station_complex_id), (VALUES (168), (336)) shifts(shift)
WHERE n_train + n_test >= 168 AND date_diff('hour', transit_timestamp, last_hour) < 168
"""


def grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each candidate season length of the seasonal naive forecaster on hourly one-step-ahead folds."""
    search = GridSearch(SeasonalNaive, {"season": (1, *LAG_WINDOWS, HOURS_PER_WEEK)})
    scores_df = backtests.tune_hyperparameters(
        inputs.series(spark, data_dir),
        search,
        JobOutput.for_job(spark, "grid_search", output),
    )
    return scores_df.drop("candidate")


GRID_SEARCH_SQL = f"""
WITH {PANEL_CTES},
folds AS (
    SELECT period_id, station_complex_id, t, ridership, avg(abs(ridership - day_before)) OVER earlier AS fold_scale
    FROM numbered JOIN testable USING (period_id, station_complex_id) WHERE test_ind = 0
    WINDOW earlier AS (
        PARTITION BY period_id, station_complex_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY t > min(n_train) OVER (PARTITION BY period_id) * 7 // 10 AND fold_scale > 0),
tried AS (SELECT *, unnest([1, 2, 4, 6, 8, 10, 24, 36, 48, 168]) AS season FROM folds),
scores AS (
    SELECT f.period_id, season, count(*) AS n_scores, avg(abs(f.ridership - n.ridership) / fold_scale) AS mean_error
    FROM tried f JOIN numbered n
        ON n.period_id = f.period_id AND n.station_complex_id = f.station_complex_id AND n.t = f.t - season
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY mean_error, season) = 1 AS is_best FROM scores
"""


def recursive_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_length: int = HOURS_PER_DAY,
    regressor: Regressor = LeastSquares(),
) -> DataFrame:
    """Forecast each series recursively with a linear regression on its lagged values."""
    job_output = JobOutput.for_job(spark, "recursive_linear_forecast", output)
    tables = backtests.run_backtest(
        inputs.series(spark, data_dir),
        RecursiveForecaster(regressor, window_length),
        job_output,
    )
    return tables["forecasts"].drop("error_value")


def lag_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_lengths: Sequence[int] = LAG_WINDOWS,
    step: int = 1,
    horizon: int = 1,
) -> DataFrame:
    """Score the linear forecaster's lag windows on hourly expanding folds and backtest the best candidates."""
    job_output = JobOutput.for_job(spark, "lag_grid_search", output)
    search = linear_search(window_lengths, ExpandingFolds(step=step, horizon=horizon))
    return backtests.run_tuned_backtest(
        inputs.series(spark, data_dir), search, job_output
    )["candidates"].drop("candidate")


def arima_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the baseline non-seasonal ARMA model on each series, with orders selected by AIC."""
    job_output = JobOutput.for_job(spark, "arima_backtest", output)
    return _rounded(
        backtests.run_backtest(
            inputs.series(spark, data_dir),
            ARIMA,
            job_output,
            carried=["model.p", "model.q"],
        )
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, coefficients and fit statistics of each series' baseline ARMA model."""
    models_df = ARIMA.fit(
        repartition_series(filter_backtestable(inputs.series(spark, data_dir)))
    )
    fields = ("p", "q", "mean_level", "ar", "ma", "sigma2", "aic")
    return models_df.select(
        *PANEL_LAYOUT.keys, "n_train", *[f"model.{name}" for name in fields]
    )


def sarima_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest an ARMA model with 24-hour seasonal terms on each series, with orders selected by AIC."""
    job_output = JobOutput.for_job(spark, "sarima_backtest", output)
    model_order_cols = ["model.p", "model.q", "model.seasonal_p", "model.seasonal_q"]
    tables = backtests.run_backtest(
        inputs.series(spark, data_dir), SARIMA, job_output, carried=model_order_cols
    )
    backtests.publish_errors_by_period(
        tables["errors"], inputs.windows(spark, data_dir), job_output, first_only=True
    )
    return _rounded(tables)


def auto_arima(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-series backtest errors for the baseline model with first-order differencing."""
    job_output = JobOutput.for_job(spark, "auto_arima", output)
    return backtests.run_backtest(
        inputs.series(spark, data_dir), replace(ARIMA, d=1), job_output
    )["errors"]


def auto_sarima(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-series backtest errors for the SARIMA model with 24-hour seasonal differencing."""
    job_output = JobOutput.for_job(spark, "auto_sarima", output)
    return backtests.run_backtest(
        inputs.series(spark, data_dir), replace(SARIMA, seasonal_d=1), job_output
    )["errors"]


def residual_diagnostics(
    spark: SparkSession, data_dir: str, lags: int = 2 * HOURS_PER_DAY
) -> DataFrame:
    """Run the Ljung-Box test for autocorrelation in each series' seasonal ARMA residuals.

    Warm-up residuals are excluded, as they are during fitting. The default 48 lags exceed any model's ``n_terms``.
    """
    n_terms = sum(
        col("model")[order] for order in ("p", "q", "seasonal_p", "seasonal_q")
    ).alias("n_terms")
    residuals_df = Backtest.run(inputs.series(spark, data_dir), SARIMA).residuals(
        n_terms, start_up=WARM_UP_HOURS
    )
    return ljung_box(residuals_df, lags, "n_terms")


def boosted_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a 24-lag boosted-tree model per series, then forecast from the saved models."""
    job_output = JobOutput.for_job(spark, "boosted_forecast", output)
    series_df = inputs.series(spark, data_dir)
    backtests.train_models(series_df, BOOSTED, job_output)
    return _rounded(backtests.backtest_stored_models(series_df, BOOSTED, job_output))


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forecaster: Forecaster = BOOSTED,
    level: float = 0.8,
    step: int = HOURS_PER_DAY,
) -> DataFrame:
    """Return boosted-tree forecasts with prediction intervals from cross-validation errors, for peak-hour staffing."""
    job_output = JobOutput.for_job(spark, "forecast_intervals", output)
    return assessment.banded_backtest(
        inputs.series(spark, data_dir), forecaster, job_output, level, step
    )


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Mapping[str, Forecaster] = CANDIDATE_MODELS,
    metric: Metric = mean_absolute_error,
) -> DataFrame:
    """Select each series' model by cross-validation on its training data; return forecasts and all candidate scores."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("hourly_ridership", "study_windows", "holidays")
    ]
    job_output = JobOutput.for_job(spark, "best_model_forecast", output)
    forecasts_df = assessment.best_model_backtest(
        backtests.build_calendar_panel(*input_dfs), candidates, job_output, metric
    )
    score_cols = [col("scores")[name].alias(f"{name}_mae") for name in candidates]
    return forecasts_df.select(
        *PANEL_LAYOUT.keys,
        TIME,
        MEASURE,
        "model_name",
        "forecast",
        *score_cols,
        "error_value",
    )


def model_fit_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Mapping[str, Forecaster] = STUDY_MODELS,
    days: int = 14,
) -> DataFrame:
    """Return actuals alongside the one-step fitted values and test forecasts of the study's three models."""
    job_output = JobOutput.for_job(spark, "model_fit_report", output)
    return assessment.fit_report(
        inputs.series(spark, data_dir), models, job_output, days
    )


def tuned_request_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_lengths: Sequence[int] = LAG_WINDOWS,
    step: int = SPACED_FOLDS.step,
    horizon: int = SPACED_FOLDS.horizon,
    metric: Metric | None = None,
    **tree_settings: float,
) -> DataFrame:
    """Forecast each request's steps with boosted trees, tuning the lag window on that request's stations and dates."""
    folds = replace(SPACED_FOLDS, step=step, horizon=horizon)
    search = boosted_search(
        window_lengths, folds, BoostedTrees(**tree_settings), metric
    )
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("hourly_ridership", "series_requests")
    ]
    return panels.answer_with_tuning(
        *input_dfs, search, JobOutput.for_job(spark, "tuned_request_forecasts", output)
    )


def tuned_boosted_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_lengths: Sequence[int] = LAG_WINDOWS,
    step: int = SPACED_FOLDS.step,
    horizon: int = SPACED_FOLDS.horizon,
    **tree_settings: float,
) -> DataFrame:
    """Backtest the main model: per-series boosted trees with a lag window tuned per study window on expanding folds."""
    job_output = JobOutput.for_job(spark, "tuned_boosted_backtest", output)
    folds = replace(SPACED_FOLDS, step=step, horizon=horizon)
    search = boosted_search(window_lengths, folds, BoostedTrees(**tree_settings))
    tables = backtests.run_tuned_backtest(
        inputs.series(spark, data_dir), search, job_output
    )
    backtests.publish_errors_by_period(
        tables["errors"], inputs.windows(spark, data_dir), job_output
    )
    return _rounded(tables)


def wide_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_lengths: Sequence[int] = LAG_WINDOWS,
    learning_rates: Sequence[float] = (0.1, 0.3),
    depths: Sequence[int] = (2, 4, 8),
    **tree_settings: float,
) -> DataFrame:
    """Score every combination of lag window, learning rate and tree depth per study window on expanding folds."""
    regressor = BoostedTrees(**tree_settings)
    search = boosted_search(
        window_lengths, trees=regressor, learning_rate=learning_rates, max_depth=depths
    )
    return backtests.tune_hyperparameters(
        inputs.series(spark, data_dir),
        search,
        JobOutput.for_job(spark, "wide_grid_search", output),
    )


def cohort_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: str = COHORT_PERIOD,
) -> DataFrame:
    """Backtest boosted trees tuned per hard-to-forecast cohort; write errors for the cohorts and the station sample."""
    job_output = JobOutput.for_job(spark, "cohort_backtest", output)
    facts_df = inputs.facts(spark, data_dir)
    study_window_df = inputs.windows(spark, data_dir).filter(col(PERIOD) == period)
    stations = NamedStations.from_facts(facts_df)
    series_df, members_df, sample_df = run_concurrently(
        spark,
        [
            lambda: backtests.build_packed_panel(facts_df, study_window_df),
            lambda: reports.hard_station_cohorts(stations, job_output / "cohorts"),
            lambda: job_output.publish(
                "sample",
                tier_sample(
                    stations.parts, station_tiers(stations.parts), strict=False
                ),
            ),
        ],
    )
    tables = backtests.cohort_backtest(
        series_df, members_df, sample_df, boosted_search(), job_output
    )
    return _rounded(tables).filter(col("cohort") != backtests.SAMPLE_COHORT)


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the seasonal ARMA and tuned boosted-tree backtests against the naive baseline."""
    return backtests.model_comparison(
        inputs.series(spark, data_dir),
        JobOutput.for_job(spark, "model_comparison", output),
    )


def pooled_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: float
) -> DataFrame:
    """Forecast with one pooled boosted model per study window, trained on all stations in that window."""
    job_output = JobOutput.for_job(spark, "pooled_forecast", output)
    return _rounded(
        backtests.run_pooled_backtest(
            inputs.series(spark, data_dir), job_output, **settings
        )
    )


def station_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_clusters: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster stations with positive ridership by weekly profile, and write ``assignments`` and ``centres``."""
    layout = FACT_ROLES.layout()
    profiles_df = clustering.week_profiles(
        inputs.facts(spark, data_dir), layout
    ).filter(col("total_ridership") > 0)
    clusters = clustering.cluster_profiles(profiles_df, layout.keys, n_clusters, seed)
    job_output = JobOutput.for_job(spark, "station_clusters", output)
    return job_output.publish_all(
        assignments=clusters.assignments, centres=clusters.centres
    )["assignments"]


def cluster_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: float
) -> DataFrame:
    """Forecast with one boosted model per study window and station cluster."""
    job_output = JobOutput.for_job(spark, "cluster_forecast", output)
    tables = backtests.run_cluster_backtest(
        inputs.series(spark, data_dir), job_output, **settings
    )
    return tables["forecasts"].select(
        *PANEL_LAYOUT.keys, TIME, MEASURE, clustering.CLUSTER, "forecast", "error_value"
    )


def featured_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings: float
) -> DataFrame:
    """Forecast with boosted models that add calendar, rolling-mean and weather features and downweight closures."""
    table_names = (
        "hourly_ridership",
        "study_windows",
        "holidays",
        "weather_readings",
        "station_closures",
    )
    input_dfs = [read_table(spark, data_dir, name) for name in table_names]
    job_output = JobOutput.for_job(spark, "featured_forecast", output)
    return _rounded(
        backtests.run_exogenous_backtest(*input_dfs, job_output, **settings)
    )


def additive_seasonal_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each series with an additive model of trend, daily and weekly seasonality, and holiday effects."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("hourly_ridership", "study_windows", "holidays")
    ]
    return _rounded(
        backtests.run_additive_backtest(
            *input_dfs, JobOutput.for_job(spark, "additive_seasonal_forecast", output)
        )
    )


def monthly_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the active model version, retraining reason and error for each series and weekly evaluation."""
    job_output = JobOutput.for_job(spark, "monthly_retrain", output)
    return retraining.retrain(
        inputs.series(spark, data_dir), inputs.windows(spark, data_dir), job_output
    )


def full_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study and return one summary row per series. Rerunning with the same ``output`` resumes the job."""
    job_output = JobOutput.for_job(spark, "full_study", output)
    return study.run_study(
        inputs.facts(spark, data_dir), inputs.windows(spark, data_dir), job_output
    )
