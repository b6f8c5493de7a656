"""Backtest jobs. They take checkpointed packed series and write the same five tables:

- ``models``: one row per series;
- ``fits``: unrounded one-step-ahead fitted values for the training hours;
- ``forecasts``: the test hours with actuals, forecasts and the series' error;
- ``errors``: one row per series;
- ``left_out``: the series without forecasts, with the exclusion reason.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from hourtide.columns import BOROUGH, PANEL_LAYOUT, PERIOD, STATION, PanelLayout
from hourtide.forecasting.additive import AdditiveSeasonal
from hourtide.forecasting.arima import SARIMA
from hourtide.forecasting.backtest import (
    Backtest,
    compare_models,
    explode_forecasts,
    with_test_steps,
)
from hourtide.forecasting.base import Forecaster
from hourtide.forecasting.naive import SeasonalNaive
from hourtide.forecasting.pooled import Features, PooledBoosting
from hourtide.forecasting.tuning import GridSearch, boosted_search
from hourtide.functions.metrics import DAILY_SCALED_ERROR, Metric
from hourtide.operators.closures import with_closures
from hourtide.operators.clustering import CLUSTER, cluster_series
from hourtide.operators.context import WEATHER_MEASURES, with_weather
from hourtide.operators.features import RUNNING_MEAN_HOURS, with_calendar_features
from hourtide.operators.joins import join_lookup, join_null_safe, with_merge_hint
from hourtide.operators.scoring import side_by_side
from hourtide.operators.series import (
    pack_panel,
    repartition_series,
    filter_backtestable,
    unpack_series,
    build_window_series,
)
from hourtide.operators.stations import first_values
from hourtide.session import checkpoint, run_concurrently
from hourtide.sources.store import JobOutput, to_table_name

Tables = dict[str, DataFrame]

SAMPLE_COHORT = "Sample"
COHORT_LAYOUT = PanelLayout(("cohort", STATION))
CALENDAR_COLUMNS = ("weekday", "hour", "days_to_holiday")
# Using the same hour of the last four weeks as a baseline, the trees only need to learn this week's deviation.
CONTEXT_FEATURES = Features(
    lags=(1, 2, 3, 23, 24, 25, 48, 168),
    anchor=(168, 336, 504, 672),
    early_anchor=(24,),
    means=RUNNING_MEAN_HOURS,
    known=(*CALENDAR_COLUMNS, *WEATHER_MEASURES),
)


def build_packed_panel(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Build and checkpoint the packed series for all stations in all ``windows``."""
    return checkpoint(build_window_series(facts, windows))


def build_calendar_panel(
    facts: DataFrame, windows: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the same series as ``build_packed_panel``, with calendar features as known covariates."""
    panel = with_calendar_features(
        unpack_series(build_window_series(facts, windows)), holidays
    )
    return checkpoint(pack_panel(panel, known=CALENDAR_COLUMNS))


def get_error_column_names(labels: Sequence[str]) -> dict[str, str]:
    """Map each run label to a unique error column name, such as ``error_value_mar_22`` for 'Mar 22'."""
    names = [f"error_value_{to_table_name(label)}" for label in labels]
    unique_names = [
        name if names.count(name) == 1 else f"{name}_{index}"
        for index, name in enumerate(names, start=1)
    ]
    return dict(zip(labels, unique_names, strict=True))


def get_period_column_names(windows: DataFrame) -> dict[str, str]:
    """Map each study window to its error column name, ordered by start date."""
    return get_error_column_names(
        [period for _, period in sorted(windows.select("start_date", PERIOD).collect())]
    )


def _publish_backtest(
    backtest: Backtest,
    output: JobOutput,
    carried: Sequence[str] = (),
    **extra_tables: DataFrame,
) -> Tables:
    return output.publish_all(
        forecasts=backtest.forecasts(*carried),
        fits=backtest.fits(),
        models=backtest.models(),
        errors=backtest.errors(),
        left_out=backtest.left_out(),
        **extra_tables,
    )


def run_backtest(
    series: DataFrame,
    forecaster: Forecaster,
    output: JobOutput,
    carried: Sequence[str] = (),
    metric: Metric = DAILY_SCALED_ERROR,
    layout: PanelLayout = PANEL_LAYOUT,
) -> Tables:
    """Backtest any forecaster. ``carried`` lists extra per-series columns for the forecasts, such as ``model.p``."""
    return _publish_backtest(
        Backtest.run(series, forecaster, layout, metric), output, carried
    )


def publish_errors_by_period(
    errors: DataFrame, windows: DataFrame, output: JobOutput, first_only: bool = False
) -> DataFrame:
    """Write ``errors_by_period`` with one column per window. ``first_only`` keeps only the first window's stations."""
    pivoted = side_by_side(
        errors, [STATION], get_period_column_names(windows), PERIOD, first_only
    )
    return output.publish("errors_by_period", pivoted)


def train_models(
    series: DataFrame,
    forecaster: Forecaster,
    output: JobOutput,
    layout: PanelLayout = PANEL_LAYOUT,
) -> None:
    """Fit every backtestable series and write the result to ``models``. Excluded series are listed in ``left_out``."""
    fitted = Backtest(
        series, forecaster.fit(repartition_series(filter_backtestable(series))), layout
    )
    fitted_keys = output.publish("models", fitted.models()).select(*layout.keys)
    unfitted = join_null_safe(
        filter_backtestable(series),
        with_merge_hint(fitted_keys),
        layout.keys,
        "left_anti",
    )
    output.publish(
        "left_out",
        Backtest(series, unfitted.withColumn("model", lit(None)), layout).left_out(),
    )


def load_stored_models(
    output: JobOutput, layout: PanelLayout = PANEL_LAYOUT
) -> DataFrame:
    """Load the keys and ``model`` of each series that ``train_models`` saved to ``output``."""
    stored = output.read("models")
    return stored.select(
        *layout.keys,
        struct(*stored.drop(*layout.keys, "n_train").columns).alias("model"),
    )


def backtest_stored_models(
    series: DataFrame,
    forecaster: Forecaster,
    output: JobOutput,
    layout: PanelLayout = PANEL_LAYOUT,
) -> Tables:
    """Backtest the models that ``train_models`` saved to ``output``, without refitting.

    The shuffle that joins models to their series also balances the load, so each model is shuffled only once.
    """
    eligible, models, keys = (
        filter_backtestable(series),
        load_stored_models(output, layout),
        list(layout.keys),
    )
    n_series = eligible.count()
    eligible, models = (
        repartition_series(df, n_series, by=keys) for df in (eligible, models)
    )
    predictions = forecaster.predict(
        with_test_steps(eligible.join(with_merge_hint(models), keys, "left"))
    )
    backtest = Backtest.score(series, predictions, layout, keep_models=False)
    return output.publish_all(
        forecasts=backtest.forecasts(),
        fits=backtest.fits(),
        errors=backtest.errors(),
        left_out=backtest.left_out(),
    )


def tune_hyperparameters(
    series: DataFrame,
    search: GridSearch,
    output: JobOutput,
    layout: PanelLayout = PANEL_LAYOUT,
) -> DataFrame:
    """Write and return ``candidates``: every candidate's score per group, with the best flagged by ``is_best``."""
    return output.publish(
        "candidates", search.score(filter_backtestable(series), layout)
    )


def run_tuned_backtest(
    series: DataFrame,
    search: GridSearch,
    output: JobOutput,
    layout: PanelLayout = PANEL_LAYOUT,
) -> Tables:
    """Tune, then refit each group's best candidate on all training hours and backtest it. Also writes ``winners``."""
    scores = tune_hyperparameters(series, search, output, layout)
    backtest = Backtest.run(
        series, lambda eligible: search.refit(eligible, scores, layout), layout
    )
    return {
        "candidates": scores,
        **_publish_backtest(
            backtest, output, list(search.grid), winners=scores.filter("is_best")
        ),
    }


def cohort_backtest(
    series: DataFrame,
    members: DataFrame,
    sample: DataFrame,
    search: GridSearch,
    output: JobOutput,
) -> Tables:
    """Tune and backtest each cohort in ``members`` separately, treating the ``sample`` stations as an extra cohort.

    ``series`` must come from a single window. Also writes ``errors_by_cohort``, with one column per cohort.
    """
    cohorts = (
        members.select("cohort", STATION)
        .union(sample.select(lit(SAMPLE_COHORT), STATION))
        .distinct()
    )
    cohort_series = checkpoint(
        join_lookup(series.drop(PERIOD), cohorts, [STATION], "inner")
    )
    tables = run_tuned_backtest(cohort_series, search, output, COHORT_LAYOUT)
    labels = [
        *sorted(cohort for (cohort,) in members.select("cohort").distinct().collect()),
        SAMPLE_COHORT,
    ]
    pivoted = side_by_side(
        tables["errors"], [STATION], get_error_column_names(labels), run="cohort"
    ).drop("in_first_period")
    return {**tables, "errors_by_cohort": output.publish("errors_by_cohort", pivoted)}


def model_comparison(
    series: DataFrame,
    output: JobOutput,
    sarima: Forecaster = SARIMA,
    search: GridSearch = boosted_search(),
) -> DataFrame:
    """Backtest the naive, seasonal ARIMA and tuned boosted models on the same series, and compare their errors."""
    runs = [
        lambda: run_backtest(series, SeasonalNaive(), output / "naive"),
        lambda: run_backtest(series, sarima, output / "sarima"),
        lambda: run_tuned_backtest(series, search, output / "boosted"),
    ]
    return compare_models(
        *[tables["errors"] for tables in run_concurrently(output.spark, runs)]
    )


def forecast_ahead(
    series: DataFrame,
    forecaster: Forecaster,
    steps: Sequence[int],
    output: JobOutput,
    layout: PanelLayout = PANEL_LAYOUT,
) -> DataFrame:
    """Train on each full series, including test hours, forecast the ``steps`` ahead, and write and return ``outlook``.

    Series that the forecaster cannot fit, such as those shorter than its seasonal period, are listed in ``left_out``.
    """
    if not steps or min(steps) < 1:
        raise ValueError("Steps count the hours after a series' end, from 1")
    full_history_cols = {
        "history": concat("history", "held_out"),
        "n_train": col("n_train") + col("n_test"),
    }
    full_series = (
        repartition_series(series)
        .withColumns(full_history_cols)
        .drop("held_out")
        .withColumn("steps", lit(np.array(steps)))
    )
    results = checkpoint(forecaster.forecast(full_series).drop("history"))
    forecasts = explode_forecasts(results, layout).select(
        *layout.keys, "step", layout.time, "forecast"
    )
    excluded = results.filter("predicted IS NULL").select(
        *layout.keys, "n_train", lit("no_fit").alias("reason")
    )
    return output.publish_all(outlook=forecasts, left_out=excluded)["outlook"]


def run_pooled_backtest(series: DataFrame, output: JobOutput, **model_params) -> Tables:
    """Backtest one boosted model per window, saved under ``trees``. ``model_params`` are passed to ``PooledBoosting``."""
    return run_backtest(
        series, PooledBoosting(f"{output.path}/trees", **model_params), output
    )


def run_cluster_backtest(
    series: DataFrame,
    output: JobOutput,
    n_clusters: int = 5,
    seed: int = 42,
    **model_params,
) -> Tables:
    """Cluster each window's series, write ``clusters``, and backtest one boosted model per cluster."""
    clusters = output.publish(
        "clusters", cluster_series(filter_backtestable(series), n_clusters, seed)
    )
    clustered = checkpoint(series.join(clusters, list(PANEL_LAYOUT.keys), "left"))
    forecaster = PooledBoosting(
        f"{output.path}/trees", pool=(PERIOD, CLUSTER), seed=seed, **model_params
    )
    return {
        "clusters": clusters,
        **run_backtest(clustered, forecaster, output, carried=[CLUSTER]),
    }


def run_exogenous_backtest(
    facts: DataFrame,
    windows: DataFrame,
    holidays: DataFrame,
    weather_readings: DataFrame,
    closures: DataFrame,
    output: JobOutput,
    **model_params,
) -> Tables:
    """Backtest one boosted model per window with calendar and weather features, down-weighting closed hours.

    Each station uses the weather of the first borough it is reported in.
    """
    boroughs = first_values(
        facts.filter(col(BOROUGH).isNotNull()), [STATION], [BOROUGH]
    )
    panel = with_calendar_features(
        unpack_series(build_window_series(facts, windows)), holidays
    )
    panel = with_weather(
        with_closures(panel, closures).join(boroughs, STATION, "left"), weather_readings
    )
    # The weekday-hour interaction needs deeper trees than lag features alone.
    model_params = {
        "features": CONTEXT_FEATURES,
        "weight": "sample_weight",
        "max_depth": 6,
        **model_params,
    }
    forecaster = PooledBoosting(f"{output.path}/trees", **model_params)
    return run_backtest(
        checkpoint(pack_panel(panel, known=forecaster.known)), forecaster, output
    )


def run_additive_backtest(
    facts: DataFrame,
    windows: DataFrame,
    holidays: DataFrame,
    output: JobOutput,
    forecaster: AdditiveSeasonal = AdditiveSeasonal(),
) -> Tables:
    """Backtest the additive model of trend, seasonality and holidays."""
    return run_backtest(
        build_calendar_panel(facts, windows, holidays), forecaster, output
    )
