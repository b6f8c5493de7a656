"""Tests for recurring jobs: revision merges, monitoring, retraining, the end-to-end study and the CLI."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hourtide import cli
from hourtide.columns import MissingColumnsError
from hourtide.operators.revisions import split_by_publication_date
from hourtide.plans import monitoring, revisions
from hourtide.queries import forecasts, inputs, loading, panels, scoring
from hourtide.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    recording_plans,
    rows,
    series_by_sql,
    stopping_before,
    table,
)


@pytest.fixture
def revised(spark, awkward_dir):
    return inputs.facts(spark, awkward_dir), read_table(
        spark, awkward_dir, "ridership_revisions"
    )


@pytest.fixture
def logged(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name)
        for name in ("hourly_ridership", "study_windows", "issued_forecasts")
    ]


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    revised, awkward_dir, output
):
    ridership, revision_log = revised
    oldest, middle, newest = split_by_publication_date(revision_log, 3)
    revisions.merge_revisions(ridership, [newest], output)
    rows_before_failure = rows(output.read("ridership"))
    with stopping_before("ridership"):
        revisions.merge_revisions(ridership, [middle], output)
    assert rows(output.read("ridership")) == rows_before_failure
    merged = revisions.merge_revisions(ridership, [oldest, middle, newest], output)
    assert_matches_sql(merged, loading.MERGE_REVISIONS_SQL, awkward_dir)


def test_incremental_refresh_rewrites_only_affected_days(
    spark, revised, awkward_dir, output
):
    ridership, revision_log = revised
    late_revisions = revision_log.filter("revision_id < 3")
    revisions.refresh_station_days(
        ridership, revision_log.filter("revision_id >= 3"), output
    )
    for _ in range(2):
        refreshed = revisions.refresh_station_days(
            ridership, revision_log, output, arrived=late_revisions
        )
    assert_matches_sql(refreshed, loading.REFRESH_STATION_DAYS_SQL, awkward_dir)
    assert (
        spark.read.parquet(f"{output.path}/station_days/table_version=4").count() <= 3
    )


def test_overlapping_monitoring_runs_match_single_run(logged, awkward_dir, output):
    split_date = dt.date(2023, 1, 6)
    for date_range in [
        (split_date, dt.date(2030, 1, 1)),
        (dt.date(2020, 1, 1), split_date),
        (split_date, split_date),
    ]:
        error_log = monitoring.monitor_forecasts(*logged, output, date_range)
    assert_matches_sql(error_log, scoring.FORECAST_MONITOR_SQL, awkward_dir)
    assert len(output.table("error_log").versions()) == 2
    assert rows(output.read("alarms").drop("model_name")) == rows(
        error_log.filter("error_value > 1")
    )
    assert (
        not monitoring.monitor_forecasts(*logged, output, threshold=1e9)
        .filter("alarm")
        .count()
    )


def test_monitoring_prunes_windows_by_date_and_isolates_models(spark, logged, output):
    production = rows(monitoring.monitor_forecasts(*logged, output))
    candidate = monitoring.monitor_forecasts(*logged, output, model="candidate")
    assert (
        output.read("error_log").count()
        == len(production) + candidate.count()
        > len(production)
    )
    with recording_plans() as plans:
        assert (
            rows(
                monitoring.monitor_forecasts(
                    *logged, output, (dt.date(2031, 1, 1),) * 2
                )
            )
            == production
        )
    assert not re.search(r"FileScan parquet \[[^]]*ridership", "".join(plans[spark]))


def test_date_filter_is_pushed_down_to_fact_scan(spark, awkward_dir):
    with recording_plans() as plans:
        panels.prepare_requested_series(spark, awkward_dir)
    (pushed_filters,) = re.findall(
        r"FileScan parquet \[[^]]*ridership.*PushedFilters: (.*)", "".join(plans[spark])
    )
    assert "GreaterThanOrEqual(transit_timestamp" in pushed_filters


def test_model_promotion_is_idempotent(spark, awkward_dir, output):
    first, second = (
        rows(scoring.model_promotion(spark, awkward_dir, output.path)) for _ in range(2)
    )
    assert first == second and len(output.table("serving_models").versions()) == 1


def test_forecasts_without_station_column_are_rejected(logged):
    ridership, windows, issued_forecasts = logged
    with pytest.raises(MissingColumnsError, match="station_complex_id"):
        monitoring.score_forecast_log(
            ridership, windows, issued_forecasts.drop("station_complex_id")
        )


def test_retraining_has_no_lookahead_and_logs_prediction_errors(
    spark, sample_dir, output
):
    keys = ["period_id", "station_complex_id", "review_date"]
    metrics = collect_by_key(
        forecasts.monthly_retrain(spark, sample_dir, output.path), *keys
    )
    predictions = output.read("predictions").groupBy(*keys)
    stats = predictions.agg(
        F.min("transit_timestamp"), avg(F.abs(col("forecast") - col("ridership")))
    ).collect()
    assert len(stats) == len(metrics) > len(series_by_sql(sample_dir))
    for *key, first_hour, mae in stats:
        assert metrics[*key].trained_on <= first_hour.date() == key[2] and metrics[
            *key
        ].mae == pytest.approx(mae)


def test_cli_lists_and_runs_queries(spark, awkward_dir, output, capsys):
    cli.main(["list"])
    assert "seasonal_naive_backtest" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "week_overview",
            awkward_dir,
            "--output",
            output.path,
            "--set",
            "start=2019-01-01T00:00",
        ]
    )
    assert rows(output.read("week_overview")) == [("total", "total", 0, 0)]
