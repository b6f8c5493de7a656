"""Time series diagnostics on the levels and first differences of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourtide.operators import diagnostics
from hourtide.plans.panels import diagnose_series
from hourtide.queries import inputs
from hourtide.queries.inputs import PANEL_CTES
from hourtide.session import run_concurrently
from hourtide.sources.store import JobOutput

CENTRED_VARIANTS_CTES = f"""{PANEL_CTES},
centred AS (
    SELECT *, y - avg(y) OVER whole AS z, count(*) OVER whole AS n, min(y) OVER whole < max(y) OVER whole AS varies
    FROM (
        SELECT period_id, station_complex_id, 'level' AS variant, t, ridership AS y FROM numbered
        UNION ALL SELECT period_id, station_complex_id, 'diff', t - 1, difference FROM numbered WHERE t > 1)
    WINDOW whole AS (PARTITION BY period_id, station_complex_id, variant))
"""


def _load_series_variants(
    spark: SparkSession, data_dir: str, variants: Sequence[str] = ("level", "diff")
) -> DataFrame:
    return diagnostics.variants(inputs.series(spark, data_dir), variants)


def acf(spark: SparkSession, data_dir: str, lags: diagnostics.Lags = None) -> DataFrame:
    """Compute autocorrelation by lag, with 95% confidence bands."""
    return diagnostics.autocorrelation(_load_series_variants(spark, data_dir), lags)


ACF_SQL = f"""
WITH {CENTRED_VARIANTS_CTES},
lagged AS (SELECT *, unnest(range(least(ceil(10 * log10(n))::INT, n // 2) + 1))::INT AS lag FROM centred WHERE varies),
products AS (
    SELECT a.period_id, a.station_complex_id, a.variant, lag, a.n, sum(a.z * b.z) AS product
    FROM lagged a JOIN centred b ON a.period_id = b.period_id AND a.station_complex_id = b.station_complex_id
        AND a.variant = b.variant AND b.t = a.t - lag
    GROUP BY ALL),
correlations AS (
    SELECT *, product / first(product) OVER (PARTITION BY period_id, station_complex_id, variant ORDER BY lag) AS acf
    FROM products)
SELECT period_id, station_complex_id, variant, lag, acf,
    if(lag = 0, 0, 1.96 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n)) AS band
FROM correlations
WINDOW earlier AS (
    PARTITION BY period_id, station_complex_id, variant ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def pacf(
    spark: SparkSession, data_dir: str, lags: diagnostics.Lags = None
) -> DataFrame:
    """Compute partial autocorrelation by lag, with 95% confidence bands."""
    return diagnostics.partial_autocorrelation(
        _load_series_variants(spark, data_dir), lags
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test."""
    return diagnostics.unit_root_test(_load_series_variants(spark, data_dir))


def periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spectral power of the first differences for cycles of up to ten days to detect seasonality."""
    return diagnostics.periodogram(
        _load_series_variants(spark, data_dir, ["diff"]).drop("variant")
    )


def series_diagnostics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all four diagnostics; return each series' tier, stationarity, daily autocorrelation and dominant cycle."""
    series_df, tiers_df = run_concurrently(
        spark,
        [lambda: inputs.series(spark, data_dir), lambda: inputs.tiers(spark, data_dir)],
    )
    return diagnose_series(
        series_df, tiers_df, JobOutput.for_job(spark, "series_diagnostics", output)
    )
