"""Test diagnostics against brute-force textbook implementations and signals with known results."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from hourtide.queries import diagnostics
from tests.support import collect_by_key, rows, series_by_sql

SERIES_KEYS = ("period_id", "station_complex_id")


def variants(data_dir):
    for key, splits in series_by_sql(data_dir).items():
        yield (*key, "level"), np.concatenate(splits)
        yield (*key, "diff"), np.diff(np.concatenate(splits))


def make_signals_df(spark, **signals):
    records = [(name, np.array(y, float).tolist()) for name, y in signals.items()]
    return spark.createDataFrame(records, "name string, values array<double>")


def autocorrelation(y, lag):
    z = y - y.mean()
    return z[lag:] @ z[: len(z) - lag] / (z @ z)


def dickey_fuller(y):
    def fit_regression(n_lags, offset):
        hours = range(offset + 1, len(y))
        design = np.array(
            [
                [1, y[t - 1], *(y[t - i] - y[t - i - 1] for i in range(1, n_lags + 1))]
                for t in hours
            ]
        )
        coefficients = np.linalg.lstsq(design, np.diff(y)[offset:])[0]
        return (
            design,
            coefficients,
            ((np.diff(y)[offset:] - design @ coefficients) ** 2).sum(),
        )

    max_lag = math.ceil(12 * (len(y) / 100) ** 0.25)
    design, _, rss = fit_regression(max_lag, max_lag)
    if np.linalg.matrix_rank(design) < max_lag + 2 or rss < 1e-12:
        return None, None, None
    n_lags = min(
        range(max_lag + 1),
        key=lambda p: len(design)
        * math.log(fit_regression(p, max_lag)[2] / len(design))
        + 2 * p,
    )
    design, coefficients, rss = fit_regression(n_lags, n_lags)
    tau = coefficients[1] / math.sqrt(
        rss / (len(design) - n_lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )
    z_score = 2.1659 + 1.4412 * tau + 0.038269 * tau**2
    if tau > -1.61:
        z_score = 1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3
    return (
        n_lags,
        tau,
        0 if tau < -18.83 else 1 if tau > 2.74 else NormalDist().cdf(z_score),
    )


def power_spectrum(diffs):
    n = len(diffs)
    harmonics = [k for k in range(1, n // 2 + 1) if n / k <= 240]
    dft = {
        k: (diffs - diffs.mean()) @ np.exp(-2j * np.pi * k * np.arange(n) / n)
        for k in harmonics
    }
    return {
        k: (1 if 2 * k == n else 2) * abs(coefficient) ** 2 / n
        for k, coefficient in dft.items()
    }


def test_partial_autocorrelations_solve_the_yule_walker_equations(spark, data_dir):
    expected = {}
    for key, y in variants(data_dir):
        if len(set(y)) > 1:
            r = np.array(
                [
                    autocorrelation(y, k)
                    for k in range(
                        min(math.ceil(10 * math.log10(len(y))), len(y) // 2) + 1
                    )
                ]
            )
            expected[*key, 0] = (1, 0)
            for k in range(1, len(r)):
                toeplitz = r[abs(np.arange(k)[:, None] - np.arange(k))]
                expected[*key, k] = (
                    np.linalg.solve(toeplitz, r[1 : k + 1])[-1],
                    1.96 / math.sqrt(len(y)),
                )
    actual = collect_by_key(
        diagnostics.pacf(spark, data_dir), *SERIES_KEYS, "variant", "lag"
    )
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key][-2:] for key in expected], list(expected.values()), atol=1e-9
    )


def test_adf_results_match_reference_regressions(spark, data_dir):
    expected = {
        key: (len(y), *dickey_fuller(y))
        for key, y in variants(data_dir)
        if len(y) >= 50
    }
    actual = collect_by_key(
        diagnostics.adf_test(spark, data_dir), *SERIES_KEYS, "variant"
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert (row.n, row.used_lag, row.tau, row.p_value) == pytest.approx(
            expected[key], abs=1e-9
        ), key
        assert row.stationary == (None if row.tau is None else row.p_value < 0.05)


def test_periodogram_matches_direct_fourier_transform(spark, data_dir):
    diffs = {key[:2]: y for key, y in variants(data_dir) if key[2] == "diff"}
    expected = {
        (*key, k): (len(y) / k, power)
        for key, y in diffs.items()
        for k, power in power_spectrum(y).items()
    }
    actual = collect_by_key(diagnostics.periodogram(spark, data_dir), *SERIES_KEYS, "k")
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key][-2:] for key in expected],
        list(expected.values()),
        rtol=1e-7,
        atol=1e-7,
    )


def test_series_diagnostics_match_reference_and_write_all_tables(
    spark, data_dir, output
):
    actual = collect_by_key(
        diagnostics.series_diagnostics(spark, data_dir, output.path), *SERIES_KEYS
    )
    levels = {
        key[:2]: y for key, y in variants(data_dir) if key[2] == "level" and len(y) > 50
    }
    assert actual.keys() == levels.keys()
    for key, y in levels.items():
        diffs = np.diff(y)
        p_values = [dickey_fuller(values)[2] for values in (y, diffs)]
        diff_order = next(
            (order for order, p in enumerate(p_values) if p is not None and p < 0.05),
            None,
        )
        power = power_spectrum(diffs)
        peak = min(k for k in power if power[k] >= max(power.values()) * (1 - 1e-10))
        seasonality = (
            (autocorrelation(diffs, 24), len(diffs) / peak)
            if len(set(diffs)) > 1
            else (None, None)
        )
        assert actual[key].n == len(y) and actual[key].quant_group
        assert actual[key][4:] == pytest.approx(
            (*p_values, diff_order, *seasonality), abs=1e-9
        ), key
    assert all(
        output.read(name).count() for name in ("acf", "pacf", "unit_roots", "spectrum")
    )
