"""Least-squares autoregression helpers, shared by the unit-root test and the linear forecaster."""

from __future__ import annotations

import numpy as np


def build_lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a lag matrix with one row per value that has ``lags`` predecessors, most recent lag first."""
    return np.lib.stride_tricks.sliding_window_view(values[:-1], lags)[:, ::-1]


def add_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones to ``features``."""
    return np.column_stack([np.ones(len(features)), features])


def has_full_column_rank(design: np.ndarray) -> bool:
    """Return whether the columns are linearly independent, regardless of scale."""
    norms = np.linalg.norm(design, axis=0)
    n_rows, n_columns = design.shape
    return (
        n_rows >= n_columns
        and bool(norms.all())
        and np.linalg.matrix_rank(design / norms) == n_columns
    )
