"""Vectorised rolling window calculations for ``rolling_apply`` and the pair operators.

A window function takes one matrix per input column, with one row per window and the oldest value first. It returns
one vector per output column, in which NaN becomes null. Spark's native sliding frames recompute the aggregate row by
row for every window, and re-sort it for quantiles; vectorised matrix operations are many times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

Arrays = Mapping[str, np.ndarray]
WindowFunction = Callable[[Arrays], Arrays]

_CELLS_PER_CALL = 2**17


def apply_over_windows(
    values: Arrays, end_indices: np.ndarray, window_size: int, func: WindowFunction
) -> Arrays:
    """Apply ``func`` to the windows ending at ``end_indices``, in chunks sized to fit the CPU cache."""
    views = {
        name: sliding_window_view(column, window_size)
        for name, column in values.items()
    }
    start_indices = end_indices - (window_size - 1)
    chunk_size = max(1, _CELLS_PER_CALL // window_size)
    chunk_results = [
        func(
            {
                name: view[start_indices[offset : offset + chunk_size]]
                for name, view in views.items()
            }
        )
        for offset in range(0, len(start_indices), chunk_size)
    ]
    return {
        name: np.concatenate([result[name] for result in chunk_results])
        for name in chunk_results[0]
    }


def wrap_single_window_function(
    func: Callable[[pd.DataFrame], Mapping[str, Any]],
) -> WindowFunction:
    """Adapt a function that takes one window as a pandas DataFrame, for calculations that cannot be vectorised."""

    def wrapper(windows: Arrays) -> Arrays:
        window_pdfs = (
            pd.DataFrame(dict(zip(windows, columns)))
            for columns in zip(*windows.values())
        )
        return {
            name: column.to_numpy()
            for name, column in pd.DataFrame(map(func, window_pdfs)).items()
        }

    return wrapper


def rolling_statistics(column: str) -> WindowFunction:
    """Build a window function for ``rolling_mean``, ``_std`` (sample), ``_min``, ``_q25``, ``_median``, ``_q75`` and ``_max``."""
    quantiles = {"min": 0.0, "q25": 0.25, "median": 0.5, "q75": 0.75, "max": 1.0}

    def compute(windows: Arrays) -> Arrays:
        sorted_values = np.sort(windows[column].astype(float), axis=1)
        sorted_values[np.isnan(sorted_values[:, -1])] = np.nan
        results = {
            "rolling_mean": sorted_values.mean(axis=1),
            "rolling_std": sorted_values.std(axis=1, ddof=1),
        }
        for name, probability in quantiles.items():
            position = probability * (sorted_values.shape[1] - 1)
            lower = sorted_values[:, int(np.floor(position))]
            upper = sorted_values[:, int(np.ceil(position))]
            results[f"rolling_{name}"] = lower + (upper - lower) * (position % 1)
        return results

    return compute


def _centre_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean. Shifting by the first value beforehand makes a constant row exactly zero."""
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(len(numerator), np.nan),
        where=denominator > 0,
    )


def cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity, or NaN if either row is all zeros. Equals the correlation for centred rows."""
    return np.clip(
        _safe_divide(
            _rowwise_dot(a, b), np.sqrt(_rowwise_dot(a, a) * _rowwise_dot(b, b))
        ),
        -1,
        1,
    )


def correlation(x: str, y: str) -> WindowFunction:
    """Build a window function for the Pearson correlation ``rolling_corr``, null when either column is constant."""
    return lambda windows: {
        "rolling_corr": cosine_similarity(
            _centre_rows(windows[x]), _centre_rows(windows[y])
        )
    }


def least_squares(y: str, x: str) -> WindowFunction:
    """Build a window function for the OLS ``intercept`` and ``slope`` of ``y`` on ``x``, null when ``x`` is constant."""

    def compute(windows: Arrays) -> Arrays:
        x_centred = _centre_rows(windows[x])
        slope = _safe_divide(
            _rowwise_dot(x_centred, _centre_rows(windows[y])),
            _rowwise_dot(x_centred, x_centred),
        )
        return {
            "intercept": windows[y].mean(axis=1) - slope * windows[x].mean(axis=1),
            "slope": slope,
        }

    return compute
