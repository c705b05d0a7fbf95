"""Estimate the seasonal component of a monthly series with the airline model.

This is the default model at statistical offices: after one monthly and one yearly difference, a
series is the moving average ``(1 - monthly B)(1 - yearly B^12)`` of white noise. The seasonal
component comes from the canonical decomposition (Hillmer and Tiao, 1982), so the rate at which the
seasonal pattern evolves is estimated per series instead of being fixed.
"""

from typing import NamedTuple

import numpy as np

MONTHS_PER_YEAR = 12
MAX_LAG = MONTHS_PER_YEAR + 1
DIFFERENCING = np.convolve([1.0, -1.0], [1.0, *[0.0] * (MONTHS_PER_YEAR - 1), -1.0])
MONTHLY_GRID = np.linspace(-0.9, 0.9, 19)
YEARLY_GRID = np.linspace(0.05, 0.95, 19)
# The weights of the slowest-decaying filter are negligible after this many years.
FILTER_HORIZON_YEARS = 160
FILTER_POINTS = 4_096


class AirlineModel(NamedTuple):
    """The two moving-average coefficients and the variance of the innovations."""

    monthly: float
    yearly: float
    variance: float

    def spectrum(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the spectrum of the differenced series for unit innovation variance."""
        return _squared_gain(self.monthly, frequencies) * _squared_gain(
            self.yearly, MONTHS_PER_YEAR * frequencies
        )


def fit_airline(values: np.ndarray, observed: np.ndarray) -> AirlineModel:
    """Maximise the Whittle likelihood by grid search, down-weighting months not ``observed``.

    The weights are tapered because sharp edges would cause spectral leakage.
    """
    differenced = np.convolve(values, DIFFERENCING, "valid")
    coverage = np.convolve(
        observed, np.full(len(DIFFERENCING), 1 / len(DIFFERENCING)), "valid"
    )
    taper = np.minimum(1, 4 * np.hanning(len(differenced) + 2)[1:-1]) * coverage**2
    n_points = 2 * len(differenced) + FILTER_POINTS // 4
    power = np.abs(np.fft.rfft(differenced * taper, n_points)) ** 2 / (taper @ taper)
    frequencies = 2 * np.pi * np.fft.rfftfreq(n_points)
    whitened = power / _squared_gain(MONTHLY_GRID[:, None], frequencies)
    variances = (
        whitened
        @ (1 / _squared_gain(YEARLY_GRID[:, None], MONTHS_PER_YEAR * frequencies)).T
        / len(power)
    )
    monthly_idx, yearly_idx = np.unravel_index(variances.argmin(), variances.shape)
    return AirlineModel(
        MONTHLY_GRID[monthly_idx],
        YEARLY_GRID[yearly_idx],
        variances[monthly_idx, yearly_idx],
    )


def seasonal_component(
    values: np.ndarray, missing: np.ndarray, shifts: np.ndarray, model: AirlineModel
) -> np.ndarray:
    """Return the least-squares estimate of the seasonal component for every month.

    ``missing`` and ``shifts`` are the indices of imputed values and of level shifts.
    Neither affects the result.
    """
    clean = _remove_disturbances(values, missing, shifts, model)
    extended = np.concatenate([_forecast(clean[::-1])[::-1], clean, _forecast(clean)])
    return np.convolve(extended, _seasonal_filter(model), "valid")[MAX_LAG:-MAX_LAG]


def _squared_gain(
    coefficient: np.ndarray | float, frequencies: np.ndarray
) -> np.ndarray:
    """Return the squared gain of ``1 - coefficient B``."""
    return 1 + coefficient**2 - 2 * coefficient * np.cos(frequencies)


def _remove_disturbances(
    values: np.ndarray, missing: np.ndarray, shifts: np.ndarray, model: AirlineModel
) -> np.ndarray:
    """Impute missing values, remove level shifts and extend each end by 13 months, using GLS."""
    padded = np.pad(values, MAX_LAG, mode="edge")
    months = np.arange(len(padded))
    unknown = np.concatenate([months[:MAX_LAG], missing + MAX_LAG, months[-MAX_LAG:]])
    effects = (
        np.hstack([months[:, None] == unknown, months[:, None] >= shifts + MAX_LAG])
        * 1.0
    )
    design = np.diff(effects[MONTHS_PER_YEAR:] - effects[:-MONTHS_PER_YEAR], axis=0)

    # The design matrix is sparse, so apply the inverse covariance only to its non-zero rows.
    rows = np.flatnonzero(design.any(axis=1))
    n_points = FILTER_POINTS * (1 + len(padded) // (FILTER_POINTS // 2))
    inverse_autocov = np.fft.irfft(
        1 / model.spectrum(2 * np.pi * np.fft.rfftfreq(n_points))
    )
    weighted = (
        design[rows].T @ inverse_autocov[np.abs(rows[:, None] - np.arange(len(design)))]
    )
    normal_matrix = weighted[:, rows] @ design[rows] + 1e-10 * np.eye(design.shape[1])
    beta = np.linalg.solve(
        normal_matrix, weighted @ np.convolve(padded, DIFFERENCING, "valid")
    )
    return padded - effects @ beta


def _forecast(values: np.ndarray) -> np.ndarray:
    """Forecast beyond the model's maximum lag by repeating the last year with constant drift."""
    yearly_change = values[-1] - values[-MAX_LAG]
    return (
        values[-MONTHS_PER_YEAR:]
        + yearly_change * np.arange(1, FILTER_HORIZON_YEARS + 1)[:, None]
    ).ravel()


def _seasonal_filter(model: AirlineModel) -> np.ndarray:
    """Return the symmetric Wiener-Kolmogorov weights for the canonical seasonal component."""

    def compute_denominators(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cycles = frequencies / (2 * np.pi)
        yearly_sum = (
            MONTHS_PER_YEAR * np.sinc(MONTHS_PER_YEAR * cycles) / np.sinc(cycles)
        )
        return yearly_sum**2, _squared_gain(1.0, frequencies) ** 2

    # Partial fractions: spectrum = seasonal part * trend gain + other part * yearly-sum gain.
    nodes = np.linspace(0, np.pi, MAX_LAG + 1)
    cosines = np.cos(np.outer(nodes, np.arange(MONTHS_PER_YEAR - 1)))
    sum_gain, trend_gain = compute_denominators(nodes)
    basis = np.hstack(
        [cosines * trend_gain[:, None], cosines[:, :3] * sum_gain[:, None]]
    )
    coefficients = np.linalg.solve(basis, model.spectrum(nodes))[: MONTHS_PER_YEAR - 1]

    # The canonical decomposition moves as much white noise as possible to the irregular component.
    frequencies = 2 * np.pi * np.fft.rfftfreq(FILTER_POINTS)
    sum_gain, trend_gain = compute_denominators(frequencies)
    seasonal = np.fft.rfft(coefficients, FILTER_POINTS).real
    seasonal -= (seasonal / np.maximum(sum_gain, 1e-12)).min() * sum_gain
    weights = np.fft.irfft(seasonal * trend_gain / model.spectrum(frequencies))

    half_width = FILTER_HORIZON_YEARS * MONTHS_PER_YEAR
    return np.concatenate([weights[-half_width:], weights[: half_width + 1]])
