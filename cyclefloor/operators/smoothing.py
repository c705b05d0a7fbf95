"""Fit smooth trends and lower envelopes by penalised least squares in linear time.

Both minimise weighted squared residuals plus ``smoothness`` times squared second differences.
"""

from functools import partial

import numpy as np

from cyclefloor.operators.sequential import Step
from cyclefloor.series import Series

QUARTERLY_SMOOTHNESS = 1600.0
ENVELOPE_WEIGHT_ABOVE = 0.05
TOLERANCE = 1e-10


def trend_step(
    series: Series, output: str, smoothness: float = QUARTERLY_SMOOTHNESS
) -> Step:
    """Return a step that adds the Hodrick-Prescott trend."""
    compute = partial(_fit_hp_trend, smoothness=smoothness)
    return Step(compute, (series.value,), {output: "double"}, stacked=True)


def envelope_step(
    series: Series,
    output: str,
    smoothness: float = QUARTERLY_SMOOTHNESS,
    weight_above: float = ENVELOPE_WEIGHT_ABOVE,
) -> Step:
    """Return a step that adds a lower envelope, weighting values above it by ``weight_above``."""
    compute = partial(
        _fit_lower_envelope, smoothness=smoothness, weight_above=weight_above
    )
    return Step(compute, (series.value,), {output: "double"}, stacked=True)


def _fit_hp_trend(
    lengths: np.ndarray, values: np.ndarray, smoothness: float
) -> tuple[np.ndarray]:
    values = np.nan_to_num(values)
    return (
        values
        - _solve_residuals(
            values, np.ones_like(values), _penalty_weights(lengths, smoothness)
        ),
    )


def _fit_lower_envelope(
    lengths: np.ndarray, values: np.ndarray, smoothness: float, weight_above: float
) -> tuple[np.ndarray]:
    """Minimise the convex envelope objective by Newton's method with backtracking line search."""
    values, penalty = np.nan_to_num(values), _penalty_weights(lengths, smoothness)

    def weights(residuals: np.ndarray) -> np.ndarray:
        return np.where(residuals > 0, weight_above, 1 - weight_above)

    def cost(residuals: np.ndarray, columns: np.ndarray) -> np.ndarray:
        roughness = (
            penalty[:, columns]
            * np.diff(values[:, columns] - residuals, 2, axis=0) ** 2
        )
        return (weights(residuals) * residuals**2).sum(axis=0) + roughness.sum(axis=0)

    def exceeds_tolerance(step: np.ndarray) -> np.ndarray:
        return np.abs(step).max(axis=0) > TOLERANCE

    residuals = np.zeros_like(values)
    active = np.arange(len(lengths))
    while len(active):
        current = residuals[:, active]
        target = _solve_residuals(
            values[:, active], weights(current), penalty[:, active]
        )
        step, current_cost = np.nan_to_num(target - current), cost(current, active)
        while (
            overshoots := exceeds_tolerance(step)
            & ~(cost(current + step, active) < current_cost)
        ).any():
            step[:, overshoots] /= 2
        residuals[:, active] = current + step
        active = active[exceeds_tolerance(step)]
    return (values - residuals,)


def _penalty_weights(lengths: np.ndarray, smoothness: float) -> np.ndarray:
    """Return the penalty weight of each second difference, or 0 where it overlaps the padding."""
    return smoothness * (np.arange(2, lengths.max())[:, None] < lengths)


def _solve_residuals(
    values: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve ``(W + D'PD) r = D'PD y`` for all columns at once, by a banded LDL' factorisation.

    Solving for the residuals rather than the trend preserves a linear series exactly.
    """
    if len(values) < 3:
        return np.zeros_like(values)

    def convolve(terms: np.ndarray, taps: tuple[int, int, int]) -> np.ndarray:
        return sum(
            tap * np.pad(terms, ((i, 2 - i), (0, 0))) for i, tap in enumerate(taps)
        )

    pad_width = ((0, 2), (0, 0))
    pivot = np.pad(weights + convolve(penalty, (1, 4, 1)), pad_width)
    off_diag1 = np.pad(convolve(penalty, (-2, -2, 0)), pad_width)
    off_diag2 = convolve(penalty, (1, 0, 0))
    result = np.pad(
        convolve(penalty * np.diff(values, 2, axis=0), (1, -2, 1)), pad_width
    )

    for t in range(len(values)):
        factor1 = off_diag1[t] / pivot[t]
        factor2 = off_diag2[t] / pivot[t]
        pivot[t + 1] -= factor1 * off_diag1[t]
        off_diag1[t + 1] -= factor1 * off_diag2[t]
        pivot[t + 2] -= factor2 * off_diag2[t]
        result[t + 1] -= factor1 * result[t]
        result[t + 2] -= factor2 * result[t]
    for t in reversed(range(len(values))):
        result[t] = (
            result[t] - off_diag1[t] * result[t + 1] - off_diag2[t] * result[t + 2]
        ) / pivot[t]
    return result[:-2]
