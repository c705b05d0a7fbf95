"""A two-regime hidden Markov model of each series' changes, fitted by expectation-maximisation.

The regimes have different means and a shared scale. Changes follow a Student's t-distribution, so
a single outlier quarter is not fitted as a separate regime.
"""

from typing import NamedTuple

import numpy as np

from cyclefloor.operators.sequential import Step

MIN_CHANGES = 8
MIN_SPREAD = 1e-6
DEGREES_OF_FREEDOM = 5.0
# Transition pseudo-counts that keep regimes persistent in short series: nine stays per switch.
PRIOR_STAYS, PRIOR_SWITCHES = 9.0, 1.0
MAX_ITERATIONS, TOLERANCE = 200, 1e-4

OUTPUT_COLUMNS = (
    "downturn_probability",
    "filtered_probability",
    "downturn_drift",
    "recovery_drift",
    "downturn_duration",
    "recovery_duration",
    "converged",
)


class Model(NamedTuple):
    """Model parameters in standardised units, with one entry per series."""

    rising_mean: np.ndarray
    falling_mean: np.ndarray
    variance: np.ndarray
    stay_rising: np.ndarray
    stay_falling: np.ndarray

    def with_rising_on_top(self) -> "Model":
        """Swap regime labels where needed so that the rising regime has the higher mean."""
        swapped = Model(
            self.falling_mean,
            self.rising_mean,
            self.variance,
            self.stay_falling,
            self.stay_rising,
        )
        return Model(*np.where(self.rising_mean >= self.falling_mean, self, swapped))


# Initial parameters assume short, steep downturns and long, gradual recoveries.
INITIAL_MODEL = Model(1.0, -0.3, variance=0.5, stay_rising=0.85, stay_falling=0.95)


def regime_step(change_column: str) -> Step:
    """Return a step that adds `OUTPUT_COLUMNS`, null if the changes are too few or constant.

    The downturn is the regime with the higher mean change. ``downturn_probability`` is conditioned
    on the whole series, and ``filtered_probability`` on the changes up to the current row, using
    the same parameters. Drifts are the regimes' mean changes, and durations are their expected
    lengths in rows. ``converged`` is 1 if the fit converged within `MAX_ITERATIONS`, otherwise 0.
    """
    return Step(
        _fit, (change_column,), dict.fromkeys(OUTPUT_COLUMNS, "double"), stacked=True
    )


def _fit(lengths: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, ...]:
    observed = np.ma.masked_invalid(changes)
    mean = observed.mean(axis=0).filled(0)
    std = observed.std(axis=0).filled(0)
    fittable = np.flatnonzero(
        (observed.count(axis=0) >= MIN_CHANGES) & (std >= MIN_SPREAD)
    )
    mean, std = mean[fittable], std[fittable]
    z_scores = (changes[:, fittable] - mean) / std

    # Track convergence per series so that results do not depend on the rest of the batch.
    parameters = np.outer(INITIAL_MODEL, np.ones(len(fittable)))
    active = np.arange(len(fittable))
    for _ in range(MAX_ITERATIONS):
        if not len(active):
            break
        updated = np.array(
            _run_em_iteration(z_scores[:, active], Model(*parameters[:, active]))
        )
        unconverged = np.abs(updated - parameters[:, active]).max(axis=0) > TOLERANCE
        parameters[:, active], active = updated, active[unconverged]

    model = Model(*parameters).with_rising_on_top()
    _, filtered, smoothed = _forward_backward(z_scores, model)
    results = (
        smoothed,
        filtered,
        mean + std * model.rising_mean,
        mean + std * model.falling_mean,
        1 / (1 - model.stay_rising),
        1 / (1 - model.stay_falling),
        ~np.isin(np.arange(len(fittable)), active),
    )
    outputs = np.full((len(results), lengths.max(), len(lengths)), np.nan)
    for output, result in zip(outputs, results, strict=True):
        output[:, fittable] = result
    return tuple(outputs)


def _student_t_weights(
    z_scores: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Return Student's t weights, which are near 1 at the mean and small for outliers."""
    return (DEGREES_OF_FREEDOM + 1) / (
        DEGREES_OF_FREEDOM + (z_scores - mean) ** 2 / variance
    )


def _forward_backward(z_scores: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
    """Return the predicted, filtered and smoothed probabilities of the rising regime."""
    likelihood_ratio = _student_t_weights(z_scores, model.rising_mean, model.variance)
    likelihood_ratio /= _student_t_weights(z_scores, model.falling_mean, model.variance)
    likelihood_ratio = np.nan_to_num(likelihood_ratio, nan=1.0) ** (
        (DEGREES_OF_FREEDOM + 1) / 2
    )

    entry_prob = 1 - model.stay_falling
    persistence = model.stay_rising + model.stay_falling - 1
    predicted, filtered = np.empty((2, *z_scores.shape))
    prob = entry_prob / (1 - persistence)
    for t in range(len(z_scores)):
        predicted[t] = prob = entry_prob + persistence * prob
        filtered[t] = prob = 1 / (1 + (1 / prob - 1) / likelihood_ratio[t])

    given_next_rising = filtered[:-1] * model.stay_rising / predicted[1:]
    given_next_falling = filtered[:-1] * (1 - model.stay_rising) / (1 - predicted[1:])
    smoothed = filtered.copy()
    gain = given_next_rising - given_next_falling
    for t in reversed(range(len(z_scores) - 1)):
        smoothed[t] = given_next_falling[t] + gain[t] * smoothed[t + 1]
    return predicted, filtered, smoothed


def _run_em_iteration(z_scores: np.ndarray, model: Model) -> Model:
    """Run one EM iteration, giving zero weight to missing changes and padding."""
    predicted, filtered, smoothed = _forward_backward(z_scores, model)
    observed = np.isfinite(z_scores)
    values = np.nan_to_num(z_scores)

    def update_regime(p_smooth, p_filt, p_pred, mean, p_stay) -> tuple[np.ndarray, ...]:
        weight = observed * p_smooth * _student_t_weights(values, mean, model.variance)
        new_mean = (weight * values).sum(axis=0) / (weight.sum(axis=0) + TOLERANCE)
        stays = (observed[1:] * p_filt[:-1] * p_stay * p_smooth[1:] / p_pred[1:]).sum(
            axis=0
        ) + PRIOR_STAYS
        transitions = (
            (observed[1:] * p_smooth[:-1]).sum(axis=0) + PRIOR_STAYS + PRIOR_SWITCHES
        )
        return (
            new_mean,
            (weight * (values - new_mean) ** 2).sum(axis=0),
            stays / transitions,
        )

    rising = update_regime(
        smoothed, filtered, predicted, model.rising_mean, model.stay_rising
    )
    falling = update_regime(
        1 - smoothed,
        1 - filtered,
        1 - predicted,
        model.falling_mean,
        model.stay_falling,
    )
    # One pseudo-observation of unit size prevents variance collapse on repeated values.
    variance = (rising[1] + falling[1] + 1) / (observed.sum(axis=0) + 1)
    return Model(rising[0], falling[0], variance, rising[2], falling[2])
