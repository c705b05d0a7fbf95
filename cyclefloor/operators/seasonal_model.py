"""Model-based seasonal adjustment of monthly series, similar to that of statistical offices.

Gaps and level shifts are corrected first so that they do not distort the seasonal component. The
airline model is then fitted to both the series and its logarithm. The fit with the higher
likelihood gives an additive or multiplicative seasonal component that may vary over time.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cyclefloor.functions.parsing import finite_or_null
from cyclefloor.functions.periods import month_index
from cyclefloor.operators.airline import (
    MONTHS_PER_YEAR,
    fit_airline,
    seasonal_component,
)
from cyclefloor.operators.sequential import Step, run_steps
from cyclefloor.series import Series

MIN_MONTHS = 3 * MONTHS_PER_YEAR
MIN_PER_CALENDAR_MONTH = 2
# Threshold, in robust standard deviations, above which a monthly change is a level shift.
LEVEL_SHIFT_SIGMAS = 4.0
MAD_SCALE_FACTOR = 1.4826


def seasonal_adjust_by_model(
    panel: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each listed column of a monthly panel with its adjusted series; ``time`` is a date.

    Missing values stay null. The whole series is null if it has under three years of values or
    fewer than two observations for any calendar month.
    """
    finite_values = {name: finite_or_null(col(name).cast("double")) for name in columns}
    prepared_df = panel.withColumns({"_month": month_index(time), **finite_values})
    steps = [
        Step(_adjust, ("_month", name), {f"_{name}_sa": "double"}) for name in columns
    ]
    adjusted_df = run_steps(
        prepared_df, Series(tuple(keys), "_month", columns[0]), *steps
    )
    result_df = adjusted_df.withColumns({name: col(f"_{name}_sa") for name in columns})
    return result_df.select(*panel.columns)


def _adjust(months: np.ndarray, values: np.ndarray) -> tuple[np.ndarray]:
    adjusted = np.full(len(values), np.nan)
    is_valid = ~np.isnan(values)
    month_counts = np.bincount(
        months[is_valid] % MONTHS_PER_YEAR, minlength=MONTHS_PER_YEAR
    )
    if is_valid.sum() < MIN_MONTHS or month_counts.min() < MIN_PER_CALENDAR_MONTH:
        return (adjusted,)
    offsets = months[is_valid] - months[is_valid][0]
    values = values[is_valid]
    observed = np.bincount(offsets)
    gaps = np.flatnonzero(observed == 0)

    cleaned, shifts = _build_initial_estimate(offsets, values)
    model = fit_airline(cleaned, observed)
    is_multiplicative = False
    if (values > 0).all():
        log_cleaned, log_shifts = _build_initial_estimate(offsets, np.log(values))
        log_model = fit_airline(log_cleaned, observed)
        # Rescale by the geometric mean to make the two likelihoods comparable.
        is_multiplicative = (
            log_model.variance * np.exp(2 * np.log(values).mean()) < model.variance
        )

    if is_multiplicative:
        factors = np.exp(seasonal_component(log_cleaned, gaps, log_shifts, log_model))
        # Factors whose logs sum to zero average slightly above 1, which would bias the level down.
        full_year_factors = factors[: len(factors) // MONTHS_PER_YEAR * MONTHS_PER_YEAR]
        adjusted[is_valid] = values / factors[offsets] * full_year_factors.mean()
    else:
        adjusted[is_valid] = (
            values - seasonal_component(cleaned, gaps, shifts, model)[offsets]
        )
    return (adjusted,)


def _build_initial_estimate(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the series with gaps filled and level shifts removed, and the shift positions.

    Imputes each calendar month's median change, using only changes that end in an observed month.
    """
    all_offsets = np.arange(offsets[-1] + 1)
    change_indices = offsets[1:] - 1
    changes = np.full(
        math.ceil(offsets[-1] / MONTHS_PER_YEAR) * MONTHS_PER_YEAR, np.nan
    )
    changes[change_indices] = np.diff(values) / np.diff(offsets)
    medians = np.resize(
        np.nanmedian(changes.reshape(-1, MONTHS_PER_YEAR), axis=0), offsets[-1]
    )

    baseline = np.append(0, medians.cumsum())
    residuals = np.diff(np.interp(all_offsets, offsets, values - baseline[offsets]))
    abs_residuals = np.abs(residuals[change_indices])
    robust_std = max(MAD_SCALE_FACTOR * np.median(abs_residuals), abs_residuals.mean())
    is_shift = np.abs(residuals) > LEVEL_SHIFT_SIGMAS * robust_std
    return (
        baseline + np.append(0, (residuals * ~is_shift).cumsum()),
        np.flatnonzero(is_shift) + 1,
    )
