"""Floor estimation: date the cycles of each series, fit a curve through its peaks and clamp it."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from cyclefloor.functions.gaps import clamp_floor
from cyclefloor.operators.dating import date_cycles
from cyclefloor.operators.episodes import pace_step, peak_shift_step
from cyclefloor.operators.panel import first_difference, filter_finite, series_position
from cyclefloor.operators.sequential import Step, run_steps
from cyclefloor.operators.spline import curve_step
from cyclefloor.series import Series

# Peaks tend to be dated late, so the standard robustness check shifts them one row earlier.
ONE_ROW_EARLIER = -1


def estimate_floor(
    panel: DataFrame,
    series: Series,
    multiplier: Column | float = 1.0,
    hard_bound: Column | bool = True,
    difference: str | None = None,
) -> DataFrame:
    """Run the full estimator on any panel, dropping rows without a finite value.

    Adds the columns of `fit_floor`, the row number ``pos`` and each episode's ``pace``. Pass a
    ``difference`` column if first differences were computed before the panel was trimmed.
    """
    panel = filter_finite(panel, series).withColumns(
        {"pos": series_position(series), "_difference": _difference(series, difference)}
    )
    fitted = fit_floor(
        panel, series, multiplier, hard_bound, then=[pace_step("_difference")]
    )
    return fitted.drop("_difference")


def fit_floor(
    panel: DataFrame,
    series: Series,
    multiplier: Column | float = 1.0,
    hard_bound: Column | bool = True,
    shifts: Mapping[str, int] | None = None,
    then: Sequence[Step] = (),
) -> DataFrame:
    """Date cycles and fit floors on a panel of finite doubles, in one shuffle and one Python pass.

    Adds ``is_peak``, ``is_trough``, ``episode``, ``cycle``, the unclamped ``curve``, the ``floor``
    and the ``gap`` above it; the last three are null for a series without a peak. Where
    ``hard_bound`` is true, the floor is clamped between 0 and the value. ``shifts`` maps suffixes
    to row offsets: each adds a ``curve<suffix>`` and a ``floor<suffix>`` refitted with the peaks
    shifted by that offset. Steps in ``then`` run in the same pass.
    """
    shifts = {"": 0, **(shifts or {})}
    curves = date_cycles(
        panel, series, multiplier, then=[*_curve_steps(series, shifts), *then]
    )
    return clamp_curves(curves, series, hard_bound, shifts)


def fit_floor_through_peaks(
    flagged: DataFrame,
    series: Series,
    hard_bound: Column | bool = True,
    shifts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add curves, floors and the gap as `fit_floor` does, using the existing ``is_peak`` flags."""
    shifts = {"": 0, **(shifts or {})}
    curves = run_steps(flagged, series, *_curve_steps(series, shifts))
    return clamp_curves(curves, series, hard_bound, shifts)


def shifted_floor(
    panel: DataFrame,
    series: Series,
    multiplier: Column | float = 1.0,
    hard_bound: Column | bool = True,
    difference: str | None = None,
    shift: int = ONE_ROW_EARLIER,
) -> DataFrame:
    """Run `fit_floor` and add a second fit with every peak shifted by ``shift`` rows.

    Troughs are unchanged and cycle dating is not rerun. The second set of flags, episodes, cycles,
    pace and floor has the suffix ``_lb``; that floor may be above or below the baseline floor.
    """
    panel = filter_finite(panel, series).withColumn(
        "_difference", _difference(series, difference)
    )
    steps = [peak_shift_step(shift, "_lb"), pace_step("_difference", "_lb")]
    fitted = fit_floor(
        panel, series, multiplier, hard_bound, shifts={"_lb": shift}, then=steps
    )
    return fitted.withColumn("is_trough_lb", col("is_trough")).drop("_difference")


def _difference(series: Series, difference_col: str | None) -> Column:
    return col(difference_col) if difference_col else first_difference(series)


def _curve_steps(series: Series, shifts: Mapping[str, int]) -> list[Step]:
    return [
        curve_step(series, f"curve{suffix}", shift=shift)
        for suffix, shift in shifts.items()
    ]


def clamp_curves(
    curves: DataFrame,
    series: Series,
    hard_bound: Column | bool,
    suffixes: Iterable[str],
) -> DataFrame:
    """Add a ``floor<suffix>`` for each ``curve<suffix>``, and the ``gap`` to the baseline floor."""
    value = col(series.value)
    floors = {
        f"floor{suffix}": when(
            lit(hard_bound), clamp_floor(col(f"curve{suffix}"), value)
        ).otherwise(col(f"curve{suffix}"))
        for suffix in suffixes
    }
    return curves.withColumns(floors).withColumn("gap", value - col("floor"))
