"""Segment flagged series into episodes (between turning points) and cycles (peak to peak).

The window expressions accept any 0/1 flags, detected or announced. The steps compute equivalent
columns during the cycle dating pass, which avoids another shuffle. Peaks and troughs need not
alternate, and a row may have both flags.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    max_by,
    when,
)

from cyclefloor.operators.sequential import Step
from cyclefloor.series import Series

INITIAL = "initial"
DOWNTURN = "downturn"
RECOVERY = "recovery"


def episode_ids(
    series: Series, peak: str = "is_peak", trough: str = "is_trough"
) -> Column:
    """Number episodes from 0. A turning point ends its episode; a row with both flags gets its own."""
    return F.sum(col(peak) + col(trough)).over(series.so_far) - greatest(peak, trough)


def cycle_ids(series: Series, peak: str = "is_peak") -> Column:
    """Number cycles from 0 by counting the peaks on preceding rows."""
    return F.sum(peak).over(series.so_far) - col(peak)


def pace_step(difference_col: str, suffix: str = "") -> Step:
    """Build a step that adds ``pace<suffix>``, the `compute_episode_pace` of ``episode<suffix>``."""
    inputs = (difference_col, f"episode{suffix}")
    return Step(
        lambda *columns: (compute_episode_pace(*columns),),
        inputs,
        {f"pace{suffix}": "double"},
    )


def peak_shift_step(shift: int, suffix: str) -> Step:
    """Build a step that adds suffixed ``is_peak``, ``episode`` and ``cycle`` after `shift_peaks`."""

    def shift_and_renumber(
        is_peak: np.ndarray, is_trough: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        shifted = shift_peaks(is_peak, shift)
        return (
            shifted,
            (shifted + is_trough).cumsum() - (shifted | is_trough),
            shifted.cumsum() - shifted,
        )

    outputs = {
        f"is_peak{suffix}": "int",
        f"episode{suffix}": "bigint",
        f"cycle{suffix}": "bigint",
    }
    return Step(shift_and_renumber, ("is_peak", "is_trough"), outputs)


def compute_episode_pace(differences: np.ndarray, episodes: np.ndarray) -> np.ndarray:
    """Return the episode's mean first difference for each row of a series, ignoring NaNs."""
    is_valid = ~np.isnan(differences)
    counts = np.bincount(episodes, is_valid)
    totals = np.bincount(episodes, np.where(is_valid, differences, 0.0))
    return (totals / np.where(counts > 0, counts, np.nan))[episodes]


def shift_peaks(is_peak: np.ndarray, shift: int) -> np.ndarray:
    """Shift peak flags by ``shift`` rows (negative is earlier), dropping any out of bounds."""
    indices = np.flatnonzero(is_peak == 1) + shift
    shifted = np.zeros(len(is_peak), np.int32)
    shifted[indices[(indices >= 0) & (indices < len(shifted))]] = 1
    return shifted


def follows_peak(series: Series) -> Column:
    """Return whether the previous flagged row is a peak and not a trough; null if there is none."""
    is_peak_only = when(col("is_trough") == 1, False).when(col("is_peak") == 1, True)
    preceding_window = series.ordered.rowsBetween(Window.unboundedPreceding, -1)
    return last(is_peak_only, ignorenulls=True).over(preceding_window)


def is_downturn() -> Column:
    """Return whether a detected ``episode`` runs from a peak to a trough."""
    return col("episode") % 2 == 1


def phase_name() -> Column:
    """Label a detected ``episode`` as ``initial``, ``downturn`` or ``recovery``."""
    return (
        when(col("episode") == 0, INITIAL)
        .when(is_downturn(), DOWNTURN)
        .otherwise(RECOVERY)
    )


def summarize_episodes(
    dated: DataFrame, series: Series, *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per detected episode, including any ``extra_aggs``.

    An episode spans ``n_rows`` rows from ``first_time`` to ``last_time``. ``change`` is its last
    value minus the value at the previous turning point. It is ``complete`` if it has a turning
    point at both ends.
    """
    episodes = dated.groupBy(*series.keys, "episode").agg(
        F.min(series.time).alias("first_time"),
        F.max(series.time).alias("last_time"),
        count("*").alias("n_rows"),
        max_by(series.value, series.time).alias("last_value"),
        F.max(col("is_peak") + col("is_trough")).alias("n_turns"),
        *extra_aggs,
    )
    episode_window = Window.partitionBy(*series.keys).orderBy("episode")
    return episodes.withColumns(
        {
            "phase": phase_name(),
            "change": col("last_value") - lag("last_value").over(episode_window),
            "complete": (col("episode") > 0) & (col("n_turns") > 0),
        }
    ).drop("last_value", "n_turns")


def summarize_cycles(
    dated: DataFrame, series: Series, *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per complete peak-to-peak cycle, including any ``extra_aggs``.

    A cycle excludes its starting peak and includes its ending peak. ``rise`` and ``fall`` are the
    trough value minus the values at those two peaks, respectively.
    """
    is_peak = col("is_peak") == 1
    is_trough = col("is_trough") == 1
    time = col(series.time)
    value = col(series.value)
    cycles = dated.groupBy(*series.keys, "cycle").agg(
        F.max(when(is_trough, time)).alias("trough_time"),
        F.max(when(is_peak, time)).alias("end_time"),
        F.max(when(is_trough, value)).alias("trough_value"),
        F.max(when(is_peak, value)).alias("end_value"),
        count_if(is_downturn()).alias("downturn_rows"),
        count_if(~is_downturn()).alias("recovery_rows"),
        *extra_aggs,
    )
    cycle_window = Window.partitionBy(*series.keys).orderBy("cycle")
    return (
        cycles.withColumns(
            {
                "start_time": lag("end_time").over(cycle_window),
                "rise": col("trough_value") - lag("end_value").over(cycle_window),
                "fall": col("trough_value") - col("end_value"),
            }
        )
        .dropna(subset=["start_time", "end_time"])
        .drop("trough_value", "end_value")
    )
