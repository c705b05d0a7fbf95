"""Estimate floors for several measures of the same economies at once."""

from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dense_rank, inline, lit, struct, when

from cyclefloor.operators.dating import flag_turns, series_threshold
from cyclefloor.operators.episodes import compute_episode_pace, shift_peaks
from cyclefloor.operators.floor import ONE_ROW_EARLIER, clamp_curves
from cyclefloor.operators.panel import first_difference, filter_finite
from cyclefloor.operators.sequential import Step, run_steps
from cyclefloor.operators.spline import interpolate_anchors
from cyclefloor.operators.spreading import repartition_by_hash
from cyclefloor.series import Series

FIT_OUTPUT_TYPES = {
    "is_peak": "int",
    "is_trough": "int",
    "episode": "bigint",
    "cycle": "bigint",
    "pace": "double",
    "curve": "double",
    "curve_lb": "double",
    "borrowed": "boolean",
}

# Maps each result column of a measure to its suffix in wide format.
WIDE_SUFFIXES = {
    "level": "",
    "is_peak": "_peak",
    "is_trough": "_trough",
    "episode": "_episode",
    "cycle": "_cycle",
    "pace": "_pace",
    "level_floor": "_floor",
    "level_floor_lb": "_floor_lb",
    "borrowed": "_borrowed",
}


def stack_measures(
    panel: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    min_partitions: int = 1,
) -> DataFrame:
    """Unpivot to one series per key and ``measure``, with finite ``level`` and its ``level_diff``.

    Rows are repartitioned by key into at least ``min_partitions`` partitions.
    """
    series = _measure_series(keys, time)
    levels = [
        struct(lit(name).alias("measure"), col(name).cast("double").alias("level"))
        for name in measures
    ]
    # Unlike ``unpivot``, this preserves the partitioning by key, which every later step reuses.
    stacked = repartition_by_hash(panel, keys, min_partitions).select(
        *keys, time, inline(array(*levels))
    )
    return filter_finite(stacked, series).withColumn(
        "level_diff", first_difference(series)
    )


def multi_measure_floor(
    stacked: DataFrame,
    keys: Sequence[str],
    time: str,
    reference_measure: str,
    multiplier: Column | float = 1.0,
    shift: int = ONE_ROW_EARLIER,
    hard_bound: Collection[str] | bool = True,
) -> DataFrame:
    """Fit baseline and shifted floors to the output of `stack_measures`, with per-series thresholds.

    A measure without a turning point, such as a monotonic one, falls back to the peaks of
    ``reference_measure``. ``hard_bound`` is either a boolean for all measures or the names of those
    to clamp.
    """
    series = _measure_series(keys, time)
    if not isinstance(hard_bound, bool):
        hard_bound = col("measure").isin(list(hard_bound))

    combined_series = Series(tuple(keys), time, "level")
    prepared = stacked.withColumn(
        "_threshold", series_threshold(series, multiplier)
    ).withColumn("_moment", dense_rank().over(combined_series.ordered))
    step = Step(
        partial(_fit_measures, reference_measure, shift),
        ("measure", "_moment", "level", "level_diff", "_threshold"),
        FIT_OUTPUT_TYPES,
    )
    return (
        clamp_curves(
            run_steps(prepared, combined_series, step), series, hard_bound, ("", "_lb")
        )
        .withColumnsRenamed({"floor": "level_floor", "floor_lb": "level_floor_lb"})
        .select(*series.row_key, *WIDE_SUFFIXES)
    )


def resolve_anchors(
    is_peak: np.ndarray, moments: np.ndarray, reference_peaks: np.ndarray
) -> np.ndarray:
    """Return a series' peak flags or, if it has no peak, flag ``moments`` in ``reference_peaks``."""
    return (
        is_peak if is_peak.any() else np.isin(moments, reference_peaks).astype(np.int32)
    )


def pivot_measures(
    floors: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str]
) -> DataFrame:
    """Pivot the output of `multi_measure_floor` to one row per key and time."""
    columns = [
        F.max(when(col("measure") == measure, col(result_col))).alias(measure + suffix)
        for measure in measures
        for result_col, suffix in WIDE_SUFFIXES.items()
    ]
    return floors.groupBy(*keys, time).agg(*columns)


def _measure_series(keys: Sequence[str], time: str) -> Series:
    return Series((*keys, "measure"), time, "level")


def _fit_measures(
    reference_measure: str,
    shift: int,
    measures: np.ndarray,
    moments: np.ndarray,
    levels: np.ndarray,
    differences: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Date and fit one key's measures, reference first; the fallback copies peaks, not troughs."""
    results = np.empty((len(FIT_OUTPUT_TYPES), len(levels)))
    reference_peaks = moments[:0]
    for measure in sorted(set(measures), key=lambda name: name != reference_measure):
        indices = np.flatnonzero(measures == measure)
        detected_peaks, is_trough, episode = flag_turns(
            levels[indices], thresholds[indices]
        )
        is_peak = resolve_anchors(detected_peaks, moments[indices], reference_peaks)
        if measure == reference_measure:
            reference_peaks = moments[indices][is_peak == 1]
        results[:-1, indices] = (
            is_peak,
            is_trough,
            episode,
            is_peak.cumsum() - is_peak,
            compute_episode_pace(differences[indices], episode),
            interpolate_anchors(levels[indices], np.flatnonzero(is_peak)),
            interpolate_anchors(
                levels[indices], np.flatnonzero(shift_peaks(is_peak, shift))
            ),
        )
        results[-1, indices] = (is_peak != detected_peaks).any()
    return tuple(results)
