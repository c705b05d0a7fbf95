"""Point-in-time backtests: run the estimator at each point of a series without look-ahead."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, stddev_samp

from cyclefloor.functions.gaps import clamp_floor
from cyclefloor.operators.dating import date_cycles, find_turning_points, turn_kind
from cyclefloor.operators.floor import fit_floor
from cyclefloor.operators.sequential import Step
from cyclefloor.series import Series


def backtest_floor(
    panel: DataFrame, series: Series, multiplier: Column | float = 1.0
) -> DataFrame:
    """Run `fit_floor` and add the point-in-time columns ``n_peaks_known`` and ``realtime_gap``.

    Each new row changes the threshold and can move any earlier turning point, so every prefix is
    rescanned. This runs in the pass that fits the final floor; no history is copied or shuffled.
    """
    replay = Step(
        _replay_floor_fit,
        inputs=(series.value, "_threshold_then"),
        outputs={"n_peaks_known": "bigint", "_curve_then": "double"},
    )
    panel = _with_realtime_threshold(panel, series, multiplier)
    fitted = fit_floor(panel, series, multiplier, then=[replay])
    value = col(series.value)
    realtime_gap = value - clamp_floor(col("_curve_then"), value)
    return fitted.withColumn("realtime_gap", realtime_gap).drop(
        "_threshold_then", "_curve_then"
    )


def backtest_dating(
    panel: DataFrame, series: Series, multiplier: Column | float = 1.0
) -> DataFrame:
    """Return a panel's turning points and when each was detected. Times must be integers.

    ``first_reported`` is the earliest time at which the point was detected from the data so far,
    and ``settled`` is the time from which it was always detected.
    """
    replay = Step(
        _track_reports,
        inputs=(series.time, series.value, "_threshold_then"),
        outputs={"first_reported": "bigint", "settled": "bigint"},
    )
    panel = _with_realtime_threshold(panel, series, multiplier)
    dated = date_cycles(panel, series, multiplier, then=[replay]).withColumn(
        "kind", turn_kind()
    )
    return dated.dropna(subset="kind").select(*series.row_key, "kind", *replay.outputs)


def _with_realtime_threshold(
    panel: DataFrame, series: Series, multiplier: Column | float
) -> DataFrame:
    stddev = stddev_samp(series.value).over(series.so_far)
    return panel.withColumn("_threshold_then", stddev * multiplier)


def _iter_realtime_turning_points(
    values: np.ndarray, thresholds: np.ndarray
) -> Iterator[list[int]]:
    """Yield the turning points of each prefix of the series."""
    levels = values.tolist()
    negated = (-values).tolist()
    for length, threshold in enumerate(thresholds.tolist(), start=1):
        yield find_turning_points(levels[:length], negated[:length], threshold)


def _replay_floor_fit(
    values: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point-in-time peak count and floor curve for each row.

    A prefix always ends after its last peak, so only the curve's last segment is extrapolated.
    """
    levels = values.tolist()
    n_peaks = np.zeros(len(levels), np.int64)
    curve = np.full(len(levels), np.nan)
    for row, turns in enumerate(_iter_realtime_turning_points(values, thresholds)):
        if not (peaks := turns[0::2]):
            continue
        last_peak, slope = peaks[-1], 0.0
        if len(peaks) > 1:
            slope = (levels[last_peak] - levels[peaks[-2]]) / (last_peak - peaks[-2])
        n_peaks[row], curve[row] = len(peaks), levels[last_peak] + slope * (
            row - last_peak
        )
    return n_peaks, curve


def _track_reports(
    times: np.ndarray, values: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the times at which each final turning point was first reported and settled.

    Points are keyed by row and kind, where kind is the parity of the point's index among the turns.
    """
    first_seen, seen_since = {}, {}
    for time, turns in zip(
        times.tolist(), _iter_realtime_turning_points(values, thresholds), strict=True
    ):
        points = [(row, i % 2) for i, row in enumerate(turns)]
        seen_since = {point: seen_since.get(point, time) for point in points}
        first_seen = seen_since | first_seen
    first_reported, settled = np.zeros((2, len(values)), np.int64)
    for (row, kind), time in seen_since.items():
        first_reported[row], settled[row] = first_seen[row, kind], time
    return first_reported, settled
