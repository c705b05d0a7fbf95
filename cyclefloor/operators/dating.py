"""Business cycle dating: detect the alternating peaks and troughs of every series in a panel."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, stddev_samp, when

from cyclefloor.operators.panel import series_position
from cyclefloor.operators.sequential import Step, run_steps
from cyclefloor.series import Series

PEAK, TROUGH = "peak", "trough"


def find_turning_points(
    values: Sequence[float], negated: Sequence[float], threshold: float
) -> list[int]:
    """Return the indices of a series' alternating peaks and troughs, starting with a peak.

    A cursor scans ahead of a candidate row. A move of ``threshold`` away from the candidate
    confirms it, and it is recorded at the next value that is not below it. A lower value advances
    the candidate by one row rather than to the cursor, so a turning point need not be an extremum.
    Troughs use the same rule on ``negated``, the sign-flipped values. The cursor backtracks after
    each turning point, so this cannot be expressed as a window function.
    """
    turns: list[int] = []
    level = values
    opposite = negated
    length = len(values)
    candidate, cursor, confirmed = 1, 2, False
    while cursor < length:
        if level[candidate] > level[cursor]:
            candidate += 1
        elif confirmed:
            turns.append(candidate)
            level, opposite = opposite, level
            candidate = cursor = candidate + 1
            confirmed = False
        else:
            confirmed = level[candidate] + threshold <= level[cursor]
        cursor += 1
    return turns


def series_threshold(series: Series, multiplier: Column | float) -> Column:
    """Return the confirmation threshold: ``multiplier`` sample standard deviations of the level."""
    return stddev_samp(series.value).over(series.whole) * multiplier


def dating_step(series: Series, threshold: str, suffix: str = "") -> Step:
    """Build a step that flags turning points using a threshold column and counts earlier ones."""
    outputs = {
        f"is_peak{suffix}": "int",
        f"is_trough{suffix}": "int",
        f"episode{suffix}": "bigint",
    }
    return Step(flag_turns, (series.value, threshold), outputs)


def date_cycles(
    panel: DataFrame,
    series: Series,
    multiplier: Column | float = 1.0,
    then: Sequence[Step] = (),
) -> DataFrame:
    """Add ``is_peak``, ``is_trough``, ``episode`` and ``cycle`` to a panel of finite values.

    Steps in ``then`` run in the same pass over the sorted series and can read the flags. Peaks and
    troughs alternate, so episodes and cycles are derived from the count of earlier turning points
    without another shuffle.
    """
    panel = panel.withColumn("_threshold", series_threshold(series, multiplier))
    dated = run_steps(panel, series, dating_step(series, "_threshold"), *then).drop(
        "_threshold"
    )
    return dated.withColumn("cycle", ceil(col("episode") / 2))


def turning_points(
    panel: DataFrame, series: Series, multiplier: Column | float = 1.0
) -> DataFrame:
    """Return one row per turning point with its keys, time, ``pos``, ``kind`` and value."""
    dated = date_cycles(
        panel.withColumn("pos", series_position(series)), series, multiplier
    )
    return dated.filter(turn_kind().isNotNull()).select(
        *series.row_key, "pos", turn_kind().alias("kind"), series.value
    )


def turn_kind() -> Column:
    """Return ``peak`` or ``trough`` for a flagged row, otherwise null."""
    return when(col("is_peak") == 1, PEAK).when(col("is_trough") == 1, TROUGH)


def flag_turning_points(
    panel: DataFrame, series: Series, events: DataFrame
) -> DataFrame:
    """Add ``is_peak`` and ``is_trough`` from a table of dated events with a ``kind``.

    Events are deduplicated. Unknown kinds and events without a matching panel row are ignored.
    """
    flags = events.groupBy(*series.row_key).agg(
        F.max((col("kind") == PEAK).cast("int")).alias("is_peak"),
        F.max((col("kind") == TROUGH).cast("int")).alias("is_trough"),
    )
    return panel.join(flags, series.row_key, "left").fillna(0, ["is_peak", "is_trough"])


def flag_turns(values: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a series' peak flags, trough flags and episodes, using its first row's threshold."""
    turns = find_turning_points(
        values.tolist(), (-values).tolist(), float(threshold[0])
    )
    is_peak, is_trough = np.zeros((2, len(values)), np.int32)
    is_peak[turns[0::2]] = 1
    is_trough[turns[1::2]] = 1
    return is_peak, is_trough, np.searchsorted(turns, np.arange(len(values)))
