"""Estimate every series for multiple threshold multipliers in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct

from cyclefloor.operators.dating import dating_step, series_threshold
from cyclefloor.operators.sequential import run_steps
from cyclefloor.operators.spline import curve_step
from cyclefloor.series import Series


def sweep_multipliers(
    panel: DataFrame,
    series: Series,
    multipliers: Sequence[Column | float],
    curves: bool = False,
) -> DataFrame:
    """Return one row per input row and ``trial`` multiplier, with turning point flags and episode.

    ``trial_no`` is the zero-based trial index. If ``curves`` is true, each trial's unclamped
    ``curve`` is included. Trials are held as columns while the panel is sorted and scanned, and
    are only exploded into rows afterwards.
    """
    result_cols = [
        "trial",
        "is_peak",
        "is_trough",
        "episode",
        *(["curve"] if curves else []),
    ]
    indices = range(len(multipliers))
    steps = [dating_step(series, f"_threshold_{n}", suffix=f"_{n}") for n in indices]
    if curves:
        steps += [
            curve_step(series, f"curve_{n}", anchor=f"is_peak_{n}") for n in indices
        ]

    thresholds = {
        f"_threshold_{n}": col("_deviation") * multipliers[n] for n in indices
    }
    prepared = panel.withColumn(
        "_deviation", series_threshold(series, 1.0)
    ).withColumns(thresholds)
    trial_structs = [
        struct(*(col(f"{name}_{n}").alias(name) for name in result_cols))
        for n in indices
    ]
    return (
        run_steps(prepared, series, *steps)
        .withColumns({f"trial_{n}": lit(multipliers[n]) for n in indices})
        .select(
            *panel.columns,
            posexplode(array(*trial_structs)).alias("trial_no", "_result"),
        )
        .select(*panel.columns, "trial_no", "_result.*")
    )
