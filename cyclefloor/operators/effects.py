"""Two-way fixed effects on an unbalanced panel, solved directly rather than by iteration.

With the unit effects eliminated, a group's period effects satisfy a linear system of one equation
per period, regardless of the number of units. Spark aggregates the coefficients of that system,
whose size is bounded by the number of periods.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    size,
    struct,
    transform,
)

from cyclefloor.operators.graph import label_components
from cyclefloor.workspace import materialize


def fit_two_way_fixed_effects(panel: DataFrame) -> DataFrame:
    """Decompose ``value`` by least squares into ``unit_effect + period_effect + residual``.

    ``panel`` has one row per ``unit`` and integer ``period``. Each unit belongs to one ``group``
    (a string), and period effects are estimated per group. They are normalized to a mean of 0 over
    the rows of each connected component.
    """
    unit_window = Window.partitionBy("unit")
    value = col("value")
    panel = materialize(
        panel.withColumn("deviation", value - avg(value).over(unit_window)), "effects"
    )

    totals = panel.groupBy("group", "period").agg(
        count("*").alias("n_rows"), F.sum("deviation").alias("deviation")
    )
    period_effects = (
        totals.groupBy("group")
        .cogroup(_build_overlap_deltas(panel).groupBy("group"))
        .applyInArrow(
            _solve_period_effects, "group string, period int, period_effect double"
        )
    )
    adjusted_value = value - col("period_effect")
    return (
        panel.drop("deviation")
        .join(materialize(period_effects, "period-effects"), ["group", "period"])
        .withColumn("unit_effect", avg(adjusted_value).over(unit_window))
        .withColumn("residual", adjusted_value - col("unit_effect"))
    )


def _build_overlap_deltas(panel: DataFrame) -> DataFrame:
    """Build the period-by-period unit overlap matrix as a sparse 2D difference array.

    A unit covers a few contiguous period ranges, so it adds a few rectangles to the matrix.
    Only their corners are aggregated, which takes four entries for a unit without gaps.
    """
    periods = col("periods")
    next_periods = transform(periods, lambda period: period + 1)

    def to_signed_edges(boundaries: Column, sign: int) -> Column:
        return transform(
            boundaries,
            lambda period: struct(period.alias("at"), lit(sign).alias("sign")),
        )

    range_starts = to_signed_edges(array_except(periods, next_periods), 1)
    range_ends = to_signed_edges(array_except(next_periods, periods), -1)
    sign = col("row.sign") * col("column.sign")
    return (
        panel.groupBy("group", "unit")
        .agg(collect_list("period").alias("periods"))
        .select(
            "group",
            size(periods).alias("n"),
            concat(range_starts, range_ends).alias("edges"),
        )
        .withColumn("row", explode("edges"))
        .withColumn("column", explode("edges"))
        .groupBy("group", col("row.at").alias("row"), col("column.at").alias("column"))
        .agg(F.sum(sign).alias("n_units"), F.sum(sign / col("n")).alias("weight"))
    )


def _solve_period_effects(totals: pa.Table, steps: pa.Table) -> pa.Table:
    totals = totals.sort_by("period")
    periods = totals["period"].to_numpy()
    n_rows = totals["n_rows"].to_numpy().astype(float)
    corner_indices = tuple(
        periods.searchsorted(steps[axis].to_numpy()) for axis in ("row", "column")
    )

    def reconstruct_matrix(column: str) -> np.ndarray:
        matrix = np.zeros((len(periods) + 1, len(periods) + 1))
        np.add.at(matrix, corner_indices, steps[column].to_numpy())
        return matrix.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]

    # Effects are identified only up to a constant per component; this term fixes their mean at 0.
    components = label_components(
        len(periods), *np.nonzero(reconstruct_matrix("n_units"))
    )
    n_component_rows = np.bincount(components, n_rows)[components]
    centring = (
        (components[:, None] == components)
        * np.outer(n_rows, n_rows)
        / n_component_rows
    )

    coefficients = np.diag(n_rows) - reconstruct_matrix("weight") + centring
    effects = np.linalg.solve(coefficients, totals["deviation"].to_numpy())
    return totals.select(["group", "period"]).append_column(
        "period_effect", pa.array(effects)
    )
