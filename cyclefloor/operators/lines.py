"""Linear interpolation and extrapolation from a series' anchors, as window expressions.

The input must have a ``pos`` row number column and a 0/1 column that flags the anchors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, max_by, min_by, struct, when

from cyclefloor.series import Series


def anchor_values(series: Series, anchor_col: str = "is_peak") -> Column:
    """Return the value on anchor rows and null elsewhere."""
    return when(col(anchor_col) == 1, col(series.value))


def incoming_slope(series: Series, anchor_col: str = "is_peak") -> Column:
    """Return the slope from the previous anchor, on every anchor row except the first."""
    current = _anchor_point(series, anchor_col)
    preceding_window = series.ordered.rowsBetween(Window.unboundedPreceding, -1)
    previous = last(current, ignorenulls=True).over(preceding_window)
    return (current["value"] - previous["value"]) / (current["pos"] - previous["pos"])


def edge_slopes(slope_col: str, anchor_col: str = "is_peak") -> tuple[Column, Column]:
    """Aggregate an `incoming_slope` column to the slopes of the first and last segments.

    Both are 0 for a series with one anchor and null for a series with none.
    """
    pos = when(col(slope_col).isNotNull(), col("pos"))
    default = when(F.max(anchor_col) == 1, 0.0)
    return coalesce(min_by(slope_col, pos), default), coalesce(
        max_by(slope_col, pos), default
    )


def interpolate_linear(
    panel: DataFrame, series: Series, anchor_col: str = "is_peak"
) -> DataFrame:
    """Add three piecewise linear curves through the anchors, which differ only in extrapolation.

    ``curve_inside`` is null outside the anchors. ``curve_held`` forward-fills the last anchor.
    ``curve_extended`` extends the first and last segments, and is constant with a single anchor.
    """
    point = _anchor_point(series, anchor_col)
    with_anchors = (
        panel.withColumn("_slope", incoming_slope(series, anchor_col))
        .withColumns(
            {
                "_before": last(point, ignorenulls=True).over(series.so_far),
                "_slope_before": last("_slope", ignorenulls=True).over(series.so_far),
            }
        )
        .withColumns(
            {
                "_after": last(point, ignorenulls=True).over(series.from_here),
                "_slope_after": last("_slope", ignorenulls=True).over(series.from_here),
            }
        )
    )
    next_anchor_line = _line(col("_after"), col("_slope_after"))
    previous_anchor_line = _line(col("_before"), col("_slope_before"))
    interpolated = when(col("_before").isNotNull(), next_anchor_line)
    return with_anchors.select(
        *panel.columns,
        interpolated.alias("curve_inside"),
        coalesce(interpolated, col("_before.value")).alias("curve_held"),
        coalesce(next_anchor_line, previous_anchor_line).alias("curve_extended"),
    )


def _anchor_point(series: Series, anchor_col: str) -> Column:
    return when(col(anchor_col) == 1, struct("pos", col(series.value).alias("value")))


def _line(point: Column, slope: Column) -> Column:
    return point["value"] + coalesce(slope, lit(0.0)) * (col("pos") - point["pos"])
