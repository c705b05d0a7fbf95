"""Spline interpolation through a series' anchors, using row position as the x-axis."""

from functools import partial

import numpy as np

from cyclefloor.operators.sequential import Step
from cyclefloor.series import Series


def curve_step(
    series: Series, output: str, anchor: str = "is_peak", shift: int = 0
) -> Step:
    """Return a step that runs `interpolate_anchors` on ``anchor`` rows, offset by ``shift`` rows.

    A shifted anchor takes the value at its new position and is dropped if it is out of bounds.
    """
    return Step(partial(_draw, shift=shift), (series.value, anchor), {output: "double"})


def interpolate_anchors(values: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Interpolate through the anchors and evaluate the curve at every row of the series.

    Returns NaN for no anchors, a constant for one and a line for two. Three or more give a
    quadratic spline with knots at the interval midpoints, except in the first and last intervals.
    Beyond the outer anchors, the curve is extrapolated linearly along the first and last chords.
    """
    if len(anchors) < 2:
        return np.full(len(values), values[anchors[0]] if len(anchors) else np.nan)

    anchor_values = values[anchors]
    widths = anchors[1:] - anchors[:-1]
    slopes = (anchor_values[1:] - anchor_values[:-1]) / widths
    curvature = _curvature_at_anchors(widths.tolist(), slopes.tolist())

    # Interpolate linearly, then add a quadratic correction that is 0 at the nearest anchor.
    position = np.arange(len(values))
    interval = anchors[1:-1].searchsorted(position)
    left_distance = position - anchors[interval]
    right_distance = anchors[interval + 1] - position
    past_midpoint = left_distance > right_distance
    near = interval + past_midpoint
    far = interval + ~past_midpoint
    distance = np.maximum(np.minimum(left_distance, right_distance), 0)
    slope_offset = widths[interval] * (3 * curvature[near] + curvature[far]) / 8
    correction = distance * (curvature[near] * distance / 2 - slope_offset)
    return (
        anchor_values[near] + slopes[interval] * (position - anchors[near]) + correction
    )


def _curvature_at_anchors(widths: list[int], slopes: list[float]) -> np.ndarray:
    """Return the second derivative ``a`` of the spline at each anchor.

    With interval widths ``h`` and chord slopes ``s``, matching value and slope at the midpoints
    gives ``h[i-1] a[i-1] + 3 (h[i-1] + h[i]) a[i] + h[i] a[i+1] = 8 (s[i] - s[i-1])`` at inner
    anchors, and an outer anchor shares its neighbour's curvature. The system is tridiagonal and
    diagonally dominant, so it is solved with the Thomas algorithm.
    """
    if len(widths) < 2:
        return np.zeros(2)
    # After the forward sweep, a[i] = offset[i] + weight[i] * a[i + 1].
    offset, weight = [0.0], [1.0]
    for i in range(1, len(widths)):
        left, right = widths[i - 1], widths[i]
        pivot = 3 * (left + right) + left * weight[-1]
        offset.append((8 * (slopes[i] - slopes[i - 1]) - left * offset[-1]) / pivot)
        weight.append(-right / pivot)
    reversed_curvature = [offset[-1] / (1 - weight[-1])]
    for constant, factor in zip(reversed(offset), reversed(weight), strict=True):
        reversed_curvature.append(constant + factor * reversed_curvature[-1])
    return np.array(reversed_curvature[::-1])


def _draw(values: np.ndarray, is_anchor: np.ndarray, shift: int) -> tuple[np.ndarray]:
    anchors = np.flatnonzero(is_anchor == 1) + shift
    return (
        interpolate_anchors(values, anchors[(anchors >= 0) & (anchors < len(values))]),
    )
