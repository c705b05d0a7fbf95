"""Regression and correlation aggregates that return null for insufficient or degenerate data."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# A population variance below this threshold is treated as zero.
MIN_VARIANCE = 1e-12
# Two regressors whose squared correlation is this close to 1 are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12


class LineFit(NamedTuple):
    """Aggregate expressions that describe the least-squares line of y on x."""

    n_pairs: Column
    slope: Column
    intercept: Column
    correlation: Column


class PlaneFit(NamedTuple):
    """Aggregate expressions that describe the least-squares fit of y on two regressors."""

    n_rows: Column
    intercept: Column
    first_slope: Column
    second_slope: Column


def fit_line(x: Column, y: Column, min_pairs: int) -> LineFit:
    """Regress y on x over rows where both are non-null. All aggregates combine map-side."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    n_pairs = count(x)
    covariance = covar_pop(x, y)
    x_variance = var_pop(x)
    y_variance = var_pop(y)
    can_fit = (n_pairs >= min_pairs) & (x_variance >= MIN_VARIANCE)
    slope = when(can_fit, try_divide(covariance, x_variance))
    correlation = when(
        can_fit & (y_variance >= MIN_VARIANCE),
        try_divide(covariance, sqrt(x_variance * y_variance)),
    )
    return LineFit(n_pairs, slope, avg(y) - slope * avg(x), correlation)


def fit_plane(x1: Column, x2: Column, y: Column) -> PlaneFit:
    """Regress non-null y on two non-null regressors; coefficients are null unless unique."""
    u = when(y.isNotNull(), x1)
    v = when(y.isNotNull(), x2)
    u_slope, v_slope = plane_slopes(
        var_pop(u), var_pop(v), covar_pop(u, v), covar_pop(u, y), covar_pop(v, y)
    )
    intercept = avg(y) - u_slope * avg(u) - v_slope * avg(v)
    return PlaneFit(count(y), intercept, u_slope, v_slope)


def plane_slopes(
    uu: Column, vv: Column, uv: Column, uy: Column, vy: Column
) -> tuple[Column, Column]:
    """Compute the slopes of y on u and v from their covariances; null unless the fit is unique."""
    determinant = uu * vv - uv * uv
    can_fit = (least(uu, vv) >= MIN_VARIANCE) & (
        determinant > COLLINEARITY_TOLERANCE * uu * vv
    )
    u_slope = when(can_fit, try_divide(uy * vv - vy * uv, determinant))
    return u_slope, when(can_fit, try_divide(vy * uu - uy * uv, determinant))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate a non-null column to its weighted mean. Weights must be positive."""
    weights = col(weight_col).cast("double")
    return F.sum(col(value_col) * weights) / F.sum(weights)
