"""Column expressions for deriving the floor and gap ratio from a fitted curve."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, try_divide, when

# Differences this small between fitted and observed rates are floating-point noise.
ROUNDING_TOLERANCE = 1e-9


def clamp_floor(
    curve: Column, value: Column, noise: float = ROUNDING_TOLERANCE
) -> Column:
    """Cap ``curve`` at ``value``, then apply a lower bound of 0. A null curve stays null.

    A curve within ``noise`` of either bound snaps to that bound, so rounding error cannot turn a
    zero gap into a tiny one or an infinite ratio into a large finite one.
    """
    return (
        when(curve >= value - noise, greatest(value, lit(0.0)))
        .when(curve <= noise, 0.0)
        .otherwise(curve)
    )


def gap_ratio(value: Column, floor: Column) -> Column:
    """Return ``value / floor``, with signed infinity for a zero floor and null for 0 / 0."""
    signed_infinity = when(value != 0, value * float("inf"))
    return when(floor == 0, signed_infinity).otherwise(try_divide(value, floor))
