"""Deterministic means that do not depend on row order.

Cycle dating compares rates bit for bit, so a floating-point sum, which varies with the order in
which partitions arrive, could move a turning point from one run to the next.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cyclefloor.functions.parsing import RATE_DECIMALS

LARGEST_EXACT_DOUBLE = 2**53
DIGITS_PER_BIGINT = 18


def exact_mean(value: str, decimals: int = RATE_DECIMALS) -> Column:
    """Aggregate a decimal SQL expression to its mean, rounded once to the nearest double."""
    return exact_quotient(f"sum({value})", f"count({value})", decimals)


def exact_quotient(total: str, count: str, decimals: int = RATE_DECIMALS) -> Column:
    """Divide a decimal total by a count, both SQL expressions, rounding to the nearest double.

    If the numerator and denominator are integers exactly representable as doubles, a single
    division is correctly rounded. Larger values fall back to long division.
    """
    unscaled = f"CAST(({total}) * {10**decimals}BD AS decimal(38, 0))"
    count = f"({count})"
    # The factors of two in the denominator, count * 10 ** decimals, cause no precision loss.
    count_limit = LARGEST_EXACT_DOUBLE // 5**decimals
    digits = _long_division_sql(f"abs({unscaled})", count)
    return expr(f"""
        CASE WHEN abs({unscaled}) < {LARGEST_EXACT_DOUBLE} AND {count} < {count_limit}
            THEN try_divide(double(try_cast({unscaled} AS bigint)), {count} * 1E{decimals}D)
            ELSE signum({unscaled}) * double({digits} || 'E-{decimals}')
        END
        """)


def _long_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL that formats the quotient of two integers as a string with 36 decimal places."""
    int_part = f"CAST(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(38, 0))"
    digits = f"string({int_part}) || '.'"
    remainder = numerator
    for _ in range(2):
        remainder = f"CAST({remainder} % {denominator} AS decimal(18, 0))"
        remainder = f"({remainder} * {10**DIGITS_PER_BIGINT}BD)"
        digits += (
            f" || lpad(string({remainder} DIV {denominator}), {DIGITS_PER_BIGINT}, '0')"
        )
    return digits
