"""Strict parsers for the date and rate strings published by statistical services.

Spark's casts alone are too permissive: they accept ``2008-07`` as a date and ``NaN`` or ``1e3``
as numbers. Each parser returns null for invalid input and never raises.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when

# Raw observation format: date, value and missing-value marker.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]{1,9}(?:\.[0-9]{1,9})?\z"
MISSING_VALUE_MARKER = "."

# Exclusive upper bound on the absolute value of a parsed rate.
RATE_LIMIT = 10**9
RATE_DECIMALS = 9
RATE_DECIMAL_TYPE = f"decimal(18,{RATE_DECIMALS})"


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` calendar date, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(ISO_DATE_PATTERN) & ~trimmed.startswith("0000"),
        trimmed.try_cast("date"),
    )


def parse_rate(text: Column | str) -> Column:
    """Parse a plain number, ignoring surrounding spaces, as a decimal so that sums are exact."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(RATE_DECIMAL_TYPE))


def is_missing(text: Column | str) -> Column:
    """Check whether ``text`` is null or the missing-value marker, as opposed to malformed."""
    return coalesce(trim(text) == MISSING_VALUE_MARKER, lit(True))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)
