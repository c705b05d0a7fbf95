"""Calendar arithmetic. Quarter labels such as ``1987Q3`` sort chronologically as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    regexp_like,
    substring,
    unix_seconds,
    when,
)

QUARTER_LABEL_PATTERN = r"^[0-9]{4}Q[1-4]\z"

SECONDS_PER_DAY = 86_400
# 1 January 1970 was a Thursday, three days after the start of its week.
EPOCH_DAYS_PAST_MONDAY = 3


def is_quarter_label(text: Column | str) -> Column:
    """Check whether ``text`` is exactly four digits, ``Q`` and a digit from 1 to 4; never null."""
    return coalesce(regexp_like(text, lit(QUARTER_LABEL_PATTERN)), lit(False))


def to_quarter(date: Column | str) -> Column:
    """Return the label of the calendar quarter containing ``date``."""
    return _format_quarter_label(F.year(date), F.quarter(date))


def parse_quarter(label: Column | str) -> Column:
    """Return the quarter's start date, or null if the label is malformed."""
    year, quarter = _split_quarter_label(label)
    return when(is_quarter_label(label), make_date(year, 3 * quarter - 2, lit(1)))


def quarter_index(label: Column | str) -> Column:
    """Convert a well-formed quarter label to a sequential quarter index."""
    year, quarter = _split_quarter_label(label)
    return 4 * year + quarter - 1


def quarter_from_index(index: Column) -> Column:
    """Convert a `quarter_index` value back to a quarter label."""
    return _format_quarter_label(floor(index / 4), pmod(index, lit(4)) + 1)


def month_index(date: Column | str) -> Column:
    """Convert a date to a sequential month index in which every January is a multiple of 12."""
    return 12 * F.year(date) + month(date) - 1


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday starting the UTC week of ``timestamp``, regardless of session time zone."""
    epoch_day = floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(
        epoch_day - pmod(epoch_day + EPOCH_DAYS_PAST_MONDAY, lit(7))
    )


def _format_quarter_label(year: Column, quarter: Column) -> Column:
    label = concat(year, lit("Q"), quarter)
    return when(year < 1000, lpad(label, 6, "0")).otherwise(label)


def _split_quarter_label(label: Column | str) -> tuple[Column, Column]:
    return substring(label, 1, 4).try_cast("int"), substring(label, 6, 1).try_cast(
        "int"
    )
