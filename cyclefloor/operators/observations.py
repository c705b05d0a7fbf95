"""Transform raw records into typed releases, latest values and version histories.

An *observation* is one series' value for one day. Each publication of it is a *release*, and a
release may revise or withdraw the value. Rates stay exact decimals until they are averaged.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    trunc,
    unix_micros,
    when,
)

from cyclefloor.functions.exact import exact_mean
from cyclefloor.functions.parsing import RATE_LIMIT, is_missing, parse_date, parse_rate
from cyclefloor.functions.periods import to_quarter
from cyclefloor.operators.projection import with_columns_no_pushdown

OK = "ok"
MISSING = "missing"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"

OBSERVATION_KEY = ("country", "series_id", "obs_day")
OBSERVATION_YEAR = "year(obs_day)"
RELEASE_SCHEMA = "country string, series_id string, obs_day date, released_at timestamp, urate decimal(18,9)"


def parse_observations(raw: DataFrame) -> DataFrame:
    """Replace the raw date and value with ``obs_day``, a decimal ``urate`` and a ``status``."""
    return _parse(raw).drop("obs_date", "urate").withColumnRenamed("_number", "urate")


def unreadable_readings(raw: DataFrame) -> DataFrame:
    """Return the rows with an invalid date or value, with their raw text and a ``reason``."""
    rejected = _parse(raw).filter(col("status").isin(BAD_DATE, BAD_VALUE))
    return rejected.select(*raw.columns, col("status").alias("reason"))


def compute_quarterly_means_and_rejects(
    raw: DataFrame, keys: Sequence[str], *detail_cols: str
) -> DataFrame:
    """Parse ``raw`` once and return quarterly means and rejected rows, distinguished by ``status``.

    ``ok`` rows have a key's ``quarter`` and exact ``mean``. Each distinct rejected row is kept with
    its raw text and ``detail_cols``. Missing values produce one ``missing`` row per key.
    """
    status = col("status")
    quarter = when(status == OK, trunc("obs_day", "quarter")).alias("quarter")
    reject_cols = [
        when(status.isin(BAD_DATE, BAD_VALUE), col(name)).alias(name)
        for name in (*detail_cols, "obs_date", "urate")
    ]
    grouped = _parse(raw).groupBy(*keys, status, quarter, *reject_cols)
    return grouped.agg(exact_mean("_number").alias("mean")).withColumn(
        "quarter", to_quarter("quarter")
    )


def parse_valid_releases(raw: DataFrame) -> DataFrame:
    """Parse the valid rows of a raw feed into releases; a null ``urate`` marks a withdrawal."""
    valid = parse_observations(raw).filter(col("status").isin(OK, MISSING))
    return valid.select(*OBSERVATION_KEY, "released_at", "urate")


def current_rate(among: Column | None = None) -> Column:
    """Aggregate to the ``urate`` of the latest release, or null if it is a withdrawal.

    Ties on ``released_at`` are broken by the highest rate, with withdrawals ranked last.
    ``among`` is an optional predicate that filters the releases considered.
    """
    sort_key = _release_sort_key(unix_micros("released_at"))
    return max_by("urate", sort_key if among is None else when(among, sort_key))


def first_rate() -> Column:
    """Aggregate to the earliest released non-null ``urate``, breaking ties by the highest rate."""
    sort_key = _release_sort_key(-unix_micros("released_at"))
    return max_by("urate", when(isnotnull("urate"), sort_key))


def get_latest_releases(releases: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest release of each observation. This operation is idempotent.

    ``partition_cols`` are columns derived from the observation key by which the input is already
    partitioned. They are kept as grouping columns to avoid a shuffle.
    """
    return releases.groupBy(*OBSERVATION_KEY, *partition_cols).agg(
        F.max("released_at").alias("released_at"), current_rate().alias("urate")
    )


def deduplicate_releases(releases: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate releases by observation and timestamp, keeping the highest rate on conflict."""
    grouped = releases.groupBy(*OBSERVATION_KEY, "released_at", *partition_cols)
    return grouped.agg(F.max("urate").alias("urate"))


def assign_versions(releases: DataFrame, *partition_cols: str) -> DataFrame:
    """Assign a ``version`` and a ``valid_to`` to each release that changes its observation's value.

    Releases that repeat the value are kept with a null version: one can become a new version if a
    late-arriving release with a different value immediately precedes it.
    See `get_latest_releases` for ``partition_cols``.
    """
    release_window = Window.partitionBy(*partition_cols, *OBSERVATION_KEY).orderBy(
        "released_at"
    )
    running_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = lag("released_at").over(release_window).isNull()
    is_changed = ~col("urate").eqNullSafe(lag("urate").over(release_window))
    flagged = deduplicate_releases(releases, *partition_cols).withColumn(
        "_changes", is_first | is_changed
    )

    changed_at = when(col("_changes"), col("released_at"))
    next_change = expr("lead(_changed_at) IGNORE NULLS").over(release_window)
    return flagged.withColumn("_changed_at", changed_at).select(
        *OBSERVATION_KEY,
        "released_at",
        "urate",
        when(
            col("_changes"), count("_changed_at").over(running_window).cast("int")
        ).alias("version"),
        when(col("_changes"), next_change).alias("valid_to"),
        *partition_cols,
    )


def _release_sort_key(epoch_micros: Column) -> Column:
    """Build a decimal key that sorts by ``epoch_micros``, then by rate, with withdrawals lowest.

    A struct would give the same order, but would force Spark to use a sort-based aggregation.
    """
    scaled_time = epoch_micros.cast("decimal(18,0)") * lit(Decimal(2 * RATE_LIMIT))
    return scaled_time.cast("decimal(28,0)") + coalesce("urate", lit(-RATE_LIMIT))


def _parse(raw: DataFrame) -> DataFrame:
    parsed_cols = {"obs_day": parse_date("obs_date"), "_number": parse_rate("urate")}
    status = (
        when(isnull("obs_day"), BAD_DATE)
        .when(isnotnull("_number"), OK)
        .when(is_missing("urate"), MISSING)
        .otherwise(BAD_VALUE)
    )
    return with_columns_no_pushdown(raw, parsed_cols).withColumn("status", status)
