"""Operators to build, trim, difference and combine keyed panels."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from cyclefloor.functions.exact import exact_mean
from cyclefloor.functions.parsing import finite_or_null
from cyclefloor.functions.periods import quarter_from_index, quarter_index, to_quarter
from cyclefloor.series import Series


def series_position(series: Series) -> Column:
    """Return the zero-based row position within each series, ignoring calendar gaps."""
    return row_number().over(series.ordered).cast("bigint") - 1


def first_difference(series: Series) -> Column:
    """Return the change from the previous row, or null for the first row of a series."""
    return col(series.value) - lag(series.value).over(series.ordered)


def add_quarter_index(panel: DataFrame) -> DataFrame:
    """Add a ``period`` index that increases by one per calendar ``quarter``."""
    return panel.withColumn("period", quarter_index("quarter"))


def latest_quarter_index(panel: DataFrame) -> Column:
    """Return the index of the latest ``quarter`` across ``panel`` as a scalar subquery."""
    return panel.select(F.max(quarter_index("quarter"))).scalar()


def filter_finite(panel: DataFrame, series: Series) -> DataFrame:
    """Cast the value column to double and keep the rows where it is finite."""
    value = col(series.value).cast("double")
    return panel.filter(finite_or_null(value).isNotNull()).withColumn(
        series.value, value
    )


def trim_start(panel: DataFrame, series: Series, start: Column) -> DataFrame:
    """Keep rows at or after ``start``. A null ``start`` keeps the whole series."""
    return panel.filter(start.isNull() | (col(series.time) >= start))


def select_series(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on all columns of ``keys_df``."""
    return df.join(keys_df, keys_df.columns, "left_semi")


def exclude_series(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``keys_df``. Nulls and duplicates in ``keys_df`` have no effect."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_anti")


def union_with_tag(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union tables by column name, with each table's name in a new first column ``tag``."""
    tagged_dfs = [df.select(lit(name).alias(tag), "*") for name, df in tables.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def resample_mean(
    observations: DataFrame, grain: str, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Average exact ``urate`` values by the ``month``, ``quarter`` or ``year`` of ``obs_day``.

    Returns the keys, ``period_start``, ``n_obs`` and ``urate``. Partial periods are included, and
    periods with no non-null values are omitted.
    """
    return (
        observations.dropna(subset=["obs_day", "urate"])
        .groupBy(*keys, trunc("obs_day", grain).alias("period_start"))
        .agg(count("*").alias("n_obs"), exact_mean("urate").alias("urate"))
    )


def build_quarterly_panel(
    observations: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Build a panel of exact quarterly means with the keys, a ``quarter`` label and ``urate``."""
    means_df = resample_mean(observations, "quarter", keys)
    return means_df.select(*keys, to_quarter("period_start").alias("quarter"), "urate")


def interpolate_missing_quarters(panel: DataFrame, series: Series) -> DataFrame:
    """Linearly interpolate missing quarters in each series and flag the new rows as ``filled``."""
    index = quarter_index(series.time)
    value = col(series.value)
    spans_df = panel.select(
        *series.keys,
        index.alias("_index"),
        value,
        coalesce(lead(index).over(series.ordered) - index, lit(1)).alias("_length"),
        (lead(value).over(series.ordered) - value).alias("_change"),
    )
    step = col("_step")
    is_filled = col("_step") > 0
    interpolated = value + col("_change") * step / col("_length")
    steps_df = spans_df.withColumn(
        "_step", explode(sequence(lit(0), col("_length") - 1))
    )
    return steps_df.select(
        *series.keys,
        quarter_from_index(col("_index") + step).alias(series.time),
        when(is_filled, interpolated).otherwise(value).alias(series.value),
        is_filled.alias("filled"),
    )


def collect_series_arrays(panel: DataFrame, series: Series) -> DataFrame:
    """Collect each integer-indexed series into a ``start`` and a ``path`` with nulls for gaps."""
    rows = col("_rows")

    def pad_preceding_gap(row: Column, index: Column) -> Column:
        previous = get(rows, greatest(index - 1, lit(0)))
        n_missing = row[series.time] - previous[series.time] - 1
        padding = array_repeat(lit(None).cast("double"), n_missing)
        return concat(padding, array(row[series.value]))

    return (
        panel.groupBy(*series.keys)
        .agg(sort_array(collect_list(struct(series.time, series.value))).alias("_rows"))
        .select(
            *series.keys,
            rows[0][series.time].alias("start"),
            flatten(transform(rows, pad_preceding_gap)).alias("path"),
        )
    )


def coalesce_estimates(
    first: DataFrame, second: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Full outer join two tables and coalesce their shared columns, preferring ``first``."""
    shared_columns = [
        name for name in first.columns if name in second.columns and name not in on
    ]
    fallback_names = {name: f"_second_{name}" for name in shared_columns}
    return (
        first.join(second.withColumnsRenamed(fallback_names), list(on), "full")
        .withColumns(
            {name: coalesce(name, alias) for name, alias in fallback_names.items()}
        )
        .drop(*fallback_names.values())
    )
