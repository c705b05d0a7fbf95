"""Detect local outliers, such as misplaced decimal points, with a Hampel filter."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    get,
    greatest,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
)

from cyclefloor.operators.projection import with_columns_no_pushdown
from cyclefloor.series import Series


def find_outliers(
    panel: DataFrame,
    series: Series,
    half_window: int = 6,
    min_distance: int = 2,
    min_mads: int = 6,
) -> DataFrame:
    """Return rows far from their centred rolling median over up to ``half_window`` rows per side.

    An outlier must deviate by more than ``min_distance`` and by more than ``min_mads`` median
    absolute deviations (MADs), and have at least ``half_window`` neighbours. Adds ``local_median``
    and ``local_spread`` (the MAD). On a decimal value column the comparisons are exact.
    """
    value = col(series.value)
    window_values = col("_nearby")
    lags = [
        lag(value, offset).over(series.ordered)
        for offset in range(-half_window, half_window + 1)
    ]
    # The median lies between the min and max, so this cheap prefilter skips the sort for most rows.
    max_deviation = greatest(
        value - array_min(window_values), array_max(window_values) - value
    )
    candidates = (
        panel.withColumn("_nearby", array(*lags))
        .filter(max_deviation > min_distance)
        .withColumn("_nearby", array_compact(window_values))
    )

    median = col("local_median")
    mad = _median(transform(window_values, lambda rate: F.abs(rate - median)))
    with_stats = with_columns_no_pushdown(
        candidates.withColumn("local_median", _median(window_values)),
        {
            "_distance": F.abs(value - median),
            "local_spread": mad,
            "_size": size(window_values),
        },
    )
    threshold = greatest(lit(min_distance), min_mads * col("local_spread"))
    outliers = with_stats.filter(
        (col("_size") > half_window) & (col("_distance") > threshold)
    )
    return outliers.select(*panel.columns, "local_median", "local_spread")


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    n = size(values)
    middle_sum = get(sorted_values, shiftright(n - 1, 1)) + get(
        sorted_values, shiftright(n, 1)
    )
    return middle_sum * lit(Decimal("0.5"))
