"""Exact medians of groups that are too large to fit in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from cyclefloor.workspace import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a finite double column, grouped by non-null ``keys``.

    Spark's built-in median holds a whole group in memory. Here approximate percentiles first bound
    the median, and values outside the bounds collapse into two counts before the shuffle. Only the
    distinct values within the bounds, at most ``8 / accuracy`` of the rows, are sorted. ``df`` is
    scanned twice.
    """
    keys, margin = list(keys), 3 / accuracy
    df = df.dropna(subset=value_col)
    bounds = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    bucketed_value = (
        when(col(value_col) < col("_bracket")[0], float("-inf"))
        .when(col(value_col) > col("_bracket")[1], float("inf"))
        .otherwise(col(value_col))
    )
    group_window = Window.partitionBy(*keys)
    ranked = (
        df.join(materialize(bounds, "median-brackets"), keys)
        .groupBy(*keys, bucketed_value.alias("_value"))
        .count()
        .withColumn("_last_rank", F.sum("count").over(group_window.orderBy("_value")))
        .withColumn("_n", F.sum("count").over(group_window))
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col("_value")))

    lower = min_value_where(2 * col("_last_rank") >= col("_n"))
    upper = min_value_where(2 * col("_last_rank") > col("_n"))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
