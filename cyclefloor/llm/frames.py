"""DataFrame helpers shared by several operators. All transformations run entirely in the JVM."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


def spare_name(hint: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{hint}_{uuid.uuid4().hex[:8]}"


def column_type(df: DataFrame, col_name: str) -> str:
    """Return the DDL type of a column, for output schemas that pass it through."""
    return df.schema[col_name].dataType.simpleString()


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use the cluster's cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def add_group_row_number(
    df: DataFrame,
    group_col: str,
    order_by: list[Column | str],
    output_col: str,
    n_slices: int,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each non-null ``group_col`` value.

    To scale to large groups, each group is split into ``n_slices`` slices by a hash of
    ``order_by``. Slices are numbered in parallel, then offset by the sizes of the preceding slices.
    The resulting order is pseudo-random but deterministic. ``df`` is scanned twice.
    """
    slice_col, group_key, slice_key, offset_col = map(
        spare_name, ("slice", "group", "slice", "shift")
    )
    sliced_df = df.withColumn(slice_col, pmod(xxhash64(*order_by), lit(n_slices)))
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(group_col, slice_col)
        .agg(count("*").alias(offset_col))
        .withColumn(offset_col, coalesce(F.sum(offset_col).over(preceding), lit(0)))
        .toDF(group_key, slice_key, offset_col)
    )
    join_cond = (col(group_col) == col(group_key)) & (col(slice_col) == col(slice_key))
    row_number = (
        F.row_number().over(Window.partitionBy(group_col, slice_col).orderBy(*order_by))
        - 1
    )
    return (
        sliced_df.join(offsets_df.hint("shuffle_hash"), join_cond)
        .withColumn(output_col, row_number + col(offset_col))
        .drop(slice_col, group_key, slice_key, offset_col)
    )


def bounded_sample(
    df: DataFrame, stratum: Column, max_rows: int, max_chars: int
) -> DataFrame:
    """Draw a stratified sample of up to ``max_rows`` distinct rows and about ``max_chars`` of text.

    Both limits are split equally among the strata. Rows are selected by a hash of the ``text``
    column, so the sample is independent of ids, order and partitioning. Texts are never truncated,
    so the last one in a stratum may exceed its character budget. Strata are counted first, without
    reading any text, so that only the required rows are shuffled.
    """
    sizes = df.groupBy(stratum).count().limit(max_rows + 1).collect()
    if len(sizes) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot represent more classes than that"
        )
    if not sizes:
        return df
    row_budget = max_rows // len(sizes)
    char_budget = max_chars // len(sizes)
    fractions = create_map(
        *(lit(x) for name, size in sizes for x in (name, row_budget / size))
    )
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    window = Window.partitionBy("_stratum").orderBy("_draw", *df.columns)
    chars_before = F.sum(length("text")).over(window) - length("text")
    return (
        df.filter(uniform_hash < fractions[stratum])
        .distinct()
        .withColumns({"_stratum": stratum, "_draw": uniform_hash})
        .withColumns({"_place": F.row_number().over(window), "_chars": chars_before})
        .filter((col("_place") <= row_budget) & (col("_chars") < char_budget))
        .select(*df.columns)
    )
