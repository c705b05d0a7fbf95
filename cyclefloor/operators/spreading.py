"""Partitioning and skew handling for work whose cost Spark cannot estimate from input size.

Adaptive query execution (AQE) splits and coalesces partitions by byte size, which underestimates
steps with small inputs but heavy computation or large outputs.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    inline,
    lit,
    pmod,
    xxhash64,
)

# Target row count per sort or aggregation task. Panels and feeds compress so well that file and
# shuffle sizes are poor estimates of their memory usage.
TASK_ROWS_SETTING = "spark.cyclefloor.rowsPerTask"
TASK_ROWS = 500_000
# Broadcast threshold, as a fraction of the target rows per task.
BROADCAST_SHARE = 0.2


def estimate_partition_count(df: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed for ``copies`` of each row. Runs a count, so pass a scan."""
    return math.ceil(copies * df.count() / _get_rows_per_task(df))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the row count of ``df`` is within the broadcast threshold."""
    return df.count() <= BROADCAST_SHARE * _get_rows_per_task(df)


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into at least ``n_partitions`` partitions.

    Repartition both sides of a join the same way, or Spark may use the other side's count.
    """
    return df.repartition(*_partition_count_args(df, n_partitions), *keys)


def repartition_by_range(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition by ``keys``. Adjacent keys stay together, so the shuffle compresses well."""
    return df.repartitionByRange(*_partition_count_args(df, n_partitions), *keys)


def repartition_packed_runs(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Hash-partition rows that are mostly clustered by ``key``; any row order is supported.

    Consecutive rows with the same key are packed into one row of arrays to reduce shuffle size.
    """
    value_columns = [name for name in df.columns if name != key]
    schema = df.select(key, *(array(name).alias(name) for name in value_columns)).schema

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = compute.run_end_encode(batch[key])
            offsets = [0, *runs.run_ends.to_pylist()]
            arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_columns
            ]
            yield pa.record_batch([runs.values, *arrays], [key, *value_columns])

    packed_df = repartition_by_hash(
        df.mapInArrow(pack_runs, schema), [key], n_partitions
    )
    return packed_df.select(key, inline(arrays_zip(*value_columns))).select(*df.columns)


def semi_join_and_repartition(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, int]:
    """Semi-join and repartition on the columns of ``keys_df``; also return the partition count.

    Both inputs are read more than once, so pass scans. The rows are shuffled once, and any later
    grouping that includes the join keys needs no further shuffle.
    """
    keys = keys_df.columns
    if can_broadcast(keys_df):
        matched_df = df.join(broadcast(keys_df), keys, "left_semi")
        n_partitions = estimate_partition_count(matched_df)
        return repartition_by_range(matched_df, keys, n_partitions), n_partitions
    # A join would hash-partition the rows, so union the keys in as marker rows instead.
    markers_df = keys_df.dropna().withColumn("_mark", lit(True))
    union_df = df.unionByName(markers_df, allowMissingColumns=True)
    n_partitions = estimate_partition_count(union_df)
    has_match = F.max("_mark").over(Window.partitionBy(*keys))
    flagged_df = repartition_by_range(union_df, keys, n_partitions).withColumn(
        "_is_wanted", has_match
    )
    return (
        flagged_df.filter("_is_wanted AND _mark IS NULL").select(*df.columns),
        n_partitions,
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join narrow ``df`` rows many-to-one to wide ``lookup_df`` rows on a salted ``key``.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only for the salts present
    for its key: once for most keys, and at most once per core for a hot key.
    """
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(n_salts)))
    replicated_df = lookup_df.join(
        salted_df.select(key, "_salt").distinct().hint("shuffle_hash"), key
    )
    return replicated_df.join(salted_df.hint("shuffle_hash"), [key, "_salt"]).drop(
        "_salt"
    )


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without letting AQE coalesce small but expensive groups into few tasks."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def _partition_count_args(df: DataFrame, n_partitions: int) -> list[int]:
    """Return the partition count argument, or none if one partition is enough, so AQE decides."""
    return (
        [max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)]
        if n_partitions > 1
        else []
    )
