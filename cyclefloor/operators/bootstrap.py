"""Cluster bootstrap for regression slopes."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, when, xxhash64

from cyclefloor.functions.statistics import MIN_VARIANCE
from cyclefloor.operators.spreading import group_without_coalescing
from cyclefloor.workspace import materialize

SUMS = ("n", "x", "y", "xx", "xy")
CLUSTERS_PER_BUCKET = 2_000
MAX_BUCKETS = 16_384


def bootstrap_slopes(
    pairs: DataFrame,
    n_replicates: int,
    min_pairs: int,
    seed: int = 0,
    clusters_per_bucket: int = CLUSTERS_PER_BUCKET,
) -> DataFrame:
    """Return the ``slope`` of ``y`` on ``x`` per ``relation`` and ``replicate``, null if undefined.

    Each replicate samples the original number of clusters with replacement. A slope needs only five
    sums per ``cluster``, so rows are never copied. Draws are allocated to buckets of clusters and
    then sampled within each bucket, which has exactly the same distribution as sampling from all
    clusters at once. Results depend on the seed but not on partitioning.
    """
    x, y = col("x"), col("y")
    terms = zip(SUMS, (lit(1.0), x, y, x * x, x * y), strict=True)
    sums = pairs.groupBy("relation", "cluster").agg(
        *(F.sum(t).alias(name) for name, t in terms)
    )
    sums = materialize(sums, "cluster-sums")
    n_buckets = min(max(math.ceil(sums.count() / clusters_per_bucket), 1), MAX_BUCKETS)
    bucketed = sums.withColumn("bucket", pmod(xxhash64("cluster"), lit(n_buckets)))

    draws = (
        bucketed.groupBy("relation", "bucket")
        .count()
        .groupBy("relation")
        .applyInArrow(
            lambda bucket_sizes: _allocate_bucket_draws(
                bucket_sizes, n_replicates, seed
            ),
            "relation string, bucket bigint, draws array<bigint>",
        )
    )
    totals = (
        group_without_coalescing(bucketed, "relation", "bucket")
        .cogroup(draws.groupBy("relation", "bucket"))
        .applyInArrow(
            lambda clusters, allocation: _resample_bucket(clusters, allocation, seed),
            "relation string, replicate bigint, "
            + ", ".join(f"{name} double" for name in SUMS),
        )
        .groupBy("relation", "replicate")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
    )

    n = col("n")
    variance = col("xx") / n - (x / n) * (x / n)
    covariance = col("xy") / n - (x / n) * (y / n)
    is_estimable = (n >= min_pairs) & (variance >= MIN_VARIANCE)
    slope = when(is_estimable, try_divide(covariance, variance))
    return totals.select("relation", "replicate", slope.alias("slope"))


def _allocate_bucket_draws(
    bucket_sizes: pa.Table, n_replicates: int, seed: int
) -> pa.Table:
    bucket_sizes = bucket_sizes.sort_by("bucket")
    counts = bucket_sizes["count"].to_numpy()
    draws = _make_rng(bucket_sizes, seed, 0).multinomial(
        counts.sum(), counts / counts.sum(), n_replicates
    )
    return bucket_sizes.select(["relation", "bucket"]).append_column(
        "draws", pa.array(list(draws.T))
    )


def _resample_bucket(clusters: pa.Table, allocation: pa.Table, seed: int) -> pa.Table:
    clusters = clusters.sort_by("cluster")
    sums = np.array([clusters[name].to_numpy() for name in SUMS])
    rng = _make_rng(allocation, seed, 1 + allocation["bucket"][0].as_py())
    n_clusters = clusters.num_rows
    totals = np.array(
        [
            sums
            @ np.bincount(rng.integers(n_clusters, size=n_draws), minlength=n_clusters)
            for n_draws in allocation["draws"][0].as_py()
        ]
    )
    relation = pa.repeat(allocation["relation"][0], len(totals))
    return pa.table(
        [relation, np.arange(len(totals)), *totals.T], ["relation", "replicate", *SUMS]
    )


def _make_rng(group: pa.Table, seed: int, stream: int) -> np.random.Generator:
    return np.random.default_rng(
        [seed, zlib.crc32(group["relation"][0].as_py().encode()), stream]
    )
