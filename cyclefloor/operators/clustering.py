"""Deterministic k-means on standardised features."""

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
)

MIN_PARTITIONS, POINTS_PER_PARTITION = 4, 500_000


def cluster_rows(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` from 0 to ``k - 1`` and the ``distance`` to that cluster's mean.

    No cluster is empty if there are at least ``k`` distinct feature vectors. ``df`` is scanned
    several times and should be materialised.
    """
    standardised, n_rows = _standardise(df, features)
    # Initialisation depends on row order, so partition and sort the points deterministically.
    points = (
        df.groupBy(*features)
        .count()
        .repartition(MIN_PARTITIONS + n_rows // POINTS_PER_PARTITION, *features)
        .sortWithinPartitions(*features)
        .select(standardised.alias("_point"), "count")
        .persist()
    )
    try:
        centres = _fit_centres(points, k, seed) if n_rows else [[0.0] * len(features)]
        means = _compute_cluster_means(points, centres)
        # K-means can leave a cluster empty; reseed it with the point farthest from all means.
        while len(means) < k and (farthest := _farthest_point(points, means)):
            centres = [*means.values(), farthest]
            means = _compute_cluster_means(points, centres)
    finally:
        points.unpersist()

    final_means = [means.get(cluster, centre) for cluster, centre in enumerate(centres)]
    return (
        df.withColumn("_point", standardised)
        .withColumn("cluster", _nearest_centre_index(centres))
        .withColumn("distance", get(_distances_to_centres(final_means), "cluster"))
        .drop("_point")
    )


def _standardise(df: DataFrame, features: Sequence[str]) -> tuple[Column, int]:
    moments = (struct(avg(name), stddev_pop(name)) for name in features)
    n_rows, *stats = df.agg(count("*"), *moments).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return array(*z_scores), n_rows


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    if len(first_rows := points.take(k + 1)) <= k:
        return [row["_point"] for row in first_rows]
    kmeans = KMeans(
        k=k, seed=seed, weightCol="count", maxIter=100, tol=5e-3, solver="row"
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("_point")))
    return [centre.tolist() for centre in model.clusterCenters()]


def _compute_cluster_means(
    points: DataFrame, centres: list[list[float]]
) -> dict[int, list[float]]:
    weight = col("count")
    mean = [
        F.sum(col("_point")[i] * weight) / F.sum(weight) for i in range(len(centres[0]))
    ]
    return dict(
        sorted(
            points.groupBy(_nearest_centre_index(centres)).agg(array(*mean)).collect()
        )
    )


def _farthest_point(
    points: DataFrame, means: dict[int, list[float]]
) -> list[float] | None:
    """Return the point farthest from its nearest mean, or None if each has its own cluster."""
    if points.count() <= len(means):
        return None
    min_distance = array_min(_distances_to_centres(means.values()))
    return points.orderBy(min_distance.desc(), "_point").first()["_point"]


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    distances = _distances_to_centres(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances_to_centres(centres: Iterable[list[float]]) -> Column:
    """Return an array column of Euclidean distances from ``_point`` to each centre."""
    squared_distances = (
        " + ".join(
            f"pow(_point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centre)
        )
        for centre in centres
    )
    return array(*(expr(f"sqrt({total})") for total in squared_distances))
