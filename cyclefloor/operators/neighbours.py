"""Approximate nearest neighbour search with an inverted file (IVF) index.

The space is partitioned into cells around k-means centroids trained on a bounded sample. Each query
point first uses a subset of its own cell to find an upper bound on the distance to its neighbours.
It then probes a fixed number of the cells within that radius, nearest first. A skewed cell is
salted into a grid of tiles of bounded size: its queries are split into *lanes*, its candidates
into *shards*, and every lane is compared with every shard.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cyclefloor.operators.spreading import group_without_coalescing

# These cap the sample collected to the driver (65,536 points) and the centroids sent to tasks (8,192).
MAX_CELLS = 8_192
SAMPLE_PER_CELL = 8
KMEANS_ITERATIONS = 5
TILE_SIZE = 4_096
N_PROBES = 8
MATMUL_CHUNK_ROWS = 1_024
# Allows for floating-point error in distances computed from inner products.
DISTANCE_TOLERANCE = 1e-6


class CellIndex(NamedTuple):
    """Cell centroids, with the number of query lanes and candidate shards for each cell."""

    centres: np.ndarray
    n_lanes: np.ndarray
    n_shards: np.ndarray

    def describe(self, cell_ids: np.ndarray) -> pa.StructArray:
        """Return a `CELL_TYPE` struct for each cell ID."""
        columns = [cell_ids, self.n_lanes[cell_ids], self.n_shards[cell_ids]]
        return pa.StructArray.from_arrays(columns, ["cell", "n_lanes", "n_shards"])


CELL_TYPE = "struct<cell: bigint, n_lanes: bigint, n_shards: bigint>"


def find_nearest_neighbours(
    points: DataFrame, k: int, tile_size: int = TILE_SIZE, n_probes: int = N_PROBES
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``name`` by ``vector``, as ``rank, peer, distance``.

    ``points`` is scanned several times and should be materialized. Setting ``n_probes`` to
    `MAX_CELLS` makes the search exact.
    """
    index = _build_cell_index(points, tile_size)

    @arrow_udf(CELL_TYPE)
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return index.describe(_nearest_centre(_to_matrix(vectors), index.centres))

    def compute_salt(n_salts_col: str) -> Column:
        return pmod(xxhash64("name"), n_salts_col)

    def explode_salts(n_salts_col: str) -> Column:
        return explode(sequence(lit(0), col(n_salts_col) - 1))

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.withColumn("home", find_nearest_cell("vector")).select(
            "name", "vector", "home.*"
        )

    queries = (
        group_without_coalescing(
            assign_cells(points).withColumn("lane", compute_salt("n_lanes")),
            "cell",
            "lane",
        )
        .applyInArrow(
            lambda group: _select_probe_cells(group, index, k, n_probes),
            f"name string, vector array<double>, visits array<{CELL_TYPE}>",
        )
        .select("name", "vector", inline("visits"))
        .withColumns(
            {"lane": compute_salt("n_lanes"), "shard": explode_salts("n_shards")}
        )
    )
    # Duplicate vectors are interchangeable as neighbours, so k + 1 copies suffice for any query.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("name"))
    candidates = assign_cells(
        points.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
    )
    candidates = candidates.withColumns(
        {"shard": compute_salt("n_shards"), "lane": explode_salts("n_lanes")}
    )

    distance_window = Window.partitionBy("name").orderBy("distance", "peer")
    tile_keys = ["cell", "lane", "shard"]
    return (
        group_without_coalescing(queries, *tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(
            lambda tile_queries, tile_candidates: _search_tile(
                tile_queries, tile_candidates, k
            ),
            "name string, peer string, distance double",
        )
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= k)
        .select("name", "rank", "peer", "distance")
    )


def _build_cell_index(points: DataFrame, tile_size: int) -> CellIndex | None:
    """Build an index of about sqrt(n) cells for n points, or return None if there are no points."""
    n_points = points.count()
    if not n_points:
        return None
    n_cells = min(math.isqrt(n_points), MAX_CELLS)
    sampled_rows = (
        points.orderBy(xxhash64("name")).limit(SAMPLE_PER_CELL * n_cells).collect()
    )
    sample = np.array([row.vector for row in sampled_rows])

    centroids = sample[:n_cells]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centre(sample, centroids)
        centroids = np.array(
            [sample[labels == cell].mean(axis=0) for cell in np.unique(labels)]
        )

    def estimate_n_salts(vectors: np.ndarray) -> np.ndarray:
        sample_counts = np.bincount(
            _nearest_centre(vectors, centroids), minlength=len(centroids)
        )
        return sample_counts * n_points // (len(sample) * tile_size) + 1

    return CellIndex(
        centroids, estimate_n_salts(sample), estimate_n_salts(np.unique(sample, axis=0))
    )


def _select_probe_cells(
    group: pa.Table, index: CellIndex, k: int, n_probes: int
) -> pa.Table:
    """List each point's nearest cells whose boundary with its own cell is within its search radius."""
    vectors = _to_matrix(group["vector"])
    cell_id = group["cell"][0].as_py()
    separation = np.linalg.norm(index.centres - index.centres[cell_id], axis=1)
    probes = []
    for chunk in _iter_chunk_indices(len(vectors)):
        sq_distances = _squared_distances(vectors[chunk], index.centres)
        probe_mask = np.ones_like(sq_distances, dtype=bool)
        if len(vectors) > k:
            radius = np.sqrt(
                np.partition(_squared_distances(vectors[chunk], vectors), k)[:, [k]]
            )
            probe_mask = sq_distances - sq_distances[:, [cell_id]] <= 2 * separation * (
                radius + DISTANCE_TOLERANCE
            )
        np.put_along_axis(
            probe_mask, sq_distances.argsort()[:, max(n_probes, k + 1) :], False, axis=1
        )
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum())
        probes.append(
            pa.ListArray.from_arrays(offsets, index.describe(np.nonzero(probe_mask)[1]))
        )
    return group.select(["name", "vector"]).append_column(
        "visits", pa.chunked_array(probes)
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's nearest candidates, taking ``k + 1`` because self-matches are dropped."""
    query_indices = [np.empty(0, int)]
    peer_indices = [np.empty(0, int)]
    distances = [np.empty(0)]
    if queries.num_rows and candidates.num_rows:
        query_vecs = _to_matrix(queries["vector"])
        candidate_vecs = _to_matrix(candidates["vector"])
        top_n = min(k + 1, len(candidate_vecs))
        for chunk in _iter_chunk_indices(len(query_vecs)):
            nearest = _squared_distances(
                query_vecs[chunk], candidate_vecs
            ).argpartition(top_n - 1)[:, :top_n]
            query_indices.append(np.repeat(chunk, top_n))
            peer_indices.append(nearest.ravel())
            distances.append(
                np.linalg.norm(
                    query_vecs[chunk, None] - candidate_vecs[nearest], axis=2
                ).ravel()
            )
    matches = {
        "name": queries["name"].take(np.concatenate(query_indices)),
        "peer": candidates["name"].take(np.concatenate(peer_indices)),
        "distance": np.concatenate(distances),
    }
    return pa.table(matches).filter(pc.not_equal(matches["name"], matches["peer"]))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _iter_chunk_indices(n_rows: int) -> Iterator[np.ndarray]:
    for start in range(0, n_rows, MATMUL_CHUNK_ROWS):
        yield np.arange(start, min(start + MATMUL_CHUNK_ROWS, n_rows))


def _nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distance_chunks = (
        _squared_distances(vectors[chunk], centroids)
        for chunk in _iter_chunk_indices(len(vectors))
    )
    return np.concatenate([distances.argmin(axis=1) for distances in distance_chunks])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    squared = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(squared, 0)
