"""Approximate cosine nearest neighbours with a permutation index (Amato, Gennaro and Savino, 2014).

Similar vectors rank a shared set of pivots in a similar order. Each vector is added to the posting
list of each of its nearest pivots, along with that pivot's rank. A query reads the posting lists of
its own nearest pivots, orders the candidates by Spearman's footrule distance between the two
rankings, and reranks the top candidates by exact cosine similarity.

The index is hash-partitioned by id into segments, each with its own posting lists, so neither a
popular pivot nor a heavily duplicated vector causes skew. A search does not shuffle the index: the
task that scans a segment reads the queries from the shared folder, one block at a time. Segments
are searched in passes of increasing size, and each pass emits only results that improve on earlier
passes, so the number of rows shuffled per query is logarithmic in the index size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    flatten_list_array,
    to_list_array,
    concat_ranges,
)
from cyclefloor.llm.parcels import shard_file_name
from cyclefloor.operators.spreading import group_without_coalescing
from cyclefloor.sources.filesystem import TaskFolder
from cyclefloor.workspace import materialize, create_working_folder

SEGMENT_SCHEMA = (
    "segment long, ids array<long>, vectors array<double>, "
    "file_bounds array<long>, members array<int>, positions array<short>"
)
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
VECTORS_PER_MATMUL = 1024
MIN_CANDIDATES_PER_NEIGHBOUR = 16


@dataclass(frozen=True)
class ProbeConfig:
    """Search settings that trade recall against cost.

    A query reads the posting lists of its ``n_pivots`` nearest pivots. Candidates are then scored
    in batches, in footrule order. The first batch covers the fraction ``first_wave`` of a segment,
    and each later batch doubles the total scored, until a batch yields no better neighbour. The
    candidate count is therefore adaptive, and a query whose pivots are uninformative scans the
    whole segment. Setting ``first_wave`` to 1 gives an exact search.

    ``queries_per_block`` bounds task memory, and each pass multiplies the number of segments
    searched by ``pass_growth``, which must be at least 2. Neither affects the result.
    """

    n_pivots: int = 128
    first_wave: float = 1 / 32
    queries_per_block: int = 4096
    pass_growth: int = 16

    def __post_init__(self) -> None:
        if self.pass_growth < 2:
            raise ValueError("pass_growth must be at least 2")


@dataclass(frozen=True)
class PermutationIndex:
    """An index made up of unit-length ``pivots`` and a materialized table, one row per segment."""

    pivots: np.ndarray
    segments: DataFrame
    n_segments: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        probing: ProbeConfig = ProbeConfig(),
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine
        similarity. Ties go to the smaller id. Queries are filtered and deduplicated as in
        `build_permutation_index`. A query with fewer than ``k`` candidates returns all of them.
        The result is empty if there are no queries or the index is empty.
        """
        spark = queries.sparkSession
        query_df = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_col, vector_col), self.pivots.shape[1]
        )
        query_df = materialize(query_df.withColumnRenamed("id", "query_id"), "queries")
        n_blocks = max(math.ceil(query_df.count() / probing.queries_per_block), 1)
        query_df = query_df.withColumn(
            "block", pmod(xxhash64("query_id"), lit(n_blocks))
        )

        top_k = _rank_top_k(spark.createDataFrame([], SEARCH_RESULT_SCHEMA).limit(0), k)
        start, stop = 0, probing.pass_growth
        while start < self.n_segments:
            with_kth_neighbour = query_df.join(
                top_k.filter(col("rank") == k), "query_id", "left"
            )
            blocks = _write_query_blocks(
                with_kth_neighbour, self.pivots, probing.n_pivots
            )
            segments = self.segments.filter(col("segment").between(start, stop - 1))
            search_fn = partial(_search_segments, blocks, k, probing, skip_own_id)
            candidates = segments.mapInArrow(search_fn, SEARCH_RESULT_SCHEMA).union(
                top_k.drop("rank")
            )
            top_k = materialize(_rank_top_k(candidates, k), "neighbours")
            start, stop = stop, stop * probing.pass_growth
        return top_k


@dataclass(frozen=True)
class QueryBlocks:
    """Numbered Arrow files of queries in the shared ``folder``, which tasks read one at a time."""

    folder: str
    numbers: list[int]

    def __iter__(self) -> Iterator[pa.Table]:
        files = TaskFolder(self.folder)
        return (
            pa.ipc.open_stream(files.read(shard_file_name(n))).read_all()
            for n in self.numbers
        )


def build_permutation_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    n_pivots: int = 1024,
    prefix_length: int = 64,
    segment_size: int = 8192,
) -> PermutationIndex:
    """Sample ``n_pivots`` pivots and index each vector under its ``prefix_length`` nearest pivots.

    A row is dropped if its integer id is null, or if its vector is null, is all zeros, contains a
    null or non-finite component, or does not have the most common dimension. Rows are deduplicated
    by id, keeping the vector that sorts first.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    pivots = _choose_pivots(valid_df, dimension, n_rows, n_pivots)
    n_segments = max(math.ceil(n_rows / segment_size), 1)
    segment = pmod(xxhash64("id"), lit(n_segments))
    segmented_df = _deduplicate_by_id(valid_df, dimension).withColumn(
        "segment", segment
    )
    segments = group_without_coalescing(segmented_df, "segment").applyInArrow(
        lambda rows: _index_segment(rows, pivots, prefix_length), SEGMENT_SCHEMA
    )
    return PermutationIndex(pivots, materialize(segments, "index-segments"), n_segments)


def nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``prefix_length`` nearest pivots, nearest first."""
    chunks = np.array_split(
        unit_vectors.astype(np.float32), len(unit_vectors) // VECTORS_PER_MATMUL + 1
    )
    return np.concatenate(
        [np.argsort(chunk @ -pivots.T)[:, :prefix_length].copy() for chunk in chunks]
    )


class Segment:
    """An in-memory index segment, loaded by a task from one row of the index table."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.ids, vectors, self._bounds, self._members, self._positions = (
            flatten_list_array(row[name])[0]
            for name in ("ids", "vectors", "file_bounds", "members", "positions")
        )
        self._units = vectors.reshape(len(self.ids), -1)

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from the query, up to a shared additive constant.

        A pivot missing from either prefix is ranked just past the end of the longer prefix. A pivot
        in both reduces the distance by twice the gap between that rank and the larger of its ranks.
        """
        starts = self._bounds[query_pivots]
        sizes = self._bounds[query_pivots + 1] - starts
        postings = concat_ranges(starts, sizes)
        missing_rank = max(len(query_pivots), len(self._members) // len(self.ids))
        max_ranks = np.maximum(
            self._positions[postings], np.repeat(np.arange(len(sizes)), sizes)
        )
        return 2 * np.bincount(
            self._members[postings], max_ranks - missing_rank, len(self.ids)
        )

    def rerank(
        self, query: np.ndarray, candidates: np.ndarray, k: int, first_batch_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates in batches with early stopping; return the top ``k`` ids and cosines."""
        top_k, scores = candidates[:0], np.zeros(0)
        start, stop = 0, max(first_batch_size, k)
        while len(batch := candidates[start:stop]):
            # Unlike matmul, einsum sums every row the same way, so duplicate vectors tie exactly.
            cosines = np.einsum("ij,j->i", self._units[batch], query)
            if len(top_k) == k and cosines.max() < scores[-1]:
                break
            top_k = np.append(top_k, batch)
            scores = np.append(scores, cosines)
            order = np.lexsort((top_k, -scores))[:k]
            top_k = top_k[order]
            scores = scores[order]
            start = stop
            stop = 2 * stop
        return self.ids[top_k], scores


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = rows.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def _deduplicate_by_id(valid_df: DataFrame, dimension: int) -> DataFrame:
    matching_dim_df = valid_df.filter(F.size("vector") == dimension)
    return matching_dim_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _choose_pivots(
    valid_df: DataFrame, dimension: int, n_rows: int, n_pivots: int
) -> np.ndarray:
    """Select up to ``n_pivots`` distinct unit vectors in one scan, oversampling 2x by id hash."""
    sample_key = pmod(xxhash64("id", lit("pivot")), lit(max(n_rows, 1)))
    matching_dim_df = valid_df.filter(F.size("vector") == dimension)
    sampled_df = matching_dim_df.filter(sample_key < 2 * n_pivots)
    sample = sampled_df.orderBy(sample_key, "vector").limit(2 * n_pivots).toArrow()
    unit_vectors = _normalise_rows(
        flatten_list_array(sample["vector"])[0], dimension
    ).astype(np.float32)
    return unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:n_pivots]
    ]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _normalise_rows(values: np.ndarray, dimension: int) -> np.ndarray:
    rows = values.reshape(-1, dimension)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _index_segment(rows: pa.Table, pivots: np.ndarray, prefix_length: int) -> pa.Table:
    rows = rows.sort_by("id")
    unit_vectors = _normalise_rows(
        flatten_list_array(rows["vector"])[0], pivots.shape[1]
    )
    prefixes = nearest_pivots(unit_vectors, pivots, prefix_length)
    members, positions = np.divmod(
        np.argsort(prefixes.ravel(), kind="stable"), prefixes.shape[1]
    )
    list_columns = {
        "ids": rows["id"].to_numpy(),
        "vectors": unit_vectors.ravel(),
        "file_bounds": lengths_to_bounds(
            np.bincount(prefixes.ravel(), minlength=len(pivots))
        ),
        "members": members.astype(np.int32),
        "positions": positions.astype(np.int16),
    }
    return pa.table(
        {"segment": rows["segment"][:1]}
        | {k: to_list_array(v) for k, v in list_columns.items()}
    )


def _write_query_blocks(
    queries: DataFrame, pivots: np.ndarray, prefix_length: int
) -> QueryBlocks:
    """Write each query's unit vector, nearest pivots and current k-th neighbour to Arrow files."""
    folder = create_working_folder(queries.sparkSession, "query-blocks")

    def write_block(rows: pa.Table) -> pa.Table:
        unit_vectors = _normalise_rows(
            flatten_list_array(rows["vector"])[0], pivots.shape[1]
        )
        block = pa.table(
            {
                "query_id": rows["query_id"],
                "unit": list(unit_vectors),
                "prefix": list(
                    nearest_pivots(unit_vectors, pivots, prefix_length).astype(np.int32)
                ),
                "last_score": rows["score"].fill_null(-math.inf),
                "last_id": rows["vec_id"].fill_null(0),
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as stream:
            stream.write_table(block)
        TaskFolder(folder).write(
            shard_file_name(rows["block"][0].as_py()), sink.getvalue()
        )
        return rows.select(["block"])[:1]

    written_blocks = (
        group_without_coalescing(queries, "block")
        .applyInArrow(write_block, "block long")
        .collect()
    )
    return QueryBlocks(folder, sorted(row.block for row in written_blocks))


def _search_segments(
    blocks: QueryBlocks,
    k: int,
    probing: ProbeConfig,
    skip_own_id: bool,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def search_block(
        segment: Segment, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        size = len(segment.ids)
        first_batch_size = max(
            math.ceil(probing.first_wave * size), MIN_CANDIDATES_PER_NEIGHBOUR * k
        )
        queries = zip(*(column.to_numpy() for column in block.columns), strict=True)
        for query_id, query_vector, prefix, kth_score, kth_id in queries:
            candidates = np.argsort(segment.footrule(prefix) * size + np.arange(size))
            if skip_own_id:
                candidates = candidates[segment.ids[candidates] != query_id]
            ids, scores = segment.rerank(query_vector, candidates, k, first_batch_size)
            is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
            yield np.full(is_better.sum(), query_id), ids[is_better], scores[is_better]

    for segment in (
        Segment(batch[row : row + 1]) for batch in rows for row in range(len(batch))
    ):
        for block in blocks:
            columns = map(
                np.concatenate, zip(*search_block(segment, block), strict=True)
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
