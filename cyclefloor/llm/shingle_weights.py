"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, so the frequency table does not fit on a
single machine. It is sharded by hash, and each shard is a sorted file in shared storage. Each
text's shingles are then looked up in the shards, keeping those that also occur in another text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cyclefloor.llm import parcels
from cyclefloor.llm.arrays import find_sorted, mix64, run_bounds, segment_sums
from cyclefloor.llm.text import (
    count_within_texts,
    shingle_hashes,
    text_batches,
    text_slices,
    word_hashes,
)
from cyclefloor.llm.weighted_minhash import WeightedSet
from cyclefloor.sources.filesystem import TaskFolder
from cyclefloor.workspace import materialize, create_working_folder

TEXT_BYTES_PER_SHARD = 8 << 20
TEXT_BYTES_PER_SHUFFLE_BATCH = 8 << 20

# TF and IDF are quantised to multiples of these units, so that sums are exact in any order.
TF_UNIT, IDF_UNIT = 2.0**-2, 2.0**-10

Batches = Iterator[pa.RecordBatch]
Vectors = Iterator[tuple[int, WeightedSet]]


@dataclass(frozen=True)
class ShingleWeighting:
    """Shingles of ``size`` words, weighted ``(1 + ln tf) * (1 + ln(texts / df)) ** idf_power``.

    Sublinear TF scaling keeps a frequently repeated line from outweighing the rest of its text.
    A large duplicate cluster inflates the document frequency of its own shingles. The default
    square root keeps one member's few edited shingles from outweighing those it shares with the
    cluster. A power of 1 gives standard TF-IDF, and 0 disables IDF weighting.
    """

    size: int = 5
    idf_power: float = 0.5

    def idf(self, n_texts: int, doc_frequency: np.ndarray | int) -> np.ndarray:
        """Return the quantised IDF weight of a shingle that occurs in ``doc_frequency`` texts."""
        weight = (1 + np.log(n_texts / doc_frequency)) ** self.idf_power
        return np.round(weight / IDF_UNIT) * IDF_UNIT


def map_shingle_vectors(
    texts: DataFrame,
    weighting: ShingleWeighting,
    function: Callable[[Vectors], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the TF-IDF vectors of ``texts``, in the tasks that assemble them.

    ``texts`` is a materialized table with columns ``node`` (unique), ``text`` and ``n_bytes``. A
    vector lists only shingles shared with other texts; texts with none are skipped. Counts are
    pre-aggregated per batch before the shuffle and lookups can run in any task, so a shingle that
    occurs in every text does not cause skew.
    """
    n_texts, n_bytes = texts.agg(count("*"), F.sum("n_bytes")).first()
    n_shards = max(math.ceil((n_bytes or 0) / TEXT_BYTES_PER_SHARD), 1)
    folder = create_working_folder(texts.sparkSession, "shingle-frequencies")
    texts = texts.select("node", "text")

    counts = texts.mapInArrow(
        partial(_emit_document_frequencies, weighting, n_shards), parcels.PARCEL_SCHEMA
    )
    counts = parcels.shuffle_by_shard(counts, n_shards)
    materialize(
        counts.mapInArrow(partial(_write_frequency_shards, folder), "shard int"),
        "shingle-shards",
    )

    postings = texts.mapInArrow(
        partial(_emit_postings, weighting, n_shards), parcels.PARCEL_SCHEMA
    )
    shared_postings = parcels.rebalance_by_shard(postings, n_shards).mapInArrow(
        partial(_look_up_frequencies, folder, n_shards), parcels.PARCEL_SCHEMA
    )
    return parcels.shuffle_by_shard(shared_postings, n_shards).mapInArrow(
        lambda batches: function(_assemble_vectors(weighting, n_texts, batches)), schema
    )


def _iter_postings(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of hash, node, TF units and text total, one entry per (text, shingle) pair."""
    for row_slice in text_slices(batch["text"]):
        shingles = shingle_hashes(word_hashes(batch["text"][row_slice]), size)
        text_indices, hashes, counts = count_within_texts(shingles)
        nodes = batch["node"][row_slice].to_numpy()
        tf_units = np.rint((1 + np.log(counts)) / TF_UNIT).astype(np.int64)
        tf_totals = np.bincount(text_indices, tf_units).astype(np.int64)
        yield hashes.view(np.int64), nodes[text_indices], tf_units, tf_totals[
            text_indices
        ]


def _emit_document_frequencies(
    weighting: ShingleWeighting, n_shards: int, batches: Batches
) -> Batches:
    for batch in text_batches(batches, TEXT_BYTES_PER_SHUFFLE_BATCH):
        hashes = np.sort(
            np.concatenate(
                [postings[0] for postings in _iter_postings(batch, weighting.size)]
            )
        )
        bounds = run_bounds(hashes)
        hashes = hashes[bounds[:-1]]
        yield parcels.to_parcels(hashes, (hashes, np.diff(bounds)), n_shards)


def _write_frequency_shards(folder: str, batches: Batches) -> Batches:
    def sum_counts_by_hash(records: np.ndarray) -> parcels.Records:
        hashes, counts = records[:, np.argsort(records[0])]
        bounds = run_bounds(hashes)
        return hashes[bounds[:-1]], segment_sums(counts, bounds)

    files = TaskFolder(folder)
    for shard, chunks in parcels.read_shards(batches):
        hashes, frequencies = parcels.aggregate_chunks(chunks, sum_counts_by_hash)
        is_shared = frequencies > 1
        packed = parcels.pack((hashes[is_shared], frequencies[is_shared]))
        files.write(parcels.shard_file_name(shard), packed)
        yield pa.record_batch({"shard": pa.array([shard], pa.int32())})


def _emit_postings(
    weighting: ShingleWeighting, n_shards: int, batches: Batches
) -> Batches:
    for batch in text_batches(batches, TEXT_BYTES_PER_SHUFFLE_BATCH):
        records = list(
            map(
                np.concatenate, zip(*_iter_postings(batch, weighting.size), strict=True)
            )
        )
        yield parcels.to_parcels(records[0], records, n_shards)


def _look_up_frequencies(folder: str, n_shards: int, batches: Batches) -> Batches:
    """Keep postings of shared shingles, attach their document frequency and reshard by node."""
    files = TaskFolder(folder)
    for shard, chunks in parcels.read_shards(batches):
        hashes, frequencies = parcels.unpack(
            files.read(parcels.shard_file_name(shard)).to_pybytes()
        )
        for records in chunks:
            matched, positions = find_sorted(hashes, records[0])
            shared_postings = (*records[:, matched], frequencies[positions])
            yield parcels.to_parcels(
                mix64(shared_postings[1]), shared_postings, n_shards
            )


def _assemble_vectors(
    weighting: ShingleWeighting, n_texts: int, batches: Batches
) -> Vectors:
    for _, chunks in parcels.read_shards(batches):
        hashes, nodes, tf_units, tf_totals, frequencies = np.concatenate(
            list(chunks), axis=1
        )
        weights = tf_units * TF_UNIT * weighting.idf(n_texts, frequencies)
        unshared_unit_weight = TF_UNIT * float(weighting.idf(n_texts, 1))
        node_order = np.argsort(nodes)
        for start, stop in pairwise(run_bounds(nodes[node_order])):
            rows = node_order[start:stop]
            rows = rows[np.argsort(hashes[rows])]
            total = weights[rows].sum() + unshared_unit_weight * (
                tf_totals[rows[0]] - tf_units[rows].sum()
            )
            yield int(nodes[rows[0]]), WeightedSet(
                hashes[rows], weights[rows], float(total)
            )
