"""Batch small integer records into compressed rows, for shuffles with one record per token.

A Spark row per token costs tens of bytes and about a microsecond. A *parcel* is a single
``(shard, records)`` row holding all of one batch's records for one shard, in a compressed columnar
format. Spark shuffles parcels like any other rows.

Shard size is bounded, so the shard count grows with the corpus, and a batch would eventually have
one record per shard. A batch is therefore split into at most `FAN_OUT` parcels. These are shuffled
by shard range, then merged and split again: one shuffle for 512 shards, three for a hundred
million.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cyclefloor.llm.arrays import run_bounds

PARCEL_SCHEMA = "shard int, records binary"
RECORDS_PER_CHUNK = 1 << 19
FAN_OUT = 512

# Records stored as equal-length columns of 64-bit integers.
Records = Sequence[np.ndarray]


def pack(records: Records) -> bytes:
    """Compress records, splitting columns into byte planes and dropping unused high bytes."""
    columns = [np.ascontiguousarray(column, "<i8").view("<u8") for column in records]
    widths = [
        max((int(column.max(initial=0)).bit_length() + 7) // 8, 1) for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in range(width):
            parts.append(stream.compress(column.view(np.uint8)[plane::8].copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into an array of shape ``(n_columns, n_records)``."""
    widths = packed[1 : 1 + packed[0]]
    raw = zstandard.decompress(packed[1 + len(widths) :])
    planes = iter(
        np.frombuffer(raw, np.uint8).reshape(sum(widths), len(raw) // sum(widths))
    )
    records = np.zeros((len(widths), len(raw) // sum(widths)), "<i8")
    for column, width in zip(records, widths, strict=True):
        for plane in range(width):
            column.view(np.uint8)[plane::8] = next(planes)
    return records


def to_parcels(keys: np.ndarray, records: Records, n_shards: int) -> pa.RecordBatch:
    """Shard records into parcels by the high bits of ``keys`` (well-mixed 64-bit hashes)."""
    shards = ((keys.view(np.uint64) >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    return _split_by_shard_range(shards, records, _range_widths(n_shards)[0])


def shuffle_by_shard(parcels: DataFrame, n_shards: int) -> DataFrame:
    """Repartition so that all records of a shard are in one task, sorted for `read_shards`."""
    return (
        _apply_intermediate_shuffles(parcels, n_shards)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def rebalance_by_shard(parcels: DataFrame, n_shards: int) -> DataFrame:
    """Like `shuffle_by_shard`, but Spark may split a skewed shard across several tasks."""
    return _rebalance_and_sort(_apply_intermediate_shuffles(parcels, n_shards))


def read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard in a task's sorted parcels, with its records in bounded-size chunks."""
    parcels = (
        parcel
        for batch in batches
        for parcel in zip(batch["shard"].to_pylist(), batch["records"], strict=True)
    )
    for shard, group in groupby(parcels, itemgetter(0)):
        yield shard, _iter_chunks(unpack(records.as_py()) for _, records in group)


def shard_file_name(shard: int) -> str:
    """Return a shard's relative path, nested to limit the number of files per directory."""
    return f"{shard // FAN_OUT}/shard-{shard}"


def aggregate_chunks(
    chunks: Iterable[np.ndarray], combine: Callable[[np.ndarray], Records]
) -> Records:
    """Aggregate a shard's chunks incrementally, so memory scales with the output, not the input."""
    buffer, n_combined = [], RECORDS_PER_CHUNK
    for chunk in chunks:
        buffer.append(chunk)
        if sum(part.shape[1] for part in buffer) > 3 * n_combined:
            buffer = [np.stack(combine(_flush_buffer(buffer)))]
            n_combined = max(buffer[0].shape[1], RECORDS_PER_CHUNK)
    return combine(_flush_buffer(buffer))


def _range_widths(n_shards: int) -> list[int]:
    """Return the number of shards per range at each shuffle stage, ending with 1."""
    widths = [1]
    while widths[0] * FAN_OUT < n_shards:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _split_by_shard_range(
    shards: np.ndarray, records: Records, width: int
) -> pa.RecordBatch:
    """Build one parcel per range of ``width`` shards, preserving record order.

    If ``width > 1``, the shard id is appended as a final column for the next shuffle stage.
    """
    range_ids, records = shards // width, [*records, shards] if width > 1 else records
    sort_keys = range_ids.astype(np.min_scalar_type(range_ids.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    bounds = run_bounds(sort_keys[order])
    packed = [
        pack([column[order[lo:hi]] for column in records])
        for lo, hi in pairwise(bounds)
    ]
    return pa.record_batch(
        [
            pa.array(range_ids[order[bounds[:-1]]], pa.int32()),
            pa.array(packed, pa.binary()),
        ],
        ["shard", "records"],
    )


def _apply_intermediate_shuffles(parcels: DataFrame, n_shards: int) -> DataFrame:
    def resplit(
        width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in read_shards(batches):
            yield from (
                _split_by_shard_range(chunk[-1], chunk[:-1], width) for chunk in chunks
            )

    for width in _range_widths(n_shards)[1:]:
        parcels = _rebalance_and_sort(parcels).mapInArrow(
            partial(resplit, width), PARCEL_SCHEMA
        )
    return parcels


def _rebalance_and_sort(parcels: DataFrame) -> DataFrame:
    return parcels.hint("rebalance", "shard").sortWithinPartitions("shard")


def _iter_chunks(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += part.shape[1]
        if n_buffered >= RECORDS_PER_CHUNK:
            yield _flush_buffer(buffer)
            n_buffered = 0
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    chunk = np.concatenate(buffer, axis=1)
    buffer.clear()
    return chunk
