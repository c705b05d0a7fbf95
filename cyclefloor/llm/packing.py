"""Bin-pack document pieces into as few training sequences as possible.

One packing plan is computed for the whole corpus, using only the length histogram. Pieces of equal
length are interchangeable, so each only needs its rank within that length to look up its slot.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from cyclefloor.llm.arrays import lengths_to_bounds
from cyclefloor.llm.configuration_lp import Configuration, plan_sequences
from cyclefloor.llm.frames import add_group_row_number, spare_name
from cyclefloor.workspace import materialize

SLICES_PER_LENGTH = 1024


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Lengths must be between 1 and ``capacity``, as produced by `tokenize_pieces`; a null or
    out-of-range length raises `ValueError`. ``key_cols`` deterministically break ties between
    pieces of equal length, and may contain nulls or duplicates. All rows and columns are kept,
    but existing columns with the output names are overwritten. Empty input returns no rows.
    """
    pieces = materialize(pieces, "pieces")
    length = col(length_col)
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    histogram = np.array([counts.get(size, 0) for size in range(capacity + 1)])

    rank_col = spare_name("rank")
    slot_col = spare_name("place")
    return (
        add_group_row_number(
            pieces, length_col, list(key_cols), rank_col, SLICES_PER_LENGTH
        )
        .withColumn(
            slot_col,
            _assign_placement(
                plan_sequences(histogram), histogram, length, col(rank_col)
            ),
        )
        .withColumns({name: col(slot_col)[name] for name in ("sequence_id", "offset")})
        .drop(rank_col, slot_col)
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and piece start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", col(ids_col).alias("ids"))))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_placement(
    plan: dict[Configuration, int], histogram: np.ndarray, length: Column, rank: Column
) -> Column:
    """Map a piece's length and its rank within that length to a sequence id and offset.

    Each position in a configuration defines a run of slots, one per sequence using it. With both
    runs and pieces sorted by piece length, the n-th piece is assigned to the n-th slot.
    """
    runs, first_seq_id = [], 0
    for configuration, n_copies in plan.items():
        offsets = lengths_to_bounds(np.array(configuration))[:-1].tolist()
        runs += [
            (*run, first_seq_id, n_copies)
            for run in zip(configuration, offsets, strict=True)
        ]
        first_seq_id += n_copies
    _, offsets, first_seq_ids, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    run_starts = lengths_to_bounds(run_sizes)
    length_starts = lengths_to_bounds(histogram)

    @arrow_udf("sequence_id long, offset long")
    def look_up_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = length_starts[lengths.to_numpy()] + ranks.to_numpy()
        run = np.searchsorted(run_starts, slots, "right") - 1
        seq_ids = first_seq_ids[run] + slots - run_starts[run]
        return pa.record_batch(
            {"sequence_id": seq_ids, "offset": offsets[run]}
        ).to_struct_array()

    return look_up_slots(length, rank)
