"""Per-series recurrences that cannot be expressed as window functions.

Spark shuffles and sorts the panel, then the steps run on Arrow batches containing many complete
series. This incurs the Python transfer overhead once per batch instead of once per group.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from cyclefloor.series import Series

SERIES_START_COLUMN = "_opens_series"
BLOCK_ROWS = 100_000
MAX_BATCH_CELLS = 250_000
NUMPY_TYPES = {
    "boolean": np.bool_,
    "int": np.int32,
    "bigint": np.int64,
    "double": np.float64,
}


@dataclass(frozen=True)
class Step:
    """A transformation from input columns of a series to output columns of the same length.

    ``compute`` takes one array per input and returns a tuple with one per output. Nulls are
    converted to and from NaN. A ``stacked`` step processes many series at once: it takes their
    lengths first, then matrices with one column per series, padded at the end with NaN.
    """

    compute: Callable[..., tuple[np.ndarray, ...]]
    inputs: Sequence[str]
    outputs: Mapping[str, str]
    stacked: bool = False


def run_steps(panel: DataFrame, series: Series, *steps: Step) -> DataFrame:
    """Run ``steps`` in order and append their outputs, which later steps can use as inputs.

    Spark cannot prune columns or push filters through Python, so select and filter beforehand.
    """
    outputs = {name: dtype for step in steps for name, dtype in step.outputs.items()}
    panel = panel.drop(*outputs)
    new_fields = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in outputs.items())
    )

    def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, bounds in iter_series_blocks(batches):
            for step in steps:
                for name, values in zip(
                    step.outputs, _apply_step(step, block, bounds), strict=True
                ):
                    block = block.append_column(
                        name, pa.array(values, from_pandas=True)
                    )
            yield from block.to_batches()

    return partition_and_sort_series(panel, series).mapInArrow(
        apply_steps, StructType([*panel.schema, *new_fields])
    )


def partition_and_sort_series(panel: DataFrame, series: Series) -> DataFrame:
    """Partition by series, sort by time and flag each series' first row for `iter_series_blocks`.

    The window makes this partitioning a requirement of the query plan. A plain ``repartition``
    would not: Spark removes it after a join on the same keys and may then split the join's
    partitions.
    """
    flagged_df = panel.withColumn(
        SERIES_START_COLUMN, row_number().over(series.ordered) == 1
    )
    return flagged_df.sortWithinPartitions(*series.row_key)


def iter_series_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into blocks of complete series, each with its series offsets."""
    pending: list[pa.RecordBatch] = []
    n_pending = 0
    for batch in batches:
        if n_pending >= BLOCK_ROWS and len(starts := _find_series_starts(batch)):
            yield _block([*pending, batch.slice(0, starts[0])])
            pending = []
            n_pending = 0
            batch = batch.slice(starts[0])
        pending.append(batch)
        n_pending += batch.num_rows
    if n_pending:
        yield _block(pending)


def _find_series_starts(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.flatnonzero(
        batch.column(SERIES_START_COLUMN).to_numpy(zero_copy_only=False)
    )


def _block(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table.drop_columns(SERIES_START_COLUMN), np.append(
        _find_series_starts(table), table.num_rows
    )


def _apply_step(step: Step, block: pa.Table, bounds: np.ndarray) -> list[np.ndarray]:
    inputs = [block.column(name).to_numpy() for name in step.inputs]
    outputs = [
        np.empty(block.num_rows, NUMPY_TYPES[dtype]) for dtype in step.outputs.values()
    ]
    apply_fn = _apply_batched if step.stacked else _apply_per_series
    for rows, results in apply_fn(step.compute, inputs, bounds):
        for output, result in zip(outputs, results, strict=True):
            output[rows] = result
    return outputs


def _apply_per_series(
    compute: Callable, inputs: list[np.ndarray], bounds: np.ndarray
) -> Iterator:
    for start, stop in pairwise(bounds.tolist()):
        yield slice(start, stop), compute(*(column[start:stop] for column in inputs))


def _apply_batched(
    compute: Callable, inputs: list[np.ndarray], bounds: np.ndarray
) -> Iterator:
    """Apply ``compute`` to batches of stacked series, longest first to reduce padding."""
    lengths = np.diff(bounds)
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        max_length = lengths[pending[0]]
        batch, pending = np.split(pending, [max(1, MAX_BATCH_CELLS // max_length)])
        positions = np.arange(max_length)[:, None]
        mask = positions < lengths[batch]
        row_indices = np.where(mask, bounds[batch] + positions, 0)
        matrices = (np.where(mask, column[row_indices], np.nan) for column in inputs)
        yield row_indices[mask], [
            result[mask] for result in compute(lengths[batch], *matrices)
        ]
