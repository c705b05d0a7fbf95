"""Helpers for running streaming queries with exactly-once writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cyclefloor.errors import InputError
from cyclefloor.sources.filesystem import glob_paths
from cyclefloor.sources.inputs import Inputs, ensure_min_parallelism
from cyclefloor.sources.published import PUBLISHED_MARKER
from cyclefloor.sources.stored import StoredTable, list_commits
from cyclefloor.workspace import run_concurrently


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming job.

    With an ``interval`` such as ``"10 minutes"``, the job runs until stopped. Without one, it
    processes all available files and returns, which suits scheduled runs.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


CATCH_UP = Pace()


def consume_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, version)`` for each micro-batch of ``stream_df``.

    On restart, Spark replays the unfinished batch with the same version, so `StoredTable` writes
    that already committed that version are skipped. Versions start at 1, reserving 0 for a table's
    initial state. They are tied to the checkpoint, so every streaming job needs its own
    ``out_dir``.
    """
    _require_own_folder(stream_df.sparkSession, out_dir)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_deliveries(
    inputs: Inputs,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    get_rejected_rows: Callable[[DataFrame], DataFrame],
    out_dir: str,
    pace: Pace,
) -> None:
    """Run `consume_stream` on an input table, logging rejected rows to ``<out_dir>/quarantine``."""

    def process_and_quarantine(batch_df: DataFrame, version: int) -> None:
        batch_df = ensure_min_parallelism(batch_df, table_name)
        run_concurrently(
            inputs.spark,
            lambda: process_batch(batch_df, version),
            lambda: append_to_log(
                get_rejected_rows(batch_df), f"{out_dir}/quarantine", version
            ),
        )

    consume_stream(
        inputs.read_stream(table_name, pace.files_per_batch),
        process_and_quarantine,
        out_dir,
        pace,
    )


def append_to_log(df: DataFrame, path: str, version: int) -> None:
    """Write a batch's rows to an append-only table."""
    log_table = StoredTable(df.sparkSession, path, df.schema.toDDL())
    log_table.append(df, version)


def _require_own_folder(spark: SparkSession, out_dir: str) -> None:
    """Raise `InputError` if ``out_dir`` contains earlier output but no checkpoint.

    A new stream would mistake another job's versions for its own and skip those batches.
    """
    if glob_paths(spark, f"{out_dir}/checkpoint"):
        return
    commits = list_commits(spark, f"{out_dir}/*") + list_commits(
        spark, f"{out_dir}/state/*"
    )
    is_published = glob_paths(spark, f"{out_dir}/*/{PUBLISHED_MARKER}")
    if is_published or any(commit.version > 0 for commit in commits):
        raise InputError(
            f"{out_dir} holds tables but no checkpoint; start in a new folder"
        )
