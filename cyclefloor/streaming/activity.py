"""Volume and data quality metrics for the release feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, every, lit, xxhash64

from cyclefloor.functions.periods import week_start
from cyclefloor.operators.blocs import attach_bloc
from cyclefloor.operators.observations import (
    BAD_DATE,
    BAD_VALUE,
    MISSING,
    OK,
    parse_observations,
)
from cyclefloor.operators.spreading import can_broadcast, estimate_partition_count
from cyclefloor.sources.inputs import SCHEMAS, Inputs, Source
from cyclefloor.sources.stored import PART, StoredTable
from cyclefloor.streaming.runner import CATCH_UP, Pace, consume_stream
from cyclefloor.workspace import new_scratch_path

WEEK_KEY = ["bloc", "week_start"]
COUNT_COLUMNS = ("n_received", "n_distinct", "n_ok", "n_missing", "n_bad")
ACTIVITY_SCHEMA = "bloc string, week_start date, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
# Use the mean year length so that a row's partition does not depend on the session time zone.
RELEASE_YEAR = "1970 + coalesce(unix_seconds(released_at), 0) DIV 31556952"


def stream_release_activity(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain weekly volume and data quality counts per bloc in ``<out_dir>/activity``.

    Duplicates can arrive at any time, so deduplication must track every distinct row. These are
    stored in a table at ``<out_dir>/state/seen``, since Spark's default state store would hold them
    all in executor memory.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "stream-activity")
    directory = inputs.read("country_directory")
    activity_table = StoredTable(spark, f"{out_dir}/activity", ACTIVITY_SCHEMA)
    stream_df = inputs.read_stream("raw_observations", pace.files_per_batch)
    seen_table = StoredTable(
        spark,
        f"{out_dir}/state/seen",
        SCHEMAS["raw_observations"],
        stream_df.columns,
        RELEASE_YEAR,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = seen_table.append(
            _filter_unseen_rows(batch_df, seen_table, version), version
        )
        counts = _count_by_country(_label_arrivals(batch_df, new_df))
        increments = attach_bloc(counts, directory).drop("country")
        grouped = (
            activity_table.read(before=version)
            .unionByName(increments)
            .groupBy(*WEEK_KEY)
        )
        # With one row per bloc and week, the table is small enough for a full overwrite.
        activity_table.overwrite(
            grouped.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS)), version
        )

    consume_stream(stream_df, process_batch, out_dir, pace)
    return activity_table.read()


def _filter_unseen_rows(
    batch_df: DataFrame, seen_table: StoredTable, version: int
) -> DataFrame:
    """Return the distinct rows not seen in any earlier batch, using null-safe equality."""
    seen_df = seen_table.read(before=version, near=batch_df)
    if can_broadcast(batch_df):
        # The hash join is only a prefilter; full rows are compared below.
        row_hash = xxhash64(*batch_df.columns)
        hashes = broadcast(batch_df.select(row_hash.alias("_hash")))
        seen_df = seen_df.join(hashes, row_hash == col("_hash"), "left_semi")
    combined_df = (
        batch_df.mapInArrow(_collapse_duplicates, batch_df.schema)
        .withColumn("is_new", lit(True))
        .unionByName(seen_df.withColumn("is_new", lit(False)))
    )
    grouped = seen_table.lay_out(
        combined_df, estimate_partition_count(batch_df.union(seen_df))
    ).groupBy(PART, *batch_df.columns)
    return grouped.agg(every("is_new").alias("is_new")).filter("is_new")


def _label_arrivals(batch_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union all received rows (null ``status``) with the first-seen rows (parsed ``status``)."""
    received_df = batch_df.select("country", "released_at")
    distinct_df = parse_observations(new_df).select(*received_df.columns, "status")
    return received_df.unionByName(distinct_df, allowMissingColumns=True)


def _collapse_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so that heavily duplicated rows do not skew the shuffle."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def _count_by_country(labeled_df: DataFrame) -> DataFrame:
    """Count rows per country and week, so that a high-volume country cannot skew the bloc join."""
    status = col("status")
    return labeled_df.groupBy(
        "country", week_start("released_at").alias("week_start")
    ).agg(
        count_if(status.isNull()).alias("n_received"),
        count(status).alias("n_distinct"),
        count_if(status == OK).alias("n_ok"),
        count_if(status == MISSING).alias("n_missing"),
        count_if(status.isin(BAD_DATE, BAD_VALUE)).alias("n_bad"),
    )
