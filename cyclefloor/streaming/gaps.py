"""Incremental updates to the gap table from a stream of downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cyclefloor.operators.gap_table import GAP_TABLE_SCHEMA, build_gap_table
from cyclefloor.operators.panel import select_series
from cyclefloor.operators.payloads import (
    extract_quarterly_panel,
    get_requested_series,
    select_latest_and_invalid_responses,
    summarize_responses,
    filter_invalid_responses,
    filter_valid_responses,
)
from cyclefloor.plans.stages import load_published_countries
from cyclefloor.sources.country_files import write_country_files
from cyclefloor.sources.inputs import Inputs, Source, ensure_min_parallelism
from cyclefloor.sources.published import publish
from cyclefloor.sources.stored import StoredTable
from cyclefloor.streaming.runner import CATCH_UP, Pace, append_to_log, consume_stream
from cyclefloor.workspace import new_scratch_path, scratch_table, run_concurrently

LATEST_FETCH_SCHEMA = "series_id string, fetched_at timestamp, fetch_id bigint"


def stream_gap_refresh(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Republish all of a country's gap outputs whenever a newer download of its series arrives.

    Each download contains a series' full history, so the only state besides the gaps is the latest
    processed fetch per series. Invalid responses are quarantined; stale and duplicate ones are
    ignored. Each batch replaces the affected countries' files. ``<out_dir>/gap_table`` and its CSV
    are published from the state once the job has caught up, or after each batch if
    ``pace.interval`` is set.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "stream-gaps")
    manifest = inputs.read("series_manifest")
    parameters = load_published_countries(inputs)
    fetch_table = StoredTable(
        spark, f"{out_dir}/state/held_responses", LATEST_FETCH_SCHEMA, ["series_id"]
    )
    gap_table = StoredTable(
        spark, f"{out_dir}/state/gaps", GAP_TABLE_SCHEMA, ["country"]
    )

    def recompute_gaps(
        summary_df: DataFrame, newer_df: DataFrame, version: int
    ) -> None:
        updated_series = select_series(
            get_requested_series(manifest), newer_df.select("series_id")
        )
        updated_gaps = build_gap_table(
            extract_quarterly_panel(updated_series, summary_df), parameters
        )
        updated_gaps = gap_table.replace(updated_series, updated_gaps, version)
        countries = select_series(parameters, updated_series.select("country"))
        write_country_files(updated_gaps, countries, f"{out_dir}/countries")

    def publish_combined() -> DataFrame:
        combined_df = publish(gap_table.read(), f"{out_dir}/gap_table")
        publish(combined_df, f"{out_dir}/gap_table.csv", "csv")
        return combined_df

    def process_batch(payloads: DataFrame, version: int) -> None:
        responses = select_latest_and_invalid_responses(
            ensure_min_parallelism(payloads, "series_payloads")
        )
        with scratch_table(
            summarize_responses(responses), "response-summary"
        ) as summary_df:
            valid_df = filter_valid_responses(summary_df).select(
                "series_id", "fetched_at", "fetch_id"
            )
            newer_df = _filter_newer_responses(
                valid_df.distinct(), fetch_table.read(before=version, near=valid_df)
            )
            invalid_df = filter_invalid_responses(summary_df)
            run_concurrently(
                spark,
                lambda: recompute_gaps(summary_df, newer_df, version),
                lambda: fetch_table.replace(newer_df, newer_df, version),
                lambda: append_to_log(invalid_df, f"{out_dir}/quarantine", version),
            )
        if pace.interval:
            publish_combined()

    consume_stream(
        inputs.read_stream("series_payloads", pace.files_per_batch),
        process_batch,
        out_dir,
        pace,
    )
    return publish_combined()


def _filter_newer_responses(
    responses: DataFrame, latest_fetches: DataFrame
) -> DataFrame:
    recency = struct("fetched_at", "fetch_id")
    return (
        responses.join(
            latest_fetches.select("series_id", recency.alias("held")),
            "series_id",
            "left",
        )
        .filter(col("held").isNull() | (recency > col("held")))
        .drop("held")
    )
