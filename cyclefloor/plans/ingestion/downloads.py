"""Download data from the series service and build the stored quarterly panel."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cyclefloor.operators.panel import exclude_series
from cyclefloor.operators.payloads import (
    extract_quarterly_panel,
    flatten_observations,
    validate_responses,
    get_requested_series,
    select_latest_and_invalid_responses,
    summarize_responses,
    extract_rejected_observations,
    filter_invalid_responses,
    filter_valid_responses,
)
from cyclefloor.sources.filesystem import glob_paths, touch
from cyclefloor.sources.inputs import SCHEMAS, Inputs, Source
from cyclefloor.sources.published import publish, publish_with_rejects
from cyclefloor.sources.service import SeriesService, download_series
from cyclefloor.sources.stored import StoredTable
from cyclefloor.workspace import (
    materialize,
    new_scratch_path,
    scratch_table,
    run_concurrently,
)

OUTCOME_OK = "ok"
LANDING_SCHEMA = (
    f"{SCHEMAS['series_payloads']}, outcome string, n_observations bigint, body_bytes bigint, "
    "run_id string"
)


def fetch_series_payloads(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    service: SeriesService,
    run_id: str | None = None,
    series_per_commit: int = 10_000,
) -> DataFrame:
    """Download every series in the manifest and return the outcome for each country.

    Valid response bodies are written unchanged to ``<out_dir>/series_payloads``, which
    `compile_quarterly_panel` can read. Failures are recorded there without a body and do not abort
    the job. Progress is committed in batches of about ``series_per_commit`` series.

    A restarted run requests only series not yet downloaded successfully under its ``run_id``,
    regardless of elapsed time. ``run_id`` defaults to the current run, which stays open until
    `close_download_run` is called. Pass a new id, such as the date, to force a full download.
    """
    out_dir = out_dir or new_scratch_path(spark, "downloads")
    run_id = run_id or _get_open_run_id(spark, out_dir)
    manifest = Inputs(spark, source).read("series_manifest")
    landing = StoredTable(spark, f"{out_dir}/series_payloads", LANDING_SCHEMA)
    in_run = col("run_id") == run_id

    requested = get_requested_series(manifest).select("series_id").distinct()
    fetched = (
        landing.read()
        .filter(in_run & (col("outcome") == OUTCOME_OK))
        .select("series_id")
    )
    pending = exclude_series(requested, fetched)
    n_batches = max(math.ceil(pending.count() / series_per_commit), 1)
    pending = pending.withColumn("wave", pmod(xxhash64("series_id"), lit(n_batches)))
    pending = materialize(pending, "pending-series", partition_by="wave")
    for batch_id in range(n_batches):
        responses = download_series(pending.filter(col("wave") == batch_id), service)
        landing.append(_with_outcomes(responses).withColumn("run_id", lit(run_id)))

    latest = max_by(struct("outcome", "n_observations", "body_bytes"), "fetched_at")
    results = (
        landing.read().filter(in_run).groupBy("series_id").agg(latest.alias("last"))
    )
    # Spark can split a skewed join key only if the other side of the join is a plain table.
    return (
        manifest.join(materialize(results, "download-results"), "series_id", "left")
        .select("country", "series_id", "last.*")
        .fillna({"outcome": "no_series"})
    )


def close_download_run(spark: SparkSession, out_dir: str) -> None:
    """Mark the open `fetch_series_payloads` run as complete, so the next call starts a new run."""
    touch(
        spark, f"{out_dir}/series_payloads/_closed/{_get_open_run_id(spark, out_dir)}"
    )


def flatten_payloads(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Flatten each country's latest valid response into a long table of raw dates and values.

    Invalid responses are written with a reason to ``<out_dir>/quarantine/responses``.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "flatten")
    responses = materialize(
        select_latest_and_invalid_responses(inputs.read("series_payloads")), "responses"
    )
    publish(filter_invalid_responses(responses), f"{out_dir}/quarantine/responses")
    return flatten_observations(
        inputs.read("series_manifest"), filter_valid_responses(responses)
    )


def compile_quarterly_panel(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Average each country's downloaded history by quarter and store it as the panel.

    Overwrites ``<out_dir>/urate_quarterly``, ordered by country and quarter, and returns the
    written table. Invalid responses and malformed observations go to ``<out_dir>/quarantine``. With
    ``strict``, a malformed observation fails the job before the panel is modified.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "panel")
    manifest = inputs.read("series_manifest")
    with scratch_table(_load_response_summary(inputs), "response-summary") as summary:
        panel, _ = run_concurrently(
            spark,
            lambda: publish_with_rejects(
                extract_quarterly_panel(manifest, summary).orderBy(
                    "country", "quarter"
                ),
                f"{out_dir}/urate_quarterly",
                extract_rejected_observations(manifest, summary),
                f"{out_dir}/quarantine/observations",
                strict,
            ),
            lambda: publish(
                filter_invalid_responses(summary), f"{out_dir}/quarantine/responses"
            ),
        )
    return panel


def build_downloaded_panel(inputs: Inputs) -> DataFrame:
    """Return the same rows as `compile_quarterly_panel` without writing any output."""
    return extract_quarterly_panel(
        inputs.read("series_manifest"), _load_response_summary(inputs)
    )


def _load_response_summary(inputs: Inputs) -> DataFrame:
    return summarize_responses(
        select_latest_and_invalid_responses(inputs.read("series_payloads"))
    )


def _get_open_run_id(spark: SparkSession, out_dir: str) -> str:
    return f"run-{len(glob_paths(spark, f'{out_dir}/series_payloads/_closed/run-*'))}"


def _with_outcomes(responses: DataFrame) -> DataFrame:
    """Add outcome metadata and null out invalid response bodies, which may echo the access key."""
    body = when(isnull("reason"), col("body"))
    outcome = when(col("found"), coalesce("reason", lit(OUTCOME_OK))).otherwise(
        "not_found"
    )
    return validate_responses(responses).withColumns(
        {
            "fetch_id": xxhash64("series_id", "fetched_at"),
            "body": body,
            "outcome": outcome,
            "n_observations": array_size("observations").cast("bigint"),
            "body_bytes": octet_length(body).cast("bigint"),
        }
    )
