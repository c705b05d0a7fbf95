"""Validate and flatten JSON responses from the series service."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from cyclefloor.operators.observations import OK, compute_quarterly_means_and_rejects
from cyclefloor.operators.projection import with_columns_no_pushdown
from cyclefloor.operators.spreading import salted_join

HTTP_OK = 200
HTTP_ERROR, BAD_BODY = "http_error", "bad_body"

# Response fields to parse; all other fields are ignored.
BODY_FIELDS = "observations: array<struct<date: string, value: string>>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Random field name, so it cannot collide with a field in a response body.
JSON_SENTINEL = f"seal_{uuid.uuid4().hex}"
RESPONSE_COLUMNS = ("series_id", "fetch_id", "fetched_at", "http_status", "reason")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add parsed ``observations`` to valid responses and a rejection ``reason`` to invalid ones.

    A valid response has status 200 and a complete JSON object with an observations array. Spark's
    parser ignores content after the first object and partially parses malformed JSON. To detect
    both, the body is wrapped in an array and accepted only if a sentinel is the next element.
    """
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    wrapped = concat(
        lit(f'{{"{JSON_SENTINEL}":['), "body", lit(f',{{"{JSON_SENTINEL}":true}}]}}')
    )
    envelope = from_json(
        when(is_http_ok, wrapped),
        f"{JSON_SENTINEL} array<struct<{BODY_FIELDS}, {JSON_SENTINEL}: boolean>>, corrupt string",
        STRICT_JSON_OPTIONS,
    )
    body, sentinel = (get(f"_parsed.{JSON_SENTINEL}", index) for index in (0, 1))
    observations = when(
        sentinel[JSON_SENTINEL] & isnull("_parsed.corrupt"), body["observations"]
    )
    reason = when(~is_http_ok, HTTP_ERROR).when(observations.isNull(), BAD_BODY)
    return with_columns_no_pushdown(responses, {"_parsed": envelope}).select(
        *responses.columns, observations.alias("observations"), reason.alias("reason")
    )


def select_latest_and_invalid_responses(payloads: DataFrame) -> DataFrame:
    """Return the latest valid response per series and all invalid ones, parsing each body once.

    Bodies are parsed before grouping, and partial aggregation emits one history per series per
    task, so repeated downloads of a series do not inflate the shuffle.
    """
    response = struct("fetch_id", "fetched_at", "http_status", "observations")
    invalid_fetch_id = when(isnotnull("reason"), col("fetch_id")).alias(
        "unusable_fetch"
    )
    return (
        validate_responses(payloads)
        .groupBy("series_id", "reason", invalid_fetch_id)
        .agg(max_by(response, struct("fetched_at", "fetch_id")).alias("newest"))
        .select("series_id", "newest.*", "reason", "unusable_fetch")
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Apply `compute_quarterly_means_and_rejects` per response; an invalid one yields one row.

    Reuses the partitioning from `select_latest_and_invalid_responses` to avoid another shuffle.
    """
    keys = responses.drop("observations").columns
    observations = responses.select(*keys, posexplode_outer("observations")).select(
        *keys, col("pos").alias("ordinal"), *_raw_observation_columns()
    )
    return compute_quarterly_means_and_rejects(observations, keys, "ordinal")


def extract_quarterly_panel(manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Extract the quarterly panel for the manifest countries from `summarize_responses` output."""
    means_df = summary.filter(col("status") == OK).select(
        "series_id", "quarter", "mean"
    )
    joined_df = salted_join(
        get_requested_series(manifest), means_df, "series_id", spread_by="country"
    )
    return joined_df.select("country", "quarter", col("mean").alias("urate"))


def extract_rejected_observations(manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Extract manifest countries' rows with a bad date or value from `summarize_responses`."""
    rejected_df = summary.dropna(subset="ordinal")
    return rejected_df.join(get_requested_series(manifest), "series_id").selectExpr(
        "country",
        "ordinal",
        "series_id",
        "fetch_id",
        "obs_date",
        "urate",
        "status AS reason",
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Keep the valid rows of `select_latest_and_invalid_responses` output, one per series."""
    return responses.filter(isnull("reason"))


def filter_invalid_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a rejection ``reason``. Use ``fetch_id`` to look up their bodies."""
    return responses.filter(isnotnull("reason")).select(*RESPONSE_COLUMNS)


def get_requested_series(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows with a non-empty ``series_id``."""
    return manifest.filter(col("series_id") != "")


def flatten_observations(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode responses into one row of raw strings per manifest country and observation."""
    return (
        salted_join(
            get_requested_series(manifest), responses, "series_id", spread_by="country"
        )
        .select("country", "series_id", "fetch_id", posexplode("observations"))
        .select(
            "country",
            col("pos").alias("ordinal"),
            "series_id",
            "fetch_id",
            *_raw_observation_columns(),
        )
    )


def _raw_observation_columns() -> tuple[Column, Column]:
    return col("col.date").alias("obs_date"), col("col.value").alias("urate")
