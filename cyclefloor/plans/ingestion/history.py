"""Versioned observation history (SCD Type 2), used to reproduce past inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclefloor.operators.observations import (
    OBSERVATION_KEY,
    OBSERVATION_YEAR,
    RELEASE_SCHEMA,
    assign_versions,
    deduplicate_releases,
    parse_valid_releases,
)
from cyclefloor.operators.spreading import (
    repartition_by_range,
    semi_join_and_repartition,
    estimate_partition_count,
)
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.stored import PART, StoredTable
from cyclefloor.workspace import new_scratch_path, scratch_table

HISTORY_SCHEMA = f"{RELEASE_SCHEMA}, version int, valid_to timestamp"


def observation_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge the release feed into ``<out_dir>/observation_history`` and return all versions."""
    batch = Inputs(spark, source).read("raw_observations")
    return merge_delivery(
        batch, f"{out_dir or new_scratch_path(spark, 'history')}/observation_history"
    )


def merge_delivery(batch: DataFrame, path: str) -> DataFrame:
    """Merge raw releases into the history at ``path`` and return it, one row per version.

    A version is valid from its release until the next different value, exclusive. Versions are
    recomputed only for observations in the batch, using all of their releases, so the merge is
    idempotent and independent of batch order.
    """
    history = StoredTable(
        batch.sparkSession, path, HISTORY_SCHEMA, OBSERVATION_KEY, OBSERVATION_YEAR
    )
    releases = history.lay_out(
        parse_valid_releases(batch), estimate_partition_count(batch)
    )
    if history.exists():
        deduplicated = deduplicate_releases(releases, PART).drop(PART)
        with scratch_table(deduplicated, "delivery") as incoming:
            affected_keys = incoming.select(*OBSERVATION_KEY)
            stored = history.read(near=affected_keys).select(*incoming.columns)
            matches, _ = semi_join_and_repartition(stored, affected_keys)
            with scratch_table(matches, "earlier-releases") as existing:
                combined = incoming.unionByName(existing)
                versions = assign_versions(
                    repartition_by_range(
                        combined, OBSERVATION_KEY, estimate_partition_count(combined)
                    )
                )
                history.replace(affected_keys.distinct(), versions)
    else:
        history.overwrite(assign_versions(releases, PART))

    return (
        history.read()
        .dropna(subset="version")
        .select(
            *OBSERVATION_KEY,
            "version",
            col("urate").cast("double"),
            col("released_at").alias("valid_from"),
            "valid_to",
        )
    )
