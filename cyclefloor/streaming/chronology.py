"""Incremental updates to the cycle chronology from a stream of panel revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cyclefloor.operators.panel import select_series
from cyclefloor.operators.revisions import PANEL_KEY, invalid_revisions
from cyclefloor.plans.stages import build_chronology, load_estimable_countries
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.revised_panel import RevisedPanel
from cyclefloor.sources.stored import StoredTable
from cyclefloor.streaming.runner import (
    CATCH_UP,
    Pace,
    append_to_log,
    consume_deliveries,
)
from cyclefloor.workspace import new_scratch_path

TURNING_POINT_SCHEMA = (
    "country string, quarter string, pos bigint, kind string, urate double"
)


def stream_turning_points(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the turning points of the fully revised panel in ``<out_dir>/turning_points``.

    The table is initialized from the stored panel, and each batch recomputes only the affected
    countries. Every ``added``, ``changed`` or ``retracted`` point is appended to
    ``<out_dir>/change_log``; replaying that log in ``version`` order on the initial chronology
    reproduces the current one.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "stream-chronology")
    panel = RevisedPanel(inputs, f"{out_dir}/state")
    parameters = load_estimable_countries(inputs)
    points_table = StoredTable(
        spark, f"{out_dir}/turning_points", TURNING_POINT_SCHEMA, ["country"]
    )
    if not points_table.exists():
        points_table.overwrite(
            build_chronology(inputs.read("urate_quarterly"), parameters), version=0
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        affected_keys = panel.deliver(batch_df, version)
        current_df = points_table.replace(
            affected_keys,
            build_chronology(panel.read(affected_keys), parameters),
            version,
        )
        previous_df = select_series(
            points_table.read(before=version, near=affected_keys), affected_keys
        )
        changes = _diff_turning_points(previous_df, current_df).withColumn(
            "version", lit(version).cast("bigint")
        )
        append_to_log(changes, f"{out_dir}/change_log", version)

    consume_deliveries(
        inputs, "panel_revisions", process_batch, invalid_revisions, out_dir, pace
    )
    return points_table.read()


def _diff_turning_points(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return added and changed points with their new values, and retracted ones with their old."""
    old, new = col("old"), col("new")
    details = struct("pos", "kind", "urate")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "retracted").otherwise("changed")
    )
    return (
        previous_df.select(*PANEL_KEY, details.alias("old"))
        .join(current_df.select(*PANEL_KEY, details.alias("new")), PANEL_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *PANEL_KEY, coalesce(new, old).alias("point"), change_type.alias("change")
        )
        .select(*PANEL_KEY, "point.*", "change")
    )
