"""Impact of a batch of panel revisions on the published history.

A single revised rate changes its country's threshold, which can change all of that country's
turning points and floors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cyclefloor.operators.dating import turning_points
from cyclefloor.operators.gap_table import build_gap_table
from cyclefloor.operators.nearest import match_nearest_quarter
from cyclefloor.operators.panel import union_with_tag
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.operators.revisions import PANEL_KEY, apply_revisions, revised_countries
from cyclefloor.plans.stages import load_estimable_countries, load_published_countries
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize

BEFORE, AFTER = "before", "after"
RATES_BY_SIDE = QUARTERLY_RATES.split_by("side")
MATERIAL_CHANGE = 1e-6


def gap_revision_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the changes to each revised country's published rates and gaps."""
    inputs = Inputs(spark, source)

    def get_side_value(side: str, column: str) -> Column:
        return F.max(when(col("side") == side, col(column)))

    quarterly_diffs = (
        build_gap_table(
            _build_before_after_panel(inputs),
            load_published_countries(inputs),
            RATES_BY_SIDE,
        )
        .groupBy(*PANEL_KEY)
        .agg(
            get_side_value(BEFORE, "urate").isNull().alias("added"),
            get_side_value(AFTER, "urate").isNull().alias("removed"),
            F.abs(
                get_side_value(AFTER, "urate") - get_side_value(BEFORE, "urate")
            ).alias("rate_change"),
            F.abs(
                get_side_value(AFTER, "urate_gap") - get_side_value(BEFORE, "urate_gap")
            ).alias("gap_change"),
            ((count("*") == 2) & (count("urate_gap") == 1)).alias("gap_on_one_side"),
        )
    )
    gap_changed = col("gap_on_one_side") | (col("gap_change") > MATERIAL_CHANGE)
    return quarterly_diffs.groupBy("country").agg(
        count_if("added").alias("n_added"),
        count_if("removed").alias("n_removed"),
        count_if(col("rate_change") > MATERIAL_CHANGE).alias("n_rate_changed"),
        count_if(gap_changed).alias("n_gap_changed"),
        F.min(when(gap_changed, col("quarter"))).alias("first_gap_change"),
        F.max("gap_change").alias("max_gap_change"),
    )


def turning_point_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peaks and troughs that the revisions add or retract.

    ``nearest_quarter`` is the closest turning point of the same kind on the opposite side of the
    before/after comparison. For a point that moved, this is its previous or new quarter.
    """
    inputs = Inputs(spark, source)
    trimmed_rates = join_parameters(
        _build_before_after_panel(inputs), load_estimable_countries(inputs)
    )
    detected_points = turning_points(trimmed_rates, RATES_BY_SIDE, col("multiplier"))
    is_new = (col("side") == AFTER).alias("is_new")
    points = materialize(
        detected_points.select(*PANEL_KEY, "kind", is_new), "turning-points"
    )

    changed_points = (
        points.groupBy(*PANEL_KEY, "kind")
        .agg(F.max("is_new").alias("is_new"), count("*").alias("n_sides"))
        .filter(col("n_sides") == 1)
    )
    match_candidates = points.withColumn("is_new", ~col("is_new"))
    return match_nearest_quarter(
        changed_points, match_candidates, on=["country", "kind", "is_new"]
    ).select(
        *PANEL_KEY,
        "kind",
        when(col("is_new"), "added").otherwise("retracted").alias("status"),
        "nearest_quarter",
    )


def _build_before_after_panel(inputs: Inputs) -> DataFrame:
    """Union the revised countries' before and after panels so both are estimated in one pass."""
    panel = inputs.read("urate_quarterly")
    revisions = inputs.read("panel_revisions")
    before = panel.join(revised_countries(revisions), "country", "left_semi")
    after = apply_revisions(before, revisions).select(*before.columns)
    return union_with_tag({BEFORE: before, AFTER: after}, tag="side")
