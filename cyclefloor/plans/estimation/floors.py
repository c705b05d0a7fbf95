"""Floor estimates and fit diagnostics for each country's quarterly rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cyclefloor.functions.gaps import ROUNDING_TOLERANCE
from cyclefloor.operators import floor
from cyclefloor.operators.lines import (
    anchor_values,
    edge_slopes,
    incoming_slope,
    interpolate_linear,
)
from cyclefloor.operators.sequential import Step
from cyclefloor.operators.spreading import repartition_by_hash, estimate_partition_count
from cyclefloor.plans.stages import (
    build_dated_rates,
    build_floored_rates,
    load_trimmed_rates,
)
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source


def estimate_floor(
    spark: SparkSession, source: Source, *, hard_bound: bool = True
) -> DataFrame:
    """Estimate turning points, episodes, cycles, pace, floor and gap for each country."""
    trimmed_rates = load_trimmed_rates(Inputs(spark, source), "urate_diff")
    estimate = floor.estimate_floor(
        trimmed_rates,
        QUARTERLY_RATES,
        col("multiplier"),
        hard_bound,
        difference="urate_diff",
    )
    return estimate.select(
        "country",
        "quarter",
        "pos",
        "urate",
        "is_peak",
        "is_trough",
        "episode",
        "cycle",
        "pace",
        col("floor").alias("urate_floor"),
        col("gap").alias("urate_gap"),
    )


def shifted_floor(
    spark: SparkSession,
    source: Source,
    *,
    shift: int = floor.ONE_ROW_EARLIER,
    hard_bound: bool = True,
) -> DataFrame:
    """Refit each floor with its peaks shifted in time to bound the error from mistimed peaks."""
    trimmed_rates = load_trimmed_rates(Inputs(spark, source), "urate_diff")
    estimate = floor.shifted_floor(
        trimmed_rates,
        QUARTERLY_RATES,
        col("multiplier"),
        hard_bound,
        difference="urate_diff",
        shift=shift,
    )
    return estimate.select(
        "country",
        "quarter",
        "urate",
        "is_peak_lb",
        "is_trough_lb",
        "episode_lb",
        "cycle_lb",
        "pace_lb",
        col("floor_lb").alias("urate_floor_lb"),
        col("floor").alias("urate_floor"),
    )


def floor_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a spline through each country's peaks, extrapolated at both ends but not clamped."""
    anchor_count_step = Step(
        lambda is_peak: (is_peak.sum(),), ("is_peak",), {"n_anchors": "bigint"}
    )
    floors = build_floored_rates(Inputs(spark, source), then=[anchor_count_step])
    return floors.select("country", "quarter", "urate", "n_anchors", "curve")


def linear_floor_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute piecewise linear variants of the floor curve, which cannot overshoot between peaks."""
    inputs = Inputs(spark, source)
    n_partitions = estimate_partition_count(inputs.read("urate_quarterly"))
    # Spark loses partitioning information after a Python UDF, so repartition the rows.
    dated_rates = repartition_by_hash(
        build_dated_rates(inputs, "pos"), ["country"], n_partitions
    )
    interpolated = interpolate_linear(dated_rates, QUARTERLY_RATES)
    return interpolated.select(
        "country",
        "quarter",
        anchor_values(QUARTERLY_RATES).alias("anchor"),
        "curve_inside",
        "curve_held",
        "curve_extended",
    )


def floor_fit_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each floor's fit method, end slopes, and counts of extrapolated and clamped rows."""
    n_anchors = F.sum("is_peak")
    curve = col("curve")
    method = (
        when(n_anchors == 0, "none")
        .when(n_anchors == 1, "constant")
        .when(n_anchors == 2, "linear")
        .otherwise("quadratic")
    )
    anchor_pos = when(col("is_peak") == 1, col("pos"))
    n_between_anchors = F.max(anchor_pos) - F.min(anchor_pos) + 1
    head_slope, tail_slope = edge_slopes("slope")
    return (
        build_floored_rates(Inputs(spark, source), "pos")
        .withColumn("slope", incoming_slope(QUARTERLY_RATES))
        .groupBy("country")
        .agg(
            count("*").alias("n_rows"),
            n_anchors.alias("n_anchors"),
            method.alias("method"),
            (F.max("episode") == 0).alias("single_episode"),
            head_slope.alias("head_slope"),
            tail_slope.alias("tail_slope"),
            coalesce(count("*") - n_between_anchors, lit(0)).alias("n_extended"),
            count_if(curve - col("urate") > ROUNDING_TOLERANCE).alias("n_capped"),
            count_if(curve < -ROUNDING_TOLERANCE).alias("n_negative"),
        )
    )
