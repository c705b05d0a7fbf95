"""Smooth benchmarks for the floor that do not depend on turning points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclefloor.functions.gaps import clamp_floor
from cyclefloor.operators.floor import fit_floor
from cyclefloor.operators.sequential import run_steps
from cyclefloor.operators.smoothing import envelope_step, trend_step
from cyclefloor.plans.stages import load_trimmed_rates
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source


def smooth_trend_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the conventional two-sided gap around a smooth trend with the one-sided floor gap."""
    fitted = fit_floor(
        load_trimmed_rates(Inputs(spark, source)),
        QUARTERLY_RATES,
        col("multiplier"),
        then=[trend_step(QUARTERLY_RATES, "trend")],
    )
    return fitted.select(
        "country",
        "quarter",
        "urate",
        "trend",
        (col("urate") - col("trend")).alias("trend_gap"),
        col("gap").alias("floor_gap"),
    )


def lower_envelope_floor(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a smooth lower envelope per series, as a cross-check or a floor when no peak is found."""
    trimmed = load_trimmed_rates(Inputs(spark, source)).drop("multiplier")
    rate = col("urate")
    return (
        run_steps(trimmed, QUARTERLY_RATES, envelope_step(QUARTERLY_RATES, "envelope"))
        .withColumn("envelope_floor", clamp_floor(col("envelope"), rate, noise=0.0))
        .withColumn("envelope_gap", rate - col("envelope_floor"))
    )
