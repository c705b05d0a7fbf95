"""Downturn probabilities from a regime-switching model that needs no threshold or labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cyclefloor.operators.episodes import DOWNTURN, RECOVERY
from cyclefloor.operators.regimes import OUTPUT_COLUMNS, regime_step
from cyclefloor.operators.sequential import run_steps
from cyclefloor.plans.stages import load_trimmed_rates
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source


def regime_switching_phases(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate downturn probability by country and quarter with a two-regime model of rate changes.

    ``phase`` is the more likely regime. Each row also includes its country's fitted drifts and
    expected durations, and whether the fit ``converged``. All model outputs are null for a country
    with fewer than eight changes or zero variance.
    """
    trimmed = load_trimmed_rates(Inputs(spark, source), "urate_diff").drop("multiplier")
    probability = col("downturn_probability")
    phase = when(probability > 0.5, DOWNTURN).when(probability <= 0.5, RECOVERY)
    fitted = run_steps(trimmed, QUARTERLY_RATES, regime_step("urate_diff"))
    fitted = fitted.withColumn("converged", col("converged") == 1)
    return fitted.select(*trimmed.columns, phase.alias("phase"), *OUTPUT_COLUMNS)
