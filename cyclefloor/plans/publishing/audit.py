"""Audit of why each country is included in or omitted from the published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from cyclefloor.operators.gap_table import build_gap_table
from cyclefloor.operators.parameters import NO_PARAMETERS, VALID, resolve_parameters
from cyclefloor.plans.stages import load_estimable_countries
from cyclefloor.sources.inputs import Inputs, Source


def publication_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's publication outcome and its row count after each stage.

    Covers every country in the panel, the parameters or the exclusion list. Names are matched
    exactly, so a manually entered name with the wrong case or extra whitespace is reported as a
    country with no data.
    """
    inputs = Inputs(spark, source)
    panel = inputs.read("urate_quarterly")
    stored_counts = panel.groupBy("country").agg(count("*").alias("n_stored"))
    statuses = resolve_parameters(inputs.read("country_parameters")).select(
        "country", "status"
    )
    exclusions = inputs.read("excluded_countries").select("country").dropna().distinct()
    estimate_counts = (
        build_gap_table(panel, load_estimable_countries(inputs))
        .groupBy("country")
        .agg(
            count("*").alias("n_kept"),
            count("urate_ceiling").alias("n_floored"),
            # The ratio is null whenever any other published column is null.
            count("urate_gap_ratio").alias("n_complete"),
        )
    )
    country_stats = (
        stored_counts.join(estimate_counts, "country", "left")
        .join(statuses, "country", "full")
        .join(exclusions.withColumn("excluded", lit(True)), "country", "full")
        .fillna(0)
    )

    is_excluded = col("excluded").isNotNull()
    outcome = (
        when(col("n_stored") == 0, "no_data")
        .when(col("status").isNull(), NO_PARAMETERS)
        .when(col("status") != VALID, "bad_parameters")
        .when(col("n_kept") == 0, "trimmed_away")
        .when(is_excluded, "excluded")
        .when(col("n_floored") == 0, "no_floor")
        .otherwise("published")
    )
    return country_stats.select(
        "country",
        outcome.alias("outcome"),
        "n_stored",
        "n_kept",
        when(is_excluded, 0).otherwise(col("n_kept")).alias("n_combined"),
        when(is_excluded, 0).otherwise(col("n_complete")).alias("n_country_file"),
    )
