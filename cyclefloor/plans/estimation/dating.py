"""Prepare each country's series and detect its business-cycle turning points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    stddev_samp,
    when,
)

from cyclefloor.functions.periods import parse_quarter
from cyclefloor.operators.parameters import find_countries_without_parameters
from cyclefloor.plans.stages import (
    build_chronology,
    build_dated_rates,
    load_estimable_countries,
    load_trimmed_rates,
)
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish
from cyclefloor.workspace import new_scratch_path


def prepare_series(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the estimator input: trimmed rows with a position, first difference and multiplier.

    Countries without valid parameters are written to ``<out_dir>/quarantine/countries``.
    """
    inputs = Inputs(spark, source)
    panel = inputs.read("urate_quarterly")
    raw_parameters = inputs.read("country_parameters")
    out_dir = out_dir or new_scratch_path(spark, "prepared")
    publish(
        find_countries_without_parameters(panel, raw_parameters),
        f"{out_dir}/quarantine/countries",
    )
    return load_trimmed_rates(inputs, "pos", "urate_diff").select(
        "country",
        "quarter",
        parse_quarter("quarter").alias("quarter_start"),
        "pos",
        "urate",
        "urate_diff",
        "multiplier",
    )


def series_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rate change required to confirm a turning point in each country."""
    return (
        load_trimmed_rates(Inputs(spark, source))
        .groupBy("country")
        .agg(
            count("*").alias("n_rows"),
            F.max("multiplier").alias("multiplier"),
            stddev_samp("urate").alias("urate_sd"),
        )
        .withColumn("threshold", col("multiplier") * col("urate_sd"))
    )


def turning_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's business-cycle peaks (rate minima) and troughs (rate maxima)."""
    inputs = Inputs(spark, source)
    return build_chronology(
        inputs.read("urate_quarterly"), load_estimable_countries(inputs)
    )


def turning_point_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """List each country's peak and trough quarters as comma-separated strings, empty if none."""

    def format_flagged_quarters(flag_col: str) -> Column:
        quarters = collect_list(when(col(flag_col) == 1, col("quarter")))
        return array_join(sort_array(quarters), ", ")

    return (
        build_dated_rates(Inputs(spark, source), "pos")
        # Keep each country's first row so that countries without turning points still appear.
        .filter((col("is_peak") + col("is_trough") > 0) | (col("pos") == 0))
        .groupBy("country")
        .agg(
            format_flagged_quarters("is_peak").alias("peaks"),
            format_flagged_quarters("is_trough").alias("troughs"),
            F.sum("is_peak").alias("n_peaks"),
            F.sum("is_trough").alias("n_troughs"),
        )
    )
