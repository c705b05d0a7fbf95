"""Reconcile the stored panel with other sources of the same rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull

from cyclefloor.functions.statistics import fit_line
from cyclefloor.operators.panel import build_quarterly_panel, union_with_tag
from cyclefloor.plans.ingestion.downloads import build_downloaded_panel
from cyclefloor.plans.stages import load_current_observations
from cyclefloor.sources.inputs import Inputs, Source

MIN_COMMON_QUARTERS = 8


def source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each country's quarterly rates from downloads and the feed with the stored panel.

    Splicing sources that differ in level would look like a downturn, so check this before combining
    them. ``n_new`` counts quarters missing from the panel; differences are source minus panel.
    """
    inputs = Inputs(spark, source)
    sources = {
        "download": build_downloaded_panel(inputs),
        "feed": build_quarterly_panel(load_current_observations(inputs)),
    }
    stored = inputs.read("urate_quarterly").withColumnRenamed("urate", "stored")
    regression = fit_line(col("stored"), col("urate"), MIN_COMMON_QUARTERS)
    difference = col("urate") - col("stored")
    return (
        union_with_tag(sources, tag="source")
        .join(stored, ["country", "quarter"], "left")
        .groupBy("country", "source")
        .agg(
            regression.n_pairs.alias("n_common"),
            count_if(isnull("stored")).alias("n_new"),
            avg(difference).alias("mean_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
            regression.correlation.alias("correlation"),
        )
    )
