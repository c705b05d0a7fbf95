"""Aggregate gaps and downturns by bloc and across the districts of an economy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from cyclefloor.functions.statistics import weighted_mean
from cyclefloor.operators.blocs import aggregate_by_bloc, attach_bloc
from cyclefloor.operators.dating import date_cycles
from cyclefloor.operators.episodes import is_downturn
from cyclefloor.operators.graph import ancestors
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.operators.spreading import repartition_by_hash, estimate_partition_count
from cyclefloor.plans.stages import (
    load_estimable_countries,
    build_floored_rates,
    build_published_gaps,
)
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize, run_concurrently


def bloc_gap_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate states' rates, floors and gaps per bloc and worldwide, weighted by labour force.

    Districts are excluded to avoid double counting.
    """
    inputs = Inputs(spark, source)
    weight = col("labour_force")
    states = inputs.read("country_directory").filter(
        isnull("parent_country") & (weight > 0)
    )
    return aggregate_by_bloc(
        build_published_gaps(inputs, only=states)
        .dropna(subset="urate_gap")
        .join(states, "country"),
        ["quarter"],
        count("*").alias("n_countries"),
        F.sum(weight).alias("labour_force"),
        weighted_mean("urate", "labour_force").alias("urate"),
        weighted_mean("urate_ceiling", "labour_force").alias("urate_ceiling"),
        weighted_mean("urate_gap", "labour_force").alias("urate_gap"),
        (F.sum(weight * col("urate_gap")) / 100).alias("excess_unemployed"),
    )


def downturn_diffusion(spark: SparkSession, source: Source) -> DataFrame:
    """Count countries in a downturn or at a turning point each quarter, per bloc and overall."""
    inputs = Inputs(spark, source)
    # Join blocs to the parameters first to avoid shuffling the panel a second time.
    countries = attach_bloc(
        load_estimable_countries(inputs), inputs.read("country_directory")
    )
    trimmed_rates = join_parameters(inputs.read("urate_quarterly"), countries)
    counts = aggregate_by_bloc(
        date_cycles(trimmed_rates, QUARTERLY_RATES, col("multiplier")),
        ["quarter"],
        count("*").alias("n_countries"),
        count_if(is_downturn()).alias("n_downturn"),
        F.sum("is_peak").alias("n_peaks"),
        F.sum("is_trough").alias("n_troughs"),
    )
    return counts.withColumn("downturn_share", col("n_downturn") / col("n_countries"))


def hierarchy_gap_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each economy's own gap and the weighted mean gap of its descendants at any depth.

    Rows are joined to their ancestors within each partition and pre-aggregated before the shuffle,
    so an economy with many districts receives only one partial sum per task and quarter.
    """
    inputs = Inputs(spark, source)
    directory = inputs.read("country_directory").withColumnsRenamed(
        {"country": "node", "parent_country": "parent"}
    )
    estimates = build_floored_rates(inputs).select(
        col("country").alias("node"), "quarter", "gap"
    )
    gaps, ancestor_pairs = run_concurrently(
        spark,
        lambda: materialize(estimates.dropna(), "gaps"),
        lambda: ancestors(directory),
    )

    weights = directory.filter(col("labour_force") > 0).select("node", "labour_force")
    n_partitions = estimate_partition_count(gaps)
    gaps = repartition_by_hash(gaps, ["node"], n_partitions)
    weighted_pairs = repartition_by_hash(
        ancestor_pairs.join(weights, "node"), ["node"], n_partitions
    )
    ancestor_nodes = repartition_by_hash(
        ancestor_pairs.select(col("ancestor").alias("node")).distinct(),
        ["node"],
        n_partitions,
    )
    ancestor_gaps = gaps.join(ancestor_nodes.hint("shuffle_hash"), "node", "left_semi")
    descendant_gaps = (
        gaps.join(weighted_pairs.hint("shuffle_hash"), "node")
        .groupBy("ancestor", "quarter")
        .agg(
            count("*").alias("n_descendants"),
            F.max("depth").alias("max_depth"),
            weighted_mean("gap", "labour_force").alias("descendant_gap"),
        )
    )
    return descendant_gaps.join(
        ancestor_gaps.toDF("ancestor", "quarter", "own_gap"),
        ["ancestor", "quarter"],
        "left",
    )
