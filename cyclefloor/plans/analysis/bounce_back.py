"""Test the floor model's assumption that recoveries reverse downturns, but not vice versa.

If it holds, regressing a cycle's fall on its rise gives a slope near 1, and regressing the next
rise on that fall gives a slope near 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lead,
    lit,
    percentile,
    stddev_samp,
    struct,
)

from cyclefloor.functions.statistics import fit_line
from cyclefloor.operators.blocs import aggregate_by_bloc, attach_bloc
from cyclefloor.operators.bootstrap import bootstrap_slopes
from cyclefloor.plans.analysis.cycles import get_complete_cycles
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize

MIN_PAIRS = 3


def bounce_back_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress recovery size on the preceding downturn and vice versa, per bloc and overall."""
    inputs = Inputs(spark, source)
    regression = fit_line(col("x"), col("y"), MIN_PAIRS)
    return aggregate_by_bloc(
        attach_bloc(_build_cycle_pairs(inputs), inputs.read("country_directory")),
        ["relation"],
        *(statistic.alias(name) for name, statistic in regression._asdict().items()),
    )


def bounce_back_bootstrap(
    spark: SparkSession, source: Source, *, replicates: int = 2_000, seed: int = 0
) -> DataFrame:
    """Estimate standard errors and 95% CIs for the overall slopes of `bounce_back_regression`.

    Uses a cluster bootstrap by country, because cycles within a country are not independent.
    """
    pairs = _build_cycle_pairs(Inputs(spark, source)).withColumnRenamed(
        "country", "cluster"
    )
    pairs = materialize(pairs, "cycle-pairs")
    estimates = pairs.groupBy("relation").agg(
        count_distinct("cluster").alias("n_countries"),
        fit_line(col("x"), col("y"), MIN_PAIRS).slope.alias("slope"),
    )
    bootstrap_stats = (
        bootstrap_slopes(pairs, replicates, MIN_PAIRS, seed)
        .groupBy("relation")
        .agg(
            stddev_samp("slope").alias("std_error"),
            percentile("slope", 0.025).alias("ci_low"),
            percentile("slope", 0.975).alias("ci_high"),
        )
    )
    return estimates.dropna(subset="slope").join(bootstrap_stats, "relation")


def _build_cycle_pairs(inputs: Inputs) -> DataFrame:
    """Return ``(country, relation, x, y)`` for each cycle and each pair of consecutive cycles."""

    def build_pair(relation: str, x: str, y: str) -> Column:
        return struct(
            lit(relation).alias("relation"), col(x).alias("x"), col(y).alias("y")
        )

    cycle_window = Window.partitionBy("country").orderBy("cycle")
    pairs = array(
        build_pair("fall_on_rise", "rise", "fall"),
        build_pair("rise_on_fall", "fall", "next_rise"),
    )
    return (
        get_complete_cycles(inputs)
        .withColumn("next_rise", lead("rise").over(cycle_window))
        .select("country", inline(pairs))
        .dropna(subset="y")
    )
