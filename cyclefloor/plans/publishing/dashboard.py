"""Summaries of the published gap table for the dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lead,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    when,
)

from cyclefloor.functions.gaps import ROUNDING_TOLERANCE
from cyclefloor.functions.periods import quarter_from_index, quarter_index
from cyclefloor.operators.episodes import DOWNTURN, RECOVERY
from cyclefloor.plans.stages import build_published_gaps
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source

RANKING_DECIMALS = 6
FAN_CHART_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
FAN_CHART_ACCURACY = 1_000


def latest_gap_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's latest gap, year-over-year change, historical rank and cycle phase."""
    index = quarter_index("quarter")
    gap = col("urate_gap")
    gaps = _load_non_null_gaps(spark, source).withColumns(
        {
            "age": F.max(index).over(QUARTERLY_RATES.group) - index,
            "newest_gap": max_by(gap, index).over(QUARTERLY_RATES.group),
        }
    )
    last_peak = F.max(when(col("urate_peak") == 1, index))
    last_trough = F.max(when(col("urate_trough") == 1, index))
    return gaps.groupBy("country").agg(
        quarter_from_index(F.max(index)).alias("quarter"),
        *(
            min_by(name, "age").alias(name)
            for name in ("urate", "urate_ceiling", "urate_gap")
        ),
        F.max(when(col("age") == 4, col("newest_gap") - gap)).alias("gap_change_year"),
        (count_if(gap <= col("newest_gap") + ROUNDING_TOLERANCE) / count("*")).alias(
            "history_share"
        ),
        quarter_from_index(greatest(last_peak, last_trough)).alias("last_turn_quarter"),
        when(last_trough > last_peak, RECOVERY).otherwise(DOWNTURN).alias("phase"),
    )


def widest_gaps_by_quarter(
    spark: SparkSession, source: Source, *, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` countries by gap in each quarter, breaking ties by country name.

    Spark applies the limit within each task before the shuffle, so only the top rows are shuffled.
    """
    rank_window = Window.partitionBy("quarter").orderBy(
        F.round("urate_gap", RANKING_DECIMALS).desc(), "country"
    )
    return (
        _load_non_null_gaps(spark, source)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("quarter", "rank", "country", "urate", "urate_gap")
    )


def high_gap_spells(
    spark: SparkSession, source: Source, *, min_gap: float = 1.0
) -> DataFrame:
    """Return each country's runs of consecutive quarters with a gap of at least ``min_gap``."""
    index = quarter_index("quarter")
    series_window = QUARTERLY_RATES.ordered
    return (
        _load_non_null_gaps(spark, source)
        .withColumn("is_newest", lead("quarter").over(series_window).isNull())
        .filter(col("urate_gap") >= min_gap - ROUNDING_TOLERANCE)
        # Gaps-and-islands: the quarter index minus the row number is constant within a run.
        .withColumn("spell", index - row_number().over(series_window))
        .groupBy("country", "spell")
        .agg(
            quarter_from_index(F.min(index)).alias("first_quarter"),
            quarter_from_index(F.max(index)).alias("last_quarter"),
            count("*").alias("n_quarters"),
            F.max("urate_gap").alias("max_gap"),
            F.sum("urate_gap").alias("total_gap"),
            F.max("is_newest").alias("ongoing"),
        )
        .drop("spell")
    )


def gap_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gap percentiles across countries per quarter, with at most 0.1% rank error."""
    probabilities = list(FAN_CHART_QUANTILES.values())
    percentiles = percentile_approx("urate_gap", probabilities, FAN_CHART_ACCURACY)
    return (
        _load_non_null_gaps(spark, source)
        .groupBy("quarter")
        .agg(
            count("*").alias("n_countries"),
            *(percentiles[i].alias(name) for i, name in enumerate(FAN_CHART_QUANTILES)),
        )
    )


def _load_non_null_gaps(spark: SparkSession, source: Source) -> DataFrame:
    return build_published_gaps(Inputs(spark, source)).dropna(subset="urate_gap")
