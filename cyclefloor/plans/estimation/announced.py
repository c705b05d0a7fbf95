"""Use turning points announced by dating committees to replace or validate detected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cyclefloor.operators.dating import PEAK, TROUGH, flag_turning_points
from cyclefloor.operators.episodes import cycle_ids, episode_ids, follows_peak
from cyclefloor.operators.floor import fit_floor_through_peaks
from cyclefloor.operators.nearest import match_nearest_quarter
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.plans.estimation.dating import turning_points
from cyclefloor.plans.stages import load_estimable_countries
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source

MAX_MATCH_QUARTERS = 8


def flag_announced_turns(spark: SparkSession, source: Source) -> DataFrame:
    """Flag announced turning points in the full panel and derive episode and cycle IDs from them."""
    return label_announced_phases(Inputs(spark, source)).select(
        "country",
        "quarter",
        "is_peak",
        "is_trough",
        episode_ids(QUARTERLY_RATES).alias("episode"),
        cycle_ids(QUARTERLY_RATES).alias("cycle"),
        "in_downturn",
    )


def announced_peak_floor(spark: SparkSession, source: Source) -> DataFrame:
    """Fit floors through the announced peaks and compute gaps, ignoring country parameters."""
    anchored_rates = label_announced_phases(Inputs(spark, source)).select(
        "country",
        "quarter",
        "urate",
        "is_peak",
        F.sum("is_peak").over(QUARTERLY_RATES.whole).alias("n_anchors"),
    )
    return fit_floor_through_peaks(anchored_rates, QUARTERLY_RATES).select(
        "country",
        "quarter",
        "urate",
        "n_anchors",
        col("floor").alias("urate_floor"),
        col("gap").alias("urate_gap"),
    )


def dating_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Match each announced turning point to the nearest detected one of the same kind.

    Matches must be within two years and are reported with their offset in quarters.
    """
    inputs = Inputs(spark, source)
    announced = (
        inputs.read("announced_turns")
        .filter(col("kind").isin(PEAK, TROUGH))
        .select("country", "quarter", "kind")
        .distinct()
        .join(inputs.read("urate_quarterly"), QUARTERLY_RATES.row_key)
    )
    eligible = join_parameters(announced, load_estimable_countries(inputs))
    matched = match_nearest_quarter(
        eligible, turning_points(spark, source), on=["country", "kind"]
    )
    has_match = coalesce(F.abs("offset_quarters") <= MAX_MATCH_QUARTERS, lit(False))
    return matched.select(
        "country",
        "quarter",
        "kind",
        when(has_match, col("nearest_quarter")).alias("detected_quarter"),
        when(has_match, col("offset_quarters")).alias("offset_quarters"),
        has_match.alias("found"),
    )


def label_announced_phases(inputs: Inputs) -> DataFrame:
    """Load the panel and add announced turning point flags and ``in_downturn``.

    ``in_downturn`` is null before the first turning point.
    """
    flagged = flag_turning_points(
        inputs.read("urate_quarterly"), QUARTERLY_RATES, inputs.read("announced_turns")
    )
    return flagged.withColumn("in_downturn", follows_peak(QUARTERLY_RATES))
