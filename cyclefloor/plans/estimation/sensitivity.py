"""Sensitivity of the estimates to the multiplier, peak timing and the arrival of later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from cyclefloor.functions.gaps import clamp_floor
from cyclefloor.functions.periods import quarter_from_index, quarter_index
from cyclefloor.operators.backtest import backtest_dating, backtest_floor
from cyclefloor.operators.episodes import is_downturn
from cyclefloor.operators.panel import add_quarter_index
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.operators.trials import sweep_multipliers
from cyclefloor.plans.estimation.announced import label_announced_phases
from cyclefloor.plans.stages import (
    load_estimable_countries,
    build_floored_rates,
    load_trimmed_rates,
)
from cyclefloor.series import NUMBERED_RATES, QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.parameter_file import PARAMETER_COLUMNS
from cyclefloor.sources.published import publish
from cyclefloor.workspace import new_scratch_path

TRIAL_MULTIPLIERS = [0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0]
BAND_SHIFTS = {"_earlier_2": -2, "_earlier_1": -1, "_later_1": 1, "_later_2": 2}


def multiplier_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize turning points and gaps per country and trial multiplier, to guide tuning."""
    trimmed = load_trimmed_rates(Inputs(spark, source)).drop("multiplier")
    rate = col("urate")
    return (
        sweep_multipliers(trimmed, QUARTERLY_RATES, TRIAL_MULTIPLIERS, curves=True)
        .withColumn("gap", rate - clamp_floor(col("curve"), rate))
        .groupBy("country", col("trial").alias("multiplier"))
        .agg(
            F.sum("is_peak").alias("n_peaks"),
            F.sum("is_trough").alias("n_troughs"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
            max_by("gap", quarter_index("quarter")).alias("last_gap"),
        )
    )


def floor_timing_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bounds for each floor and gap by shifting the peaks up to two rows either way."""
    floors = [col(f"floor{suffix}") for suffix in ("", *BAND_SHIFTS)]
    min_floor = least(*floors)
    max_floor = greatest(*floors)
    return build_floored_rates(Inputs(spark, source), shifts=BAND_SHIFTS).select(
        "country",
        "quarter",
        "urate",
        sum(floor.isNotNull().cast("int") for floor in floors).alias("n_floors"),
        min_floor.alias("floor_low"),
        max_floor.alias("floor_high"),
        (col("urate") - max_floor).alias("gap_low"),
        (col("urate") - min_floor).alias("gap_high"),
    )


def realtime_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each quarter's real-time gap estimate with its full-sample estimate."""
    trimmed = load_trimmed_rates(Inputs(spark, source))
    return backtest_floor(trimmed, QUARTERLY_RATES, col("multiplier")).select(
        "country",
        "quarter",
        "n_peaks_known",
        "realtime_gap",
        col("gap").alias("final_gap"),
        (col("gap") - col("realtime_gap")).alias("gap_revision"),
    )


def dating_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count the quarters until each turning point was first detected and until it became stable.

    This tells dashboard users how long to wait before relying on a recent turning point.
    """
    trimmed = add_quarter_index(load_trimmed_rates(Inputs(spark, source))).drop(
        "quarter"
    )
    period = col("period")
    first_reported = col("first_reported")
    settled = col("settled")
    return backtest_dating(trimmed, NUMBERED_RATES, col("multiplier")).select(
        "country",
        quarter_from_index(period).alias("quarter"),
        "kind",
        quarter_from_index(first_reported).alias("first_reported"),
        (first_reported - period).alias("quarters_to_report"),
        (settled - period).alias("quarters_to_settle"),
    )


def calibrate_multipliers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Select the multiplier whose phases best match each country's announced cycle dates.

    Ties are broken by distance from 1, then by the smaller multiplier. Writes the result to
    ``<out_dir>/calibration`` and a complete parameter file to
    ``<out_dir>/proposed_parameters.csv``, in which countries without announcements keep their
    current multiplier.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "calibration")
    parameters = load_estimable_countries(inputs)

    trial = col("trial")
    agreement = col("n_agreeing") / col("n_labelled")
    score = when(
        trial.isin(TRIAL_MULTIPLIERS), struct("n_agreeing", -F.abs(trial - 1), -trial)
    )
    best_multipliers = (
        _score_trials(label_announced_phases(inputs), parameters)
        .groupBy("country", "n_labelled")
        .agg(
            max_by(trial, score).alias("best_multiplier"),
            max_by(agreement, score).alias("best_agreement"),
            F.max("multiplier").alias("current_multiplier"),
            F.max(when(trial == col("multiplier"), agreement)).alias(
                "current_agreement"
            ),
        )
    )
    calibration = publish(best_multipliers, f"{out_dir}/calibration")

    proposal = parameters.join(calibration, "country", "left").select(
        "country", coalesce("best_multiplier", "multiplier"), "start_quarter"
    )
    publish(
        proposal.toDF(*PARAMETER_COLUMNS), f"{out_dir}/proposed_parameters.csv", "csv"
    )
    return calibration


def _score_trials(phases: DataFrame, parameters: DataFrame) -> DataFrame:
    """Count correctly classified rows for each trial multiplier and the country's current one."""
    joined = join_parameters(phases.drop("is_peak", "is_trough"), parameters)
    n_labelled = count("in_downturn").over(QUARTERLY_RATES.whole)
    labelled = joined.withColumn("n_labelled", n_labelled).filter(col("n_labelled") > 0)
    return (
        sweep_multipliers(
            labelled, QUARTERLY_RATES, [*TRIAL_MULTIPLIERS, col("multiplier")]
        )
        .groupBy("country", "n_labelled", "multiplier", "trial_no", "trial")
        .agg(count_if(is_downturn() == col("in_downturn")).alias("n_agreeing"))
    )
