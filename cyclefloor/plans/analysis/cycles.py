"""Summary statistics for downturns, recoveries and complete cycles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    product,
    skewness,
    struct,
    var_pop,
    when,
)

from cyclefloor.functions.periods import quarter_from_index, quarter_index
from cyclefloor.functions.statistics import MIN_VARIANCE
from cyclefloor.operators.dating import TROUGH, date_cycles, turn_kind
from cyclefloor.operators.episodes import (
    DOWNTURN,
    RECOVERY,
    summarize_cycles,
    summarize_episodes,
)
from cyclefloor.operators.medians import exact_median
from cyclefloor.operators.panel import add_quarter_index
from cyclefloor.plans.estimation.dating import turning_points
from cyclefloor.plans.stages import (
    build_dated_rates,
    build_floored_rates,
    load_trimmed_rates,
)
from cyclefloor.series import NUMBERED_RATES, QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.workspace import materialize

QUARTERS_BEFORE_TURN, QUARTERS_AFTER_TURN = 8, 20
MIN_SKEWNESS_VALUES = 3


def episode_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each downturn and recovery with its time span, average pace and total change."""
    dated_rates = add_quarter_index(
        build_dated_rates(Inputs(spark, source), "urate_diff")
    )
    return summarize_episodes(
        dated_rates, NUMBERED_RATES, avg("urate_diff").alias("pace")
    ).select(
        "country",
        "episode",
        "phase",
        quarter_from_index(col("first_time")).alias("first_quarter"),
        quarter_from_index(col("last_time")).alias("last_quarter"),
        "n_rows",
        "pace",
        col("change").alias("rate_change"),
        "complete",
    )


def cycle_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each complete peak-to-peak cycle with its length, rise, fall and cumulative gap."""
    cycles = summarize_cycles(
        add_quarter_index(build_floored_rates(Inputs(spark, source))),
        NUMBERED_RATES,
        F.max("gap").alias("max_gap"),
        F.sum("gap").alias("total_gap"),
    )
    return cycles.select(
        "country",
        "cycle",
        quarter_from_index(col("start_time")).alias("start_quarter"),
        quarter_from_index(col("trough_time")).alias("trough_quarter"),
        quarter_from_index(col("end_time")).alias("end_quarter"),
        "downturn_rows",
        "recovery_rows",
        "rise",
        "fall",
        "max_gap",
        "total_gap",
    )


def get_complete_cycles(inputs: Inputs) -> DataFrame:
    """Return the same lengths, rises and falls as `cycle_summary`, without fitting a floor."""
    return summarize_cycles(
        add_quarter_index(build_dated_rates(inputs)), NUMBERED_RATES
    )


def pace_asymmetry(spark: SparkSession, source: Source) -> DataFrame:
    """Compare how fast each country's rate rises and falls, using per-phase pace and skewness."""
    change = col("urate_diff")
    series_window = NUMBERED_RATES.whole
    has_min_count = count(change).over(series_window) >= MIN_SKEWNESS_VALUES
    has_variance = var_pop(change).over(series_window) >= MIN_VARIANCE
    rates = add_quarter_index(
        load_trimmed_rates(Inputs(spark, source), "urate_diff")
    ).drop("quarter")
    rates = rates.withColumn(
        "skewness",
        when(has_min_count & has_variance, skewness(change).over(series_window)),
    )
    dated_rates = date_cycles(rates, NUMBERED_RATES, col("multiplier"))

    def is_complete(phase: str) -> Column:
        return col("complete") & (col("phase") == phase)

    def compute_pace(phase: str) -> Column:
        total_change, n_rows = (
            F.sum(when(is_complete(phase), col(c))) for c in ("change", "n_rows")
        )
        return total_change / n_rows

    episodes = summarize_episodes(
        dated_rates, NUMBERED_RATES, F.max("skewness").alias("skewness")
    )
    return episodes.groupBy("country").agg(
        count_if(is_complete(DOWNTURN)).alias("n_downturns"),
        count_if(is_complete(RECOVERY)).alias("n_recoveries"),
        compute_pace(DOWNTURN).alias("downturn_pace"),
        compute_pace(RECOVERY).alias("recovery_pace"),
        F.max("skewness").alias("diff_skewness"),
    )


def recovery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count the quarters from each trough until the rate returns to its level at the prior peak.

    If the rate never recovers, ``n_quarters`` is measured to the country's last row.
    """
    series_window = QUARTERLY_RATES.ordered
    troughs = (
        turning_points(spark, source)
        .select(
            "country",
            col("quarter").alias("trough_quarter"),
            lag("quarter").over(series_window).alias("peak_quarter"),
            lag("urate").over(series_window).alias("peak_rate"),
            "kind",
        )
        .filter(col("kind") == TROUGH)
        .drop("kind")
    )
    # Every trough has later rows, all of them after any start bound. The join fan-out is bounded by
    # the number of quarters, and the rows are aggregated in the same task that joins them.
    post_trough_rows = (
        add_quarter_index(Inputs(spark, source).read("urate_quarterly"))
        .join(troughs.hint("shuffle_hash"), "country")
        .filter(col("quarter") > col("trough_quarter"))
    )
    recovery_period = F.min(when(col("urate") <= col("peak_rate"), col("period")))
    elapsed_quarters = coalesce(recovery_period, F.max("period")) - quarter_index(
        "trough_quarter"
    )
    return post_trough_rows.groupBy(*troughs.columns).agg(
        quarter_from_index(recovery_period).alias("recovered_quarter"),
        recovery_period.isNotNull().alias("recovered"),
        elapsed_quarters.alias("n_quarters"),
    )


def path_around_turns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate rate changes and gaps from two years before to five years after a turning point."""
    turning_point = when(
        turn_kind().isNotNull(), struct(turn_kind().alias("kind"), "period", "urate")
    )
    event_window = NUMBERED_RATES.ordered.rangeBetween(
        -QUARTERS_AFTER_TURN, QUARTERS_BEFORE_TURN
    )
    pairs = (
        add_quarter_index(build_floored_rates(Inputs(spark, source)))
        .withColumn("turns", collect_list(turning_point).over(event_window))
        .withColumn("turn", explode("turns"))
        .select(
            "turn.kind",
            (col("period") - col("turn.period")).alias("offset_quarters"),
            (col("urate") - col("turn.urate")).alias("change"),
            "gap",
        )
    )
    pairs = materialize(pairs, "turn-paths")
    keys = ["kind", "offset_quarters"]
    means = pairs.groupBy(*keys).agg(
        count("*").alias("n_pairs"),
        avg("change").alias("mean_change"),
        avg("gap").alias("mean_gap"),
    )
    return means.join(exact_median(pairs, keys, "change"), keys).select(
        *keys,
        "n_pairs",
        "mean_change",
        col("median").alias("median_change"),
        "mean_gap"
    )


def phase_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Kaplan-Meier hazard and survival estimates for downturns and recoveries.

    Incomplete episodes are censored. The windows run over one row per phase and duration, so
    their size is bounded by the number of quarters.
    """
    durations = (
        summarize_episodes(
            add_quarter_index(build_dated_rates(Inputs(spark, source))), NUMBERED_RATES
        )
        .filter(col("phase").isin(DOWNTURN, RECOVERY))
        .groupBy("phase", col("n_rows").alias("duration"))
        .agg(
            count_if("complete").alias("n_ended"),
            count_if(~col("complete")).alias("n_censored"),
        )
    )
    phase_window = Window.partitionBy("phase")
    at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        phase_window.orderBy(desc("duration"))
    )
    return (
        durations.select(
            "phase", "duration", at_risk.alias("n_at_risk"), "n_ended", "n_censored"
        )
        .withColumn("hazard", col("n_ended") / col("n_at_risk"))
        .withColumn(
            "survival",
            product(1 - col("hazard")).over(phase_window.orderBy("duration")),
        )
    )
