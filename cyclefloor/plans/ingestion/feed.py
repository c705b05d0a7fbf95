"""Cleaning, deduplication and data quality profiling for the release feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
    year,
)

from cyclefloor.functions.exact import exact_mean
from cyclefloor.functions.periods import to_quarter
from cyclefloor.operators.observations import (
    MISSING,
    OBSERVATION_KEY,
    OK,
    current_rate,
    first_rate,
    deduplicate_releases,
    parse_valid_releases,
    parse_observations,
    unreadable_readings,
)
from cyclefloor.operators.outliers import find_outliers
from cyclefloor.operators.panel import resample_mean
from cyclefloor.plans.stages import load_current_observations
from cyclefloor.series import FEED_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish
from cyclefloor.workspace import new_scratch_path

GRAINS = ("month", "quarter", "year")

# Sketch sizes: a standard error of 0.8% for distinct counts and a rank error of 0.1% for rates.
DISTINCT_SKETCH_BITS = 14
PERCENTILE_ACCURACY = 1_000


def clean_observations(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse every feed row and mark it ``ok``, ``missing``, ``bad_date`` or ``bad_value``.

    Malformed rows are also written to ``<out_dir>/quarantine/observations`` with their raw text.
    """
    raw = Inputs(spark, source).read("raw_observations")
    out_dir = out_dir or new_scratch_path(spark, "clean")
    publish(unreadable_readings(raw), f"{out_dir}/quarantine/observations")
    return parse_observations(raw).select(
        "country",
        "series_id",
        "released_at",
        "obs_day",
        to_quarter("obs_day").alias("quarter"),
        col("urate").cast("double"),
        "status",
    )


def latest_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each observation's latest value (null if withdrawn) and its release count."""
    releases = parse_valid_releases(Inputs(spark, source).read("raw_observations"))
    return (
        deduplicate_releases(releases)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            max_by("urate", "released_at").cast("double").alias("urate"),
            F.max("released_at").alias("released_at"),
            F.min("released_at").alias("first_released_at"),
            count("*").alias("n_releases"),
        )
    )


def resample_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each country's exact mean rate by month, quarter and year across all its series.

    Each series is counted at its first observation in a period, found with a window partitioned by
    series and year. This avoids tracking distinct series ids, so map-side aggregation stays
    effective for countries with very many series.
    """
    window = Window.partitionBy("country", "series_id", year("obs_day")).orderBy(
        "obs_day"
    )
    is_first_in_period = isnull("previous_day") | (
        col("previous_day") < col("period_start")
    )
    periods = [
        struct(lit(grain).alias("grain"), trunc("obs_day", grain).alias("period_start"))
        for grain in GRAINS
    ]
    return (
        load_current_observations(Inputs(spark, source))
        .withColumn("previous_day", lag("obs_day").over(window))
        .select("country", "urate", "previous_day", inline(array(*periods)))
        .groupBy("country", "grain", "period_start")
        .agg(
            count("*").alias("n_obs"),
            count_if(is_first_in_period).alias("n_series"),
            exact_mean("urate").alias("urate"),
        )
    )


def splice_feed_series(spark: SparkSession, source: Source) -> DataFrame:
    """Chain-link each country's overlapping series into one quarterly history.

    A series starting or ending would shift a simple mean, which could be mistaken for a turning
    point. Each change is therefore averaged over the series present in both quarters, falling back
    to the change in the simple mean. Levels are chained backwards from the latest simple mean.
    """
    rates = resample_mean(
        load_current_observations(Inputs(spark, source)), "quarter", FEED_RATES.keys
    )
    series_window = Window.partitionBy(*FEED_RATES.keys).orderBy("period_start")
    # Pre-aggregate by current and previous period, so a country's row count is bounded by its
    # date range rather than its number of series.
    period_changes = (
        rates.withColumns(
            {
                "since": lag("period_start").over(series_window),
                "change": col("urate") - lag("urate").over(series_window),
            }
        )
        .groupBy("country", "period_start", "since")
        .agg(
            count("*").alias("n"),
            F.sum("urate").alias("rates"),
            F.sum("change").alias("changes"),
        )
    )

    asc_window = Window.partitionBy("country").orderBy(unix_date("period_start"))
    prev_period = F.max("period_start").over(
        asc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_linked = col("linked")
    mean_rate = col("plain_rate")
    quarters = (
        period_changes.withColumn("linked", col("since") == prev_period)
        .groupBy("country", "period_start")
        .agg(
            F.sum("n").alias("n_series"),
            F.sum(when(is_linked, col("n")).otherwise(0)).alias("n_linked"),
            (F.sum("rates") / F.sum("n")).alias("plain_rate"),
            F.sum(when(is_linked, col("changes"))).alias("changes"),
        )
    )
    fallback_change = mean_rate - lag(mean_rate).over(asc_window)
    change = coalesce(try_divide("changes", "n_linked"), fallback_change)
    desc_window = Window.partitionBy("country").orderBy(desc("period_start"))
    later_changes = F.sum("rate_change").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return quarters.withColumn("rate_change", change).select(
        "country",
        to_quarter("period_start").alias("quarter"),
        "n_series",
        "n_linked",
        "plain_rate",
        "rate_change",
        (first(mean_rate).over(desc_window) - coalesce(later_changes, lit(0.0))).alias(
            "urate"
        ),
    )


def release_revision_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the size and direction of revisions to each country's first-published rates."""
    releases = parse_valid_releases(Inputs(spark, source).read("raw_observations"))
    observations = releases.groupBy(*OBSERVATION_KEY).agg(
        first_rate().alias("first"), current_rate().alias("current")
    )
    return (
        observations.dropna(subset="first")
        .withColumn("revision", col("current") - col("first"))
        .groupBy("country")
        .agg(
            count("*").alias("n_obs"),
            count_if(col("current").isNull()).alias("n_withdrawn"),
            count_if(col("revision") != 0).alias("n_revised"),
            exact_mean("revision").alias("mean_revision"),
            exact_mean("abs(revision)").alias("mean_abs_revision"),
            F.max(F.abs("revision")).cast("double").alias("max_abs_revision"),
        )
    )


def rate_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find local outliers in the current observations that would distort cycle dating."""
    outliers = find_outliers(
        load_current_observations(Inputs(spark, source)), FEED_RATES
    )
    rate_cols = [
        col(name).cast("double") for name in ("urate", "local_median", "local_spread")
    ]
    return outliers.select(*OBSERVATION_KEY, *rate_cols)


def feed_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each country with exact counts by status and approximate statistics for valid rows.

    The sketches have a fixed size and merge map-side, so the feed is profiled in a single pass.
    """
    parsed = parse_observations(Inputs(spark, source).read("raw_observations"))
    status = col("status")
    observation_hash = when(status == OK, xxhash64("series_id", "obs_day"))
    rate = when(status == OK, col("urate").cast("double"))
    distinct_sketch = hll_sketch_agg(observation_hash, DISTINCT_SKETCH_BITS)
    percentiles = percentile_approx(rate, [0.5, 0.99], PERCENTILE_ACCURACY)
    return parsed.groupBy("country").agg(
        count("*").alias("n_rows"),
        count_if(status == OK).alias("n_ok"),
        count_if(status == MISSING).alias("n_missing"),
        count_if(~status.isin(OK, MISSING)).alias("n_bad"),
        hll_sketch_estimate(distinct_sketch).alias("n_observations"),
        percentiles[0].alias("median_rate"),
        percentiles[1].alias("p99_rate"),
    )
