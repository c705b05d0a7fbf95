"""Gap tables built from sources other than the stored panel, using the same publication rules."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from cyclefloor.functions.exact import exact_quotient
from cyclefloor.functions.parsing import RATE_DECIMALS
from cyclefloor.functions.periods import to_quarter
from cyclefloor.operators.floor import ONE_ROW_EARLIER, fit_floor
from cyclefloor.operators.gap_table import build_gap_table
from cyclefloor.operators.observations import (
    OBSERVATION_KEY,
    current_rate,
    unreadable_readings,
)
from cyclefloor.operators.panel import coalesce_estimates, build_quarterly_panel
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.operators.seasonal import seasonal_adjust
from cyclefloor.operators.spreading import repartition_by_hash, estimate_partition_count
from cyclefloor.plans.ingestion.downloads import build_downloaded_panel
from cyclefloor.plans.stages import (
    load_current_observations,
    load_published_countries,
    load_releases_by_series,
)
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish_with_rejects
from cyclefloor.workspace import new_scratch_path

VINTAGES = (2005, 2010, 2015, 2020, 2025)


def feed_gap_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the gap table directly from the release feed, with revisions applied.

    Overwrites ``<out_dir>/gap_table`` and returns the table read back from storage. Rows with an
    invalid date or value are written to ``<out_dir>/quarantine/observations``.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "feed-gaps")
    return publish_with_rejects(
        build_gap_table(
            build_quarterly_panel(load_current_observations(inputs)),
            load_published_countries(inputs),
        ),
        f"{out_dir}/gap_table",
        unreadable_readings(inputs.read("raw_observations")),
        f"{out_dir}/quarantine/observations",
    )


def vintage_gap_tables(
    spark: SparkSession, source: Source, *, vintages: Sequence[int] = VINTAGES
) -> DataFrame:
    """Build point-in-time gap tables as of 1 January of each year in ``vintages``.

    Each vintage uses the current parameters but only the data released before its cutoff. Vintages
    are kept as columns until the feed is aggregated by quarter, so the feed is read and shuffled
    only once.
    """
    inputs = Inputs(spark, source)

    def get_rate_as_of(year: int) -> Column:
        before_cutoff = col("released_at") < datetime(year, 1, 1, tzinfo=UTC)
        return current_rate(among=before_cutoff).alias(f"urate_{year}")

    def aggregate_vintage(year: int) -> Column:
        rate_col = f"urate_{year}"
        return struct(
            lit(year).alias("vintage"),
            F.sum(rate_col).alias("total"),
            count(rate_col).alias("n"),
        )

    panels = (
        load_releases_by_series(inputs)
        .groupBy(*OBSERVATION_KEY)
        .agg(*map(get_rate_as_of, vintages))
        .groupBy("country", to_quarter("obs_day").alias("quarter"))
        .agg(array(*map(aggregate_vintage, vintages)).alias("totals"))
        .select("country", "quarter", inline("totals"))
        .filter(col("n") > 0)
        .withColumn("urate", exact_quotient("total", "n"))
    )
    n_partitions = estimate_partition_count(inputs.read("raw_observations"))
    gaps = build_gap_table(
        repartition_by_hash(panels, ["country"], n_partitions),
        repartition_by_hash(
            load_published_countries(inputs), ["country"], n_partitions
        ),
        QUARTERLY_RATES.split_by("vintage"),
    )
    return gaps.select("vintage", *gaps.drop("vintage").columns)


def adjusted_gap_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gap table from monthly rates, seasonally adjusted and averaged by quarter.

    Means are rounded to nine decimals so that floating-point error does not break ties in turning
    point detection.
    """
    inputs = Inputs(spark, source)
    monthly_rates = inputs.read("monthly_unadjusted")
    panel = (
        seasonal_adjust(monthly_rates, ["country"], "month_start", ["urate"])
        .dropna(subset="urate")
        .groupBy("country", to_quarter("month_start").alias("quarter"))
        .agg(F.round(avg("urate"), RATE_DECIMALS).alias("urate"))
    )
    return build_gap_table(panel, load_published_countries(inputs))


def combine_gap_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the estimates from the latest downloads with those from the stored panel.

    Each column is coalesced, preferring the downloaded value. The ``source`` column records which
    inputs contain the row. The shifted floor comes from the stored panel only.
    """
    inputs = Inputs(spark, source)
    parameters = load_published_countries(inputs)
    join_keys = QUARTERLY_RATES.row_key

    download_gaps = build_gap_table(build_downloaded_panel(inputs), parameters)
    download_estimates = download_gaps.select(
        *join_keys,
        "urate",
        "urate_ceiling",
        "urate_gap",
        lit(True).alias("in_download"),
    )
    stored_rates = join_parameters(inputs.read("urate_quarterly"), parameters)
    floors = fit_floor(
        stored_rates,
        QUARTERLY_RATES,
        col("multiplier"),
        shifts={"_lb": ONE_ROW_EARLIER},
    )
    panel_estimates = floors.select(
        *join_keys,
        "urate",
        col("floor").alias("urate_ceiling"),
        col("gap").alias("urate_gap"),
        col("floor_lb").alias("urate_floor_lb"),
        lit(True).alias("in_panel"),
    )

    source_label = (
        when(col("in_panel").isNull(), "download")
        .when(col("in_download").isNull(), "panel")
        .otherwise("both")
    )
    combined = coalesce_estimates(download_estimates, panel_estimates, join_keys)
    return combined.withColumn("source", source_label).drop("in_download", "in_panel")
