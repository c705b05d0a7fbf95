"""Incremental mean rates and rise alerts from a stream of releases, revisions and withdrawals."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_date,
    sequence,
    sort_array,
    when,
)

from cyclefloor.functions.gaps import ROUNDING_TOLERANCE
from cyclefloor.functions.periods import month_index, to_quarter
from cyclefloor.operators.observations import (
    OBSERVATION_KEY,
    OBSERVATION_YEAR,
    RELEASE_SCHEMA,
    get_latest_releases,
    parse_valid_releases,
    unreadable_readings,
)
from cyclefloor.operators.panel import resample_mean, select_series
from cyclefloor.operators.revisions import PANEL_KEY
from cyclefloor.operators.spreading import (
    repartition_by_hash,
    semi_join_and_repartition,
    estimate_partition_count,
)
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.stored import PART, StoredTable
from cyclefloor.streaming.runner import CATCH_UP, Pace, consume_deliveries
from cyclefloor.workspace import new_scratch_path, scratch_table

PANEL_SCHEMA = "country string, quarter string, n_obs bigint, urate double"
ALERT_SCHEMA = "country string, month_start date, recent_mean double, prior_low double, rise double, year int"

RECENT_MONTHS = 3
PRIOR_MONTHS = 12
ALERT_RISE = 0.5
# Maximum number of earlier calendar years that an alert's input months can fall in.
ALERT_LOOKBACK_YEARS = math.ceil((RECENT_MONTHS - 1 + PRIOR_MONTHS) / 12)


def stream_quarterly_panel(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the quarterly means of all current observations in ``<out_dir>/urate_quarterly``.

    Each batch rewrites only the affected quarters and deletes those left without observations.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "stream-panel")
    panel_table = StoredTable(
        spark,
        f"{out_dir}/urate_quarterly",
        PANEL_SCHEMA,
        PANEL_KEY,
        year="int(left(quarter, 4))",
    )
    release_table = _release_log(spark, out_dir)
    quarter = to_quarter("obs_day").alias("quarter")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_releases = _log_latest_releases(release_table, batch_df, version)
        # The number of quarters per country is bounded, so collecting them into one row is safe.
        by_country = new_releases.groupBy("country").agg(
            collect_set(quarter).alias("quarters")
        )
        quarters = by_country.select("country", explode(sort_array("quarters")))
        with scratch_table(
            quarters.toDF(*PANEL_KEY), "touched-quarters"
        ) as affected_keys:
            releases, _ = semi_join_and_repartition(
                release_table.read(near=new_releases).select("*", quarter),
                affected_keys,
            )
            means = resample_mean(
                get_latest_releases(releases, "quarter"), "quarter", PANEL_KEY
            )
            panel_table.replace(affected_keys, means, version)

    consume_deliveries(
        inputs, "raw_observations", process_batch, unreadable_readings, out_dir, pace
    )
    return panel_table.read()


def stream_rise_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain `detect_rise_alerts` results for all current observations in ``<out_dir>/alerts``.

    Each batch recomputes a country's alerts only for the years that its releases can affect, which
    may insert, update or delete alerts.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "stream-alerts")
    alert_table = StoredTable(
        spark, f"{out_dir}/alerts", ALERT_SCHEMA, ["country", "year"]
    )
    release_table = _release_log(spark, out_dir)
    year = F.year("obs_day").alias("year")

    def recompute_alerts(
        affected_keys: DataFrame, input_keys: DataFrame, version: int
    ) -> None:
        year_starts = input_keys.withColumn(
            "obs_day", make_date("year", lit(1), lit(1))
        )
        releases, n_partitions = semi_join_and_repartition(
            release_table.read(near=year_starts).select("*", year), input_keys
        )
        monthly_df = resample_mean(
            get_latest_releases(releases, "year"), "month", input_keys.columns
        )
        alerts = detect_rise_alerts(
            repartition_by_hash(monthly_df, ["country"], n_partitions)
        )
        alerts = alerts.withColumn("year", F.year("month_start"))
        alert_table.replace(
            affected_keys, select_series(alerts, affected_keys.hint("merge")), version
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        updated_years = _log_latest_releases(release_table, batch_df, version).select(
            "country", year
        )
        with scratch_table(
            _expand_affected_years(updated_years), "alert-years"
        ) as years:
            recompute_alerts(
                years.filter("affected").drop("affected"),
                years.drop("affected"),
                version,
            )

    consume_deliveries(
        inputs, "raw_observations", process_batch, unreadable_readings, out_dir, pace
    )
    return alert_table.read().drop("year")


def detect_rise_alerts(monthly_df: DataFrame) -> DataFrame:
    """Return months whose three-month mean is at least 0.5 points above its prior 12-month low.

    This signals a downturn long before the dating rule can confirm a peak.
    """
    country_window = Window.partitionBy("country").orderBy("month")
    recent_window = country_window.rangeBetween(1 - RECENT_MONTHS, 0)
    is_complete = count("urate").over(recent_window) == RECENT_MONTHS
    return (
        monthly_df.withColumn("month", month_index("period_start"))
        .withColumn("recent_mean", when(is_complete, avg("urate").over(recent_window)))
        .select(
            "country",
            col("period_start").alias("month_start"),
            "recent_mean",
            F.min("recent_mean")
            .over(country_window.rangeBetween(-PRIOR_MONTHS, -1))
            .alias("prior_low"),
        )
        .withColumn("rise", col("recent_mean") - col("prior_low"))
        .filter(col("rise") >= ALERT_RISE - ROUNDING_TOLERANCE)
    )


def _release_log(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table that logs each batch's latest releases.

    Withdrawals are retained so that a late-arriving older release cannot restore a withdrawn value.
    """
    path = f"{out_dir}/state/releases"
    return StoredTable(spark, path, RELEASE_SCHEMA, OBSERVATION_KEY, OBSERVATION_YEAR)


def _log_latest_releases(
    release_table: StoredTable, batch_df: DataFrame, version: int
) -> DataFrame:
    """Select and append a batch's latest releases in a single shuffle, then read them back."""
    partitioned_df = release_table.lay_out(
        parse_valid_releases(batch_df), estimate_partition_count(batch_df)
    )
    return release_table.append(get_latest_releases(partitioned_df, PART), version)


def _expand_affected_years(updated_years: DataFrame) -> DataFrame:
    """Return the years whose alerts are ``affected`` by the updates, plus their lookback years."""
    # The number of years per country is bounded, so a single task can expand them all.
    years = updated_years.groupBy("country").agg(collect_set("year").alias("years"))
    offsets = sequence(lit(-ALERT_LOOKBACK_YEARS), lit(ALERT_LOOKBACK_YEARS))
    return (
        years.select("country", explode("years").alias("touched"))
        .withColumn("distance", explode(offsets))
        .groupBy("country", (col("touched") + col("distance")).alias("year"))
        .agg((F.max("distance") >= 0).alias("affected"))
    )
