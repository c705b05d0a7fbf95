"""Shared stages of the quarterly estimation pipeline, used by most queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cyclefloor.operators.dating import date_cycles, turning_points
from cyclefloor.operators.floor import fit_floor
from cyclefloor.operators.gap_table import build_gap_table
from cyclefloor.operators.observations import get_latest_releases, parse_valid_releases
from cyclefloor.operators.panel import exclude_series, first_difference, series_position
from cyclefloor.operators.parameters import join_parameters, get_valid_parameters
from cyclefloor.operators.sequential import Step
from cyclefloor.operators.spreading import repartition_by_hash, estimate_partition_count
from cyclefloor.series import FEED_RATES, QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs


def load_estimable_countries(inputs: Inputs) -> DataFrame:
    """Load the parameter row of each country with valid parameters."""
    return get_valid_parameters(inputs.read("country_parameters"))


def load_published_countries(inputs: Inputs) -> DataFrame:
    """Return `load_estimable_countries` without the countries excluded from publication."""
    exclusions = inputs.read("excluded_countries").select("country")
    return exclude_series(load_estimable_countries(inputs), exclusions)


def load_trimmed_rates(inputs: Inputs, *extra_cols: str) -> DataFrame:
    """Load the stored panel, trimmed to each country's start bound and with its ``multiplier``.

    ``extra_cols`` may include ``urate_diff``, computed before trimming so that the first row of a
    trimmed series has a difference, and ``pos``, computed after trimming.
    """
    panel = inputs.read("urate_quarterly")
    n_partitions = estimate_partition_count(panel)
    panel = repartition_by_hash(panel, ["country"], n_partitions)
    if "urate_diff" in extra_cols:
        panel = panel.withColumn("urate_diff", first_difference(QUARTERLY_RATES))
    trimmed_rates = join_parameters(
        panel,
        repartition_by_hash(
            load_estimable_countries(inputs), ["country"], n_partitions
        ),
    )
    return (
        trimmed_rates.withColumn("pos", series_position(QUARTERLY_RATES))
        if "pos" in extra_cols
        else trimmed_rates
    )


def build_dated_rates(inputs: Inputs, *extra_cols: str) -> DataFrame:
    """Return `load_trimmed_rates` with turning point flags, episodes and cycles added."""
    return date_cycles(
        load_trimmed_rates(inputs, *extra_cols), QUARTERLY_RATES, col("multiplier")
    )


def build_floored_rates(
    inputs: Inputs,
    *extra_cols: str,
    shifts: Mapping[str, int] | None = None,
    then: Sequence[Step] = ()
) -> DataFrame:
    """Return `build_dated_rates` with the fitted curve, clamped floor and gap added."""
    trimmed_rates = load_trimmed_rates(inputs, *extra_cols)
    return fit_floor(
        trimmed_rates, QUARTERLY_RATES, col("multiplier"), shifts=shifts, then=then
    )


def build_chronology(panel: DataFrame, parameters: DataFrame) -> DataFrame:
    """Detect the turning points of a quarterly panel using each country's parameters."""
    trimmed_rates = join_parameters(
        panel.select("country", "quarter", "urate"), parameters
    )
    return turning_points(trimmed_rates, QUARTERLY_RATES, col("multiplier"))


def build_published_gaps(inputs: Inputs, only: DataFrame | None = None) -> DataFrame:
    """Build the stored panel's gap table without writing it; ``only`` filters the countries."""
    countries = load_published_countries(inputs)
    if only is not None:
        countries = countries.join(only, "country", "left_semi")
    return build_gap_table(inputs.read("urate_quarterly"), countries)


def load_releases_by_series(inputs: Inputs) -> DataFrame:
    """Load the valid releases from the feed, partitioned by series.

    Most observations are released once, so deduplicating before the shuffle would only widen the
    rows. Deduplication and any later per-series step reuse this partitioning.
    """
    raw_df = inputs.read("raw_observations")
    return repartition_by_hash(
        parse_valid_releases(raw_df), FEED_RATES.keys, estimate_partition_count(raw_df)
    )


def load_current_observations(inputs: Inputs) -> DataFrame:
    """Load each observation's latest released rate as an exact decimal, dropping null rates."""
    return get_latest_releases(load_releases_by_series(inputs)).dropna(subset="urate")
