"""The published gap table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cyclefloor.functions.gaps import gap_ratio
from cyclefloor.operators.floor import fit_floor
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.series import QUARTERLY_RATES, Series

# The columns that the dashboard loads, in order. "Ceiling" refers to the unemployment rate floor,
# which is a ceiling on employment. The flags are stored as doubles.
GAP_TABLE_SCHEMA = (
    "country string, quarter string, urate_gap double, urate_gap_ratio double, urate double, "
    "urate_ceiling double, urate_peak double, urate_trough double"
)


def build_gap_table(
    panel: DataFrame, parameters: DataFrame, series: Series = QUARTERLY_RATES
) -> DataFrame:
    """Build the gap table by trimming a quarterly panel and fitting floors with country parameters.

    Countries missing from ``parameters`` are dropped before estimation. ``series`` may add keys to
    estimate several versions of a country in one run. Each series is output contiguously within
    one partition, sorted by time.
    """
    trimmed = join_parameters(panel.select(*series.row_key, "urate"), parameters)
    return fit_floor(trimmed, series, col("multiplier")).select(
        *series.row_key,
        col("gap").alias("urate_gap"),
        gap_ratio(col("urate"), col("floor")).alias("urate_gap_ratio"),
        "urate",
        col("floor").alias("urate_ceiling"),
        col("is_peak").cast("double").alias("urate_peak"),
        col("is_trough").cast("double").alias("urate_trough"),
    )
