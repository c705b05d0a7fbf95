"""Missing quarters in the stored panel. The estimator works by row position and skips them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lag, lit

from cyclefloor.functions.periods import quarter_from_index, quarter_index
from cyclefloor.operators.panel import (
    interpolate_missing_quarters,
    latest_quarter_index,
)
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source


def panel_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each country's date range, missing quarters and lag behind the panel's end."""
    panel = Inputs(spark, source).read("urate_quarterly")
    index = quarter_index("quarter")
    n_missing = coalesce(index - lag(index).over(QUARTERLY_RATES.ordered) - 1, lit(0))
    coverage = (
        panel.withColumn("hole", n_missing.cast("bigint"))
        .groupBy("country")
        .agg(
            quarter_from_index(F.min(index)).alias("first_quarter"),
            quarter_from_index(F.max(index)).alias("last_quarter"),
            count("*").alias("n_rows"),
            F.sum("hole").alias("n_missing"),
            F.max("hole").alias("longest_hole"),
            (F.min("urate") == F.max("urate")).alias("is_constant"),
        )
    )
    quarters_behind = latest_quarter_index(panel) - quarter_index("last_quarter")
    return coverage.select(
        *coverage.drop("is_constant").columns,
        quarters_behind.cast("bigint").alias("quarters_behind"),
        "is_constant",
    )


def fill_panel_holes(spark: SparkSession, source: Source) -> DataFrame:
    """Interpolate missing quarters so that consecutive rows are consecutive quarters."""
    return interpolate_missing_quarters(
        Inputs(spark, source).read("urate_quarterly"), QUARTERLY_RATES
    )
