"""Nearest-match as-of join between two sets of events, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from cyclefloor.functions.periods import quarter_index


def match_nearest_quarter(
    events: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Match each event to the nearest candidate ``quarter`` with the same join keys ``on``.

    Adds ``nearest_quarter`` and its signed distance ``offset_quarters``, null without a candidate.
    Ties go to the earlier quarter. The inputs are unioned and scanned once in each sort direction.
    """
    tagged_candidates = candidates.select(
        *on, "quarter", col("quarter").alias("_candidate")
    )
    timeline = events.unionByName(tagged_candidates, allowMissingColumns=True)

    key_window = Window.partitionBy(*on)
    previous_candidate = F.max("_candidate").over(key_window.orderBy("quarter"))
    next_candidate = F.min("_candidate").over(key_window.orderBy(desc("quarter")))
    event_idx = quarter_index("quarter")
    later_is_closer = quarter_index("_later") - event_idx < event_idx - quarter_index(
        "_earlier"
    )
    nearest = when(later_is_closer, col("_later")).otherwise(
        coalesce("_earlier", "_later")
    )
    return (
        timeline.withColumns({"_earlier": previous_candidate, "_later": next_candidate})
        .filter(col("_candidate").isNull())
        .select(*events.columns, nearest.alias("nearest_quarter"))
        .withColumn("offset_quarters", quarter_index("nearest_quarter") - event_idx)
    )
