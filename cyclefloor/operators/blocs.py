"""Map countries to blocs, and aggregate per bloc and overall in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

UNKNOWN_BLOC, ALL_BLOCS = "(unknown)", "(all)"


def attach_bloc(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each country's ``bloc`` in the directory, defaulting to ``(unknown)``."""
    blocs = directory.select("country", "bloc")
    return df.join(blocs, "country", "left").fillna({"bloc": UNKNOWN_BLOC})


def aggregate_by_bloc(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``bloc`` and ``keys``, with a rollup across blocs labelled ``(all)``."""
    return (
        df.fillna({"bloc": UNKNOWN_BLOC})
        .groupingSets([["bloc", *keys], list(keys)], "bloc", *keys)
        .agg(*measures)
        .fillna({"bloc": ALL_BLOCS})
    )
