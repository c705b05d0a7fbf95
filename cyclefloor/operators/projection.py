"""Add expensive columns without evaluating them more than once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining each referenced column's expression, which
    would parse the same text several times per row. It never pushes a filter below the generator
    that produces its columns. New and replaced columns come last.
    """
    computed = struct(*(expression.alias(name) for name, expression in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(computed)))
