"""Reader for the manually maintained CSV of country threshold multipliers and start quarters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StringType, StructField, StructType

from cyclefloor.errors import InputError
from cyclefloor.sources.formats import CSV_READ_OPTIONS

# Required columns of the parameter file: the country, its multiplier and its lower time bound.
PARAMETER_COLUMNS = ("country", "x_multiplier_choice", "tlb")


def read_parameter_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a parameter CSV, or a folder of them, with a ``line_no`` for each row.

    Columns may appear in any order and extra columns are ignored, but a missing required column
    raises `InputError`. Fields are read as strings, so a malformed multiplier invalidates only its
    own row. An existing ``line_no`` column is preserved; otherwise rows are numbered from 1 across
    files in file name order.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    missing_cols = [name for name in PARAMETER_COLUMNS if name not in header]
    if missing_cols:
        raise InputError(f"the header of {path} lacks {', '.join(missing_cols)}")

    schema = StructType([StructField(name, StringType()) for name in header])
    lines = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    if "line_no" not in header:
        lines = _number_lines(lines)
    return lines.select(
        col("line_no").cast("bigint"),
        "country",
        col("x_multiplier_choice").try_cast("double"),
        "tlb",
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` in file order; the unpartitioned window processes only one row per file."""
    file_window = Window.partitionBy("_file").orderBy("_read_order")
    lines_with_metadata = lines.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_read_order": monotonically_increasing_id(),
        }
    )
    offset_window = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        lines_with_metadata.groupBy("_file")
        .count()
        .select(
            "_file",
            coalesce(F.sum("count").over(offset_window), lit(0)).alias("_offset"),
        )
    )
    return lines_with_metadata.join(offsets, "_file").withColumn(
        "line_no", col("_offset") + row_number().over(file_window)
    )
