"""Readers and writers for Parquet and CSV with headers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

# String representations of infinity in published CSV files.
POSITIVE_INFINITY = "inf"
NEGATIVE_INFINITY = "-inf"

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "positiveInf": POSITIVE_INFINITY,
    "negativeInf": NEGATIVE_INFINITY,
    # Use a null sentinel found in no name, so an empty field is null but a quoted "" is a string.
    "nullValue": "\0",
}

# Codec for compact tables. Readers detect gzip by file extension; ``none`` writes plain text.
CSV_CODEC_SETTING = "spark.cyclefloor.csvCompression"
CSV_CODEC = "gzip"
# Estimates rarely repeat, so dictionary encoding would only increase file size.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}


def build_file_writer(
    df: DataFrame, file_format: str, compact: bool = False
) -> DataFrameWriter:
    """Build a ``parquet`` or ``csv`` writer; ``compact`` trades CPU time for smaller files."""
    if file_format != "csv":
        return df.write.format(file_format).options(
            **COMPACT_PARQUET_OPTIONS if compact else {}
        )
    formatted_cols = {
        name: _format_double(df[name]) for name, dtype in df.dtypes if dtype == "double"
    }
    writer = (
        df.withColumns(formatted_cols).write.format("csv").options(**CSV_WRITE_OPTIONS)
    )
    codec = df.sparkSession.conf.get(CSV_CODEC_SETTING, CSV_CODEC)
    return writer.option("compression", codec) if compact else writer


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str,
) -> DataFrame:
    """Read files written by this package, failing on any row that does not match ``schema``."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(mode="FAILFAST", **CSV_READ_OPTIONS)
    return reader.load(list(paths))


def _format_double(value: Column) -> Column:
    return (
        when(value == float("inf"), POSITIVE_INFINITY)
        .when(value == float("-inf"), NEGATIVE_INFINITY)
        .otherwise(value.cast("string"))
    )
