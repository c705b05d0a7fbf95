"""Input table schemas, path resolution and readers."""

from pyspark.sql import DataFrame, SparkSession

from cyclefloor.errors import InputError
from cyclefloor.sources import filesystem
from cyclefloor.sources.parameter_file import read_parameter_file
from cyclefloor.sources.stored import StoredTable, list_commits

SCHEMAS = {
    "series_manifest": "country string, series_id string",
    "series_payloads": (
        "fetch_id bigint, series_id string, fetched_at timestamp, http_status int, body string"
    ),
    "raw_observations": (
        "country string, series_id string, obs_date string, urate string, released_at timestamp"
    ),
    "urate_quarterly": "country string, quarter string, urate double",
    "panel_revisions": (
        "revision_id bigint, country string, quarter string, urate double, change_kind string, "
        "issued_at timestamp"
    ),
    "country_parameters": "line_no bigint, country string, x_multiplier_choice double, tlb string",
    "excluded_countries": "country string, reason string",
    "quarterly_measures": (
        "country string, quarter string, urate double, youth_urate double, ln_lforce double, "
        "ln_nks double"
    ),
    "monthly_unadjusted": "country string, month_start date, urate double, youth_urate double",
    "announced_turns": "country string, quarter string, kind string, announced_on date",
    "country_directory": "country string, parent_country string, bloc string, labour_force bigint",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey bigint",
    "nation": "n_nationkey bigint, n_name string",
}

# Upsert keys for the input tables that jobs maintain.
STORED_KEYS = {"urate_quarterly": ("country", "quarter")}

# Evenly distributed repartition keys for tables that cost far more to parse than to shuffle.
REPARTITION_KEYS = {
    "series_payloads": ["fetch_id"],
    "raw_observations": ["series_id", "obs_date"],
}


class Inputs:
    """Reader for a run's input tables, created from a folder or another `Inputs` instance.

    A table is read from ``<folder>/<name>.parquet`` unless ``locations`` overrides its path. A
    location may be a Parquet file, a folder of Parquet files, or a `StoredTable` written by another
    job. Parameters may also be a CSV with a header, and ``<folder>/country_parameters.csv`` takes
    precedence over the default Parquet path.
    """

    def __init__(self, spark: SparkSession, source: "Source", **locations: str) -> None:
        unknown_tables = sorted(set(locations) - set(SCHEMAS))
        if unknown_tables:
            raise InputError(f"unknown input tables: {', '.join(unknown_tables)}")
        if isinstance(source, Inputs):
            source, locations = source.folder, source.locations | locations
        self.spark = spark
        self.folder = str(source).rstrip("/")
        self.locations = locations
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        """Resolve the path of table ``name``."""
        if name in self.locations:
            return self.locations[name]
        csv_path = f"{self.folder}/{name}.csv"
        if name == "country_parameters" and filesystem.glob_paths(self.spark, csv_path):
            return csv_path
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema. All steps of a run see the same files."""
        if name not in self._opened:
            self._opened[name] = ensure_min_parallelism(self._open(name), name)
        return self._opened[name]

    def read_stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the folder of incoming Parquet files for table ``name`` as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self.location(name)
        )

    def _open(self, name: str) -> DataFrame:
        path = self.location(name).rstrip("/")
        if name == "country_parameters" and path.endswith(".csv"):
            return read_parameter_file(self.spark, path)
        if list_commits(self.spark, path):
            return StoredTable(
                self.spark, path, SCHEMAS[name], STORED_KEYS.get(name, ())
            ).read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)


# Input accepted by every job: a folder of tables, or `Inputs` to override individual table paths.
Source = str | Inputs


def ensure_min_parallelism(df: DataFrame, name: str) -> DataFrame:
    """Repartition a text-heavy table if it has at most half as many partitions as cluster cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if name in REPARTITION_KEYS and 2 * df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *REPARTITION_KEYS[name])
    return df
