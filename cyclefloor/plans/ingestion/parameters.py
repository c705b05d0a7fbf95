"""Load the manually maintained parameter file."""

from pyspark.sql import DataFrame, SparkSession

from cyclefloor.functions.periods import parse_quarter
from cyclefloor.operators.parameters import find_parameter_issues, resolve_parameters
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish
from cyclefloor.workspace import new_scratch_path


def load_parameters(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load each country's multiplier and start quarter, with their validation status.

    Lines that are overridden, invalid or missing a country are reported in
    ``<out_dir>/quarantine/parameter_lines`` for the file's maintainer.
    """
    lines = Inputs(spark, source).read("country_parameters")
    out_dir = out_dir or new_scratch_path(spark, "parameters")
    publish(find_parameter_issues(lines), f"{out_dir}/quarantine/parameter_lines")
    start_date = parse_quarter("start_quarter").alias("start_date")
    return resolve_parameters(lines).select(
        "country",
        "multiplier",
        "start_quarter",
        start_date,
        "status",
        "line_no",
        "n_lines",
    )
