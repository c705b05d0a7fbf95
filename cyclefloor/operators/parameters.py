"""Validate per-country parameters and apply them to a panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from cyclefloor.functions.parsing import finite_or_null
from cyclefloor.functions.periods import is_quarter_label
from cyclefloor.operators.panel import trim_start
from cyclefloor.series import QUARTERLY_RATES

VALID = "valid"
BAD_MULTIPLIER = "bad_multiplier"
BAD_BOUND = "bad_bound"
NO_PARAMETERS = "no_parameters"


def resolve_parameters(lines: DataFrame) -> DataFrame:
    """Deduplicate the parameter file to the last line per non-null country and add a ``status``.

    The entire last line is used even if it is invalid. Falling back to an earlier line would
    silently publish figures based on superseded parameters.
    """
    multiplier = finite_or_null(col("line.x_multiplier_choice"))
    has_invalid_bound = expr("line.tlb != '' AND start_quarter IS NULL")
    status = when(isnull("multiplier"), BAD_MULTIPLIER).when(
        has_invalid_bound, BAD_BOUND
    )
    return (
        lines.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            expr("max(struct(line_no, x_multiplier_choice, tlb)) AS line"),
            expr("count(*) AS n_lines"),
        )
        .withColumn("multiplier", when(multiplier >= 0, multiplier))
        .withColumn(
            "start_quarter", when(is_quarter_label("line.tlb"), col("line.tlb"))
        )
        .withColumn("status", status.otherwise(VALID))
        .selectExpr(
            "country",
            "multiplier",
            "start_quarter",
            "status",
            "line.line_no",
            "n_lines",
        )
    )


def get_valid_parameters(lines: DataFrame) -> DataFrame:
    """Return ``country``, ``multiplier`` and ``start_quarter`` where the parameters are valid."""
    valid_df = resolve_parameters(lines).filter(col("status") == VALID)
    return valid_df.drop("status", "line_no", "n_lines")


def find_parameter_issues(lines: DataFrame) -> DataFrame:
    """Return the lines that are ``nameless``, ``overridden`` by a later line, or invalid."""
    resolved_df = resolve_parameters(lines).select("line_no", "status")
    issue = (
        when(col("country").isNull(), "nameless")
        .when(col("status").isNull(), "overridden")
        .otherwise(col("status"))
    )
    checked_df = lines.join(resolved_df, "line_no", "left").select(
        *lines.columns, issue.alias("issue")
    )
    return checked_df.filter(col("issue") != VALID)


def find_countries_without_parameters(panel: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the panel's countries with missing or invalid parameters, each with a ``reason``."""
    return (
        panel.select("country")
        .distinct()
        .join(resolve_parameters(lines), "country", "left")
        .select("country", coalesce("status", lit(NO_PARAMETERS)).alias("reason"))
        .filter(col("reason") != VALID)
    )


def join_parameters(panel: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``multiplier`` to a quarterly panel and drop rows before each country's start quarter.

    Countries missing from ``parameters`` are dropped. The table is not broadcast: it grows with the
    number of countries, and the estimator needs the join's shuffle by country anyway.
    """
    joined_df = panel.join(parameters.hint("shuffle_hash"), "country")
    return trim_start(joined_df, QUARTERLY_RATES, col("start_quarter")).drop(
        "start_quarter"
    )
