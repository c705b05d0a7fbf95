"""Seasonal adjustment of monthly rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from cyclefloor.operators.seasonal import (
    decompose,
    seasonal_adjust,
    compute_qs_statistic,
)
from cyclefloor.operators.seasonal_model import seasonal_adjust_by_model
from cyclefloor.series import Series
from cyclefloor.sources.inputs import Inputs, Source

MONTHLY_RATES = ("urate", "youth_urate")
SIGNIFICANCE_LEVEL = 0.01


def seasonal_adjust_additive(
    spark: SparkSession, source: Source, *, columns: Sequence[str] = MONTHLY_RATES
) -> DataFrame:
    """Return each column minus its fixed seasonal component as ``<column>_sa``, for all rows."""
    monthly = Inputs(spark, source).read("monthly_unadjusted")
    components = decompose(monthly, ["country"], "month_start", columns)
    return components.select(
        "country", "month_start", *(f"{name}_sa" for name in columns)
    )


def seasonal_adjust_multiplicative(
    spark: SparkSession, source: Source, *, columns: Sequence[str] = MONTHLY_RATES
) -> DataFrame:
    """Return the trend, seasonal factor and adjusted value from a multiplicative decomposition."""
    monthly = Inputs(spark, source).read("monthly_unadjusted")
    components = decompose(
        monthly, ["country"], "month_start", columns, multiplicative=True
    )
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            "month_start",
            col(f"{name}_trend").alias("trend"),
            col(f"{name}_factor").alias("factor"),
            col(f"{name}_sa").alias("adjusted"),
        )
        for name in columns
    ]
    return components.select("country", inline(array(*measure_structs)))


def seasonal_adjust_model_based(
    spark: SparkSession, source: Source, *, columns: Sequence[str] = MONTHLY_RATES
) -> DataFrame:
    """Adjust each column with a fitted seasonal ARIMA model and return it as ``<column>_sa``.

    Unlike the fixed-pattern methods, this tracks evolving seasonality, selects additive or
    multiplicative adjustment per series, and is robust to missing data and level shifts. All rows
    are preserved.
    """
    monthly = Inputs(spark, source).read("monthly_unadjusted")
    adjusted = seasonal_adjust_by_model(
        monthly.select("country", "month_start", *columns),
        ["country"],
        "month_start",
        columns,
    )
    return adjusted.withColumnsRenamed({name: f"{name}_sa" for name in columns})


def residual_seasonality(
    spark: SparkSession, source: Source, *, column: str = "urate"
) -> DataFrame:
    """Test each country's monthly series for seasonality before and after each adjustment method.

    Residual seasonality can be mistaken for a cycle, so use this to choose a method.
    """
    keys, time_col = ["country"], "month_start"
    methods = ["unadjusted", "additive", "multiplicative", "model_based"]
    monthly = Inputs(spark, source).read("monthly_unadjusted")
    rates = monthly.select(
        *keys, time_col, *(col(column).alias(method) for method in methods)
    )
    rates = seasonal_adjust(rates, keys, time_col, ["additive"])
    rates = seasonal_adjust(
        rates, keys, time_col, ["multiplicative"], multiplicative=True
    )
    rates = seasonal_adjust_by_model(rates, keys, time_col, ["model_based"])
    unpivoted = rates.unpivot([*keys, time_col], methods, "method", "rate")
    qs_results = compute_qs_statistic(
        unpivoted, Series((*keys, "method"), time_col, "rate")
    )
    return qs_results.withColumn("seasonal", col("p_value") < SIGNIFICANCE_LEVEL)
