"""Linear forecasting models for the gap and the rate, fitted from aggregated moments."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    ln,
    map_from_arrays,
    sqrt,
    struct,
    when,
)

from cyclefloor.functions.periods import quarter_from_index, quarter_index
from cyclefloor.functions.statistics import fit_line, fit_plane, plane_slopes
from cyclefloor.operators.backtest import backtest_floor
from cyclefloor.plans.stages import build_floored_rates, load_trimmed_rates
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish
from cyclefloor.workspace import materialize, new_scratch_path

HORIZONS = (1, 2, 3, 4)
MIN_BACKTEST_CASES = 30
MIN_PERSISTENCE_PAIRS = 8
# The half-life is meaningful only when persistence is strictly between these bounds.
MIN_PERSISTENCE = 0.000001
MAX_PERSISTENCE = 0.999999


def gap_persistence(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each country's AR(1) gap persistence and its half-life in quarters."""
    regression = fit_line(col("gap"), col("next_gap"), MIN_PERSISTENCE_PAIRS)
    persistence = col("persistence")
    has_half_life = (persistence > MIN_PERSISTENCE) & (persistence < MAX_PERSISTENCE)
    return (
        build_floored_rates(Inputs(spark, source))
        .dropna(subset="gap")
        .withColumn("next_gap", _lead_by_quarters("gap", 1))
        .groupBy("country")
        .agg(
            regression.n_pairs.alias("n_pairs"),
            regression.slope.alias("persistence"),
            regression.intercept.alias("intercept"),
        )
        .withColumn("half_life", when(has_half_life, ln(lit(0.5)) / ln(persistence)))
    )


def rate_forecast(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Forecast each country's rate one to four quarters ahead from its latest gap and rate change.

    Fits one pooled least-squares model per horizon across all countries and writes the coefficients
    to ``<out_dir>/forecast_coefficients``. Forecasts are null where a fit has no unique solution.
    """
    inputs = Inputs(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "forecast")
    rate = col("urate")
    gap = col("gap")
    change = col("urate_diff")

    with_targets = build_floored_rates(inputs, "urate_diff").select(
        "country",
        "quarter",
        rate,
        gap,
        change,
        lead("quarter").over(QUARTERLY_RATES.ordered).isNull().alias("is_origin"),
        *(
            (_lead_by_quarters("urate", h) - rate).alias(f"target_{h}")
            for h in HORIZONS
        ),
    )
    targets = [
        struct(lit(h).alias("horizon"), col(f"target_{h}").alias("target"))
        for h in HORIZONS
    ]
    samples = materialize(
        with_targets.dropna(subset=["gap", "urate_diff"]), "forecast-rows"
    )
    samples = samples.select("*", inline(array(*targets)))

    regression = fit_plane(gap, change, col("target"))
    coefficients = samples.groupBy("horizon").agg(
        regression.n_rows.alias("n_train"),
        regression.intercept.alias("intercept"),
        regression.first_slope.alias("gap_weight"),
        regression.second_slope.alias("change_weight"),
    )
    # Safe to broadcast: one row per horizon, regardless of panel size.
    models = broadcast(publish(coefficients, f"{out_dir}/forecast_coefficients"))

    predicted = (
        col("intercept") + col("gap_weight") * gap + col("change_weight") * change
    )
    return (
        samples.filter("is_origin")
        .join(models, "horizon")
        .select(
            "country",
            "horizon",
            col("quarter").alias("origin_quarter"),
            quarter_from_index(quarter_index("quarter") + col("horizon")).alias(
                "target_quarter"
            ),
            "n_train",
            (rate + predicted).alias("forecast"),
        )
    )


def forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest forecasts based on the real-time gap against a naive no-change baseline.

    For each origin and horizon, fits a model to all countries' samples whose target was known by
    then and evaluates it on the origin's samples. Returns ``bias``, ``rmse`` and ``naive_rmse``.
    Samples are aggregated to sums of products once; all fits and errors are derived from those sums
    and their running totals.
    """
    inputs = Inputs(spark, source)
    changes = [_lead_by_quarters("urate", h) - col("urate") for h in HORIZONS]
    trimmed = load_trimmed_rates(inputs, "urate_diff").withColumn(
        "targets", array(*changes)
    )
    samples = backtest_floor(trimmed, QUARTERLY_RATES, col("multiplier")).select(
        quarter_index("quarter").alias("period"),
        lit(1.0).alias("n"),
        col("realtime_gap").alias("u"),
        col("urate_diff").alias("v"),
        explode(map_from_arrays(lit(list(HORIZONS)), "targets")).alias("horizon", "y"),
    )
    pairs = ["".join(pair) for pair in combinations_with_replacement("nuvy", 2)]
    sums = (
        samples.dropna()
        .groupBy("horizon", "period")
        .agg(
            struct(*(F.sum(col(a) * col(b)).alias(a + b) for a, b in pairs)).alias(
                "sums"
            )
        )
    )

    # Samples are test data in their own quarter and become training data once the target is known.
    splits = sums.withColumn("is_test", explode(array(lit(True), lit(False))))
    as_of_period = col("period") + when(col("is_test"), 0).otherwise(col("horizon"))
    expanding_window = Window.partitionBy("horizon").orderBy(as_of_period)
    train_sums = when(~col("is_test"), col("sums"))
    running_totals = [
        F.sum(train_sums[pair]).over(expanding_window).alias(pair) for pair in pairs
    ]
    train, test = col("train"), col("sums")
    origins = splits.withColumn("train", struct(*running_totals)).filter("is_test")

    def covariance(a: str, b: str) -> Column:
        return (train[a + b] - train["n" + a] * train["n" + b] / train["nn"]) / train[
            "nn"
        ]

    u_slope, v_slope = plane_slopes(
        *(covariance(*pair) for pair in ("uu", "vv", "uv", "uy", "vy"))
    )
    intercept = (train["ny"] - col("u") * train["nu"] - col("v") * train["nv"]) / train[
        "nn"
    ]
    # A sample's forecast error is the dot product of its (n, u, v, y) values and these weights.
    with_weights = origins.withColumns({"u": u_slope, "v": v_slope, "y": lit(-1.0)})
    sum_squared_errors = sum(
        (1 + (a != b)) * col(a) * col(b) * test[a + b] for a, b in pairs
    )
    return (
        with_weights.withColumn("n", intercept)
        .filter(train["nn"] >= MIN_BACKTEST_CASES)
        .select(
            quarter_from_index(col("period")).alias("origin_quarter"),
            "horizon",
            train["nn"].cast("bigint").alias("n_train"),
            test["nn"].cast("bigint").alias("n_test"),
            (sum(col(a) * test["n" + a] for a in "nuvy") / test["nn"]).alias("bias"),
            sqrt(F.abs(sum_squared_errors) / test["nn"]).alias("rmse"),
            sqrt(test["yy"] / test["nn"]).alias("naive_rmse"),
        )
    )


def _lead_by_quarters(column: str, n_quarters: int) -> Column:
    """Return the country's value of ``column`` exactly ``n_quarters`` calendar quarters later.

    The row offset is smaller than ``n_quarters`` when quarters in between are missing.
    """
    index = quarter_index("quarter")
    window = QUARTERLY_RATES.ordered
    candidates = [
        when(
            lead(index, offset).over(window) == index + n_quarters,
            lead(column, offset).over(window),
        )
        for offset in range(1, n_quarters + 1)
    ]
    return coalesce(*candidates)
