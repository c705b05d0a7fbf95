"""Apply the estimator to panels other than the quarterly unemployment rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from cyclefloor.functions.exact import exact_quotient
from cyclefloor.functions.gaps import gap_ratio
from cyclefloor.functions.parsing import finite_or_null
from cyclefloor.functions.periods import parse_quarter, to_quarter
from cyclefloor.functions.statistics import fit_line
from cyclefloor.operators import measures as several
from cyclefloor.operators.floor import ONE_ROW_EARLIER, fit_floor
from cyclefloor.operators.panel import series_position, trim_start
from cyclefloor.operators.parameters import join_parameters
from cyclefloor.operators.spreading import repartition_by_hash, estimate_partition_count
from cyclefloor.plans.stages import load_current_observations, load_estimable_countries
from cyclefloor.series import FEED_RATES, Series
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import publish
from cyclefloor.workspace import materialize, new_scratch_path

MEASURES = ("urate", "youth_urate", "ln_lforce", "ln_nks")
# Log labour force and log capital stock are clamped even when the hard bound is disabled.
ALWAYS_CLAMPED = ("ln_lforce", "ln_nks")
MIN_RESPONSE_PAIRS = 8

ORDER_VALUES = Series(keys=("nation",), time="quarter", value="order_value")
PRICE_DECIMALS = 2


def multi_measure_floor(
    spark: SparkSession,
    source: Source,
    *,
    measures: Sequence[str] = MEASURES,
    reference_measure: str = "urate",
    shift: int = ONE_ROW_EARLIER,
    hard_bound: bool = False,
) -> DataFrame:
    """Fit plain and shifted floors for each measure, with one row per country, measure and quarter.

    A measure with no cycle of its own falls back to the peaks of ``reference_measure``.
    """
    if reference_measure not in measures:
        raise ValueError(
            f"the reference measure {reference_measure!r} must be one of the measures"
        )
    inputs = Inputs(spark, source)
    panel = inputs.read("quarterly_measures")
    n_partitions = estimate_partition_count(panel, copies=len(measures))
    stacked = several.stack_measures(
        panel, ["country"], "quarter", measures, n_partitions
    )
    return several.multi_measure_floor(
        join_parameters(
            stacked,
            repartition_by_hash(
                load_estimable_countries(inputs), ["country"], n_partitions
            ),
        ),
        ["country"],
        "quarter",
        reference_measure,
        multiplier=col("multiplier"),
        shift=shift,
        hard_bound=hard_bound or ALWAYS_CLAMPED,
    )


def multi_measure_floor_wide(
    spark: SparkSession,
    source: Source,
    *,
    measures: Sequence[str] = MEASURES,
    reference_measure: str = "urate",
    shift: int = ONE_ROW_EARLIER,
    hard_bound: bool = False,
) -> DataFrame:
    """Pivot `multi_measure_floor` to one row per country and quarter, with columns per measure."""
    options = {
        "reference_measure": reference_measure,
        "shift": shift,
        "hard_bound": hard_bound,
    }
    inputs = Inputs(spark, source)
    n_partitions = estimate_partition_count(
        inputs.read("quarterly_measures"), copies=len(measures)
    )
    floors = multi_measure_floor(spark, inputs, measures=measures, **options)
    partitioned_floors = repartition_by_hash(floors, ["country"], n_partitions)
    return several.pivot_measures(partitioned_floors, ["country"], "quarter", measures)


def measure_gap_response(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    measures: Sequence[str] = MEASURES,
    reference_measure: str = "urate",
    shift: int = ONE_ROW_EARLIER,
    hard_bound: bool = True,
) -> DataFrame:
    """Regress each non-reference measure's gap on the reference measure's gap, by country.

    Separate least-squares regressions are fitted for the ``plain`` and ``shifted`` floors. Estimates
    are null with fewer than eight overlapping quarters. The floors are written to
    ``<out_dir>/measure_floors``.
    """
    options = {
        "reference_measure": reference_measure,
        "shift": shift,
        "hard_bound": hard_bound,
    }
    floors = publish(
        multi_measure_floor(spark, source, measures=measures, **options),
        f"{out_dir or new_scratch_path(spark, 'measures')}/measure_floors",
    )
    gap_structs = [
        struct(lit(fit).alias("fit"), (col("level") - col(floor_col)).alias("gap"))
        for fit, floor_col in (("plain", "level_floor"), ("shifted", "level_floor_lb"))
    ]
    is_reference = col("measure") == reference_measure
    gap = col("gap")
    quarter_window = Window.partitionBy("country", "quarter", "fit")
    regression = fit_line(col("reference_gap"), gap, MIN_RESPONSE_PAIRS)
    return (
        repartition_by_hash(
            floors,
            ["country"],
            estimate_partition_count(floors, copies=len(gap_structs)),
        )
        .select("country", "measure", "quarter", inline(array(*gap_structs)))
        .withColumn(
            "reference_gap", F.max(when(is_reference, gap)).over(quarter_window)
        )
        .filter(~is_reference)
        .dropna(subset=["gap", "reference_gap"])
        .groupBy("country", "measure", "fit")
        .agg(
            *(statistic.alias(name) for name, statistic in regression._asdict().items())
        )
    )


def native_frequency_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate turning points and floors at each series' monthly, weekly or daily frequency."""
    inputs = Inputs(spark, source)
    # Materialize the parameters so Spark can broadcast them if small, or else split skewed countries.
    parameters = materialize(load_estimable_countries(inputs), "parameters")
    observations = load_current_observations(inputs).join(parameters, "country")
    trimmed_rates = (
        trim_start(observations, FEED_RATES, parse_quarter("start_quarter"))
        .select(*FEED_RATES.row_key, col("urate").cast("double"), "multiplier")
        # Spark would otherwise reuse the join's partitioning, putting an entire country in one task.
        .repartition(*FEED_RATES.keys)
        .withColumn("pos", series_position(FEED_RATES))
    )
    return fit_floor(trimmed_rates, FEED_RATES, col("multiplier")).select(
        *FEED_RATES.row_key,
        "pos",
        "urate",
        "is_peak",
        "is_trough",
        col("floor").alias("urate_floor"),
        col("gap").alias("urate_gap"),
    )


def order_value_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the gap between each nation's quarterly mean order value and its cyclical floor."""
    return fit_floor(_compute_order_values(Inputs(spark, source)), ORDER_VALUES).select(
        "nation",
        "quarter",
        "order_value",
        "is_peak",
        "is_trough",
        col("floor").alias("value_floor"),
        col("gap").alias("value_gap"),
        gap_ratio(col("order_value"), col("floor")).alias("gap_ratio"),
    )


def _compute_order_values(inputs: Inputs) -> DataFrame:
    """Compute the exact mean order price per nation and quarter.

    Pre-aggregating before each join avoids skew from very large customers or nations.
    """
    customer_totals = (
        inputs.read("orders")
        .select(
            col("o_custkey").alias("c_custkey"),
            to_quarter("o_orderdate").alias("quarter"),
            finite_or_null(col("o_totalprice"))
            .cast(f"decimal(28,{PRICE_DECIMALS})")
            .alias("price"),
        )
        .dropna()
        .groupBy("c_custkey", "quarter")
        .agg(F.sum("price").alias("total"), count("*").alias("n_orders"))
    )
    mean_price = exact_quotient("sum(total)", "sum(n_orders)", PRICE_DECIMALS)
    return (
        customer_totals.join(inputs.read("customer"), "c_custkey")
        .groupBy("c_nationkey", "quarter")
        .agg(F.sum("total").alias("total"), F.sum("n_orders").alias("n_orders"))
        .join(inputs.read("nation"), col("c_nationkey") == col("n_nationkey"))
        .groupBy(col("n_name").alias("nation"), "quarter")
        .agg(mean_price.alias("order_value"))
    )
