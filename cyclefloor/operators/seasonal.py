"""Classical seasonal decomposition: a moving-average trend and one fixed factor per season."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    first,
    floor,
    get,
    greatest,
    lead,
    lit,
    pmod,
    signum,
    try_divide,
    var_pop,
    when,
)

from cyclefloor.functions.parsing import finite_or_null
from cyclefloor.functions.periods import month_index
from cyclefloor.functions.statistics import MIN_VARIANCE
from cyclefloor.series import Series

MONTHLY, QUARTERLY = 12, 4


def decompose(
    panel: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    period: int = MONTHLY,
    multiplicative: bool = False,
) -> DataFrame:
    """Add ``<column>_trend``, ``<column>_factor`` and ``<column>_sa`` for each listed column.

    ``time`` names a date column. The trend is a centred one-year moving average and requires a
    complete window. Each factor is the season's mean detrended value, normalised so the factors
    cancel over a year. If any season lacks a factor, all factors for that series are null.
    Non-finite values are treated as missing, as are non-positive values when ``multiplicative``
    is set. All columns share one shuffle and sort.
    """
    if period not in (MONTHLY, QUARTERLY):
        raise ValueError(f"period must be {MONTHLY} or {QUARTERLY}")
    remove_component = try_divide if multiplicative else operator.sub
    values = {name: _valid_or_null(col(name), multiplicative) for name in columns}
    window = Window.partitionBy(*keys).orderBy("_index")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    season = pmod("_index", lit(period))

    def season_means(name: str) -> Column:
        detrended = remove_component(values[name], col(f"{name}_trend"))
        return array(
            *(
                avg(when(season == s, detrended)).over(full_window)
                for s in range(period)
            )
        )

    def centred_factor(name: str) -> Column:
        means = col(f"_{name}_means")
        annual_mean = reduce(operator.add, (means[s] for s in range(period))) / period
        return remove_component(get(means, season), annual_mean)

    return (
        panel.withColumn(
            "_index", floor(month_index(time) * period / MONTHLY).cast("int")
        )
        .withColumns(
            {
                f"{c}_trend": _centred_moving_average(values[c], window, period)
                for c in columns
            }
        )
        .withColumns({f"_{c}_means": season_means(c) for c in columns})
        .withColumns({f"{c}_factor": centred_factor(c) for c in columns})
        .withColumns(
            {
                f"{c}_sa": remove_component(values[c], col(f"{c}_factor"))
                for c in columns
            }
        )
        .drop("_index", *(f"_{c}_means" for c in columns))
    )


def seasonal_adjust(
    panel: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    period: int = MONTHLY,
    multiplicative: bool = False,
) -> DataFrame:
    """Replace each listed column with its adjusted series from `decompose`, keeping all rows."""
    decomposed_df = decompose(panel, keys, time, columns, period, multiplicative)
    return decomposed_df.withColumns(
        {name: col(f"{name}_sa") for name in columns}
    ).select(*panel.columns)


def compute_qs_statistic(panel: DataFrame, series: Series) -> DataFrame:
    """Run the QS seasonality test per monthly series: ``n_changes``, ``qs`` and ``p_value``.

    The statistic grows with positive autocorrelation of monthly changes at lags 12 and 24. Without
    seasonality it is approximately chi-squared with two degrees of freedom. Changes are detrended
    with a centred one-year mean so that a long business cycle is not mistaken for seasonality.
    The statistic is null if there are 24 or fewer changes, or if the changes are constant.
    """
    window = series.group.orderBy("_month")

    def lag_by_months(name: str, months: int) -> Column:
        return first(name).over(window.rangeBetween(-months, -months))

    change, n = col("_change"), count("_change")
    detrended_df = (
        panel.withColumn("_month", month_index(series.time))
        .withColumn("_value", finite_or_null(col(series.value)))
        .withColumn("_change", col("_value") - lag_by_months("_value", 1))
        .withColumn("_change", change - avg(change).over(window.rangeBetween(-6, 6)))
        .withColumns({f"_lag_{lag}": lag_by_months("_change", lag) for lag in (12, 24)})
    )
    acf_12, acf_24 = (
        try_divide(
            greatest(F.sum(change * col(name)), lit(0.0)), F.sum(change * change)
        )
        for name in ("_lag_12", "_lag_24")
    )
    qs = n * (n + 2) * (try_divide(acf_12**2, n - 12) + try_divide(acf_24**2, n - 24))
    is_testable = (n > 24) & (var_pop(change) >= MIN_VARIANCE)
    return (
        detrended_df.groupBy(*series.keys)
        .agg(n.alias("n_changes"), when(is_testable, qs * signum(acf_12)).alias("qs"))
        .withColumn("p_value", exp(-col("qs") / 2))
    )


def _valid_or_null(value: Column, multiplicative: bool) -> Column:
    return (
        when(value > 0, finite_or_null(value))
        if multiplicative
        else finite_or_null(value)
    )


def _centred_moving_average(value: Column, window: WindowSpec, period: int) -> Column:
    """Average over ``period`` + 1 calendar periods, giving the two endpoints half weight."""
    half = period // 2
    frame = window.rangeBetween(-half, half)
    endpoint_sum = F.lag(value, half).over(window) + lead(value, half).over(window)
    return when(
        count(value).over(frame) > period,
        (F.sum(value).over(frame) - endpoint_sum / 2) / period,
    )
