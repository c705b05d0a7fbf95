from datetime import date

import numpy as np
import pytest
from pytest import approx

from cyclefloor import plans
from cyclefloor.operators.airline import AirlineModel, seasonal_component
from cyclefloor.operators.seasonal import QUARTERLY, seasonal_adjust
from tests.support import column

MONTHS = np.arange(300)
SEASONAL_PATTERN = np.resize(
    [0.6, 0.4, 0.2, 0, -0.2, -0.4, -0.6, -0.2, 0, 0, -0.2, 0.4], len(MONTHS)
)
LINEAR_TREND = 5 + 0.01 * MONTHS
_noise = np.random.default_rng(5).normal(size=(2, len(MONTHS)))
STOCHASTIC_TREND = (
    8 + 3 * np.sin(MONTHS / 25) + 0.08 * _noise[0].cumsum() + 0.04 * _noise[1]
)
TREND_WITH_SHOCKS = STOCHASTIC_TREND + 4 * (MONTHS > 150) + 3 * (MONTHS == 77)

# Each case is (observed series, true series without the seasonal component).
KNOWN_SEASONALITY_CASES = {
    "fixed": (STOCHASTIC_TREND + SEASONAL_PATTERN, STOCHASTIC_TREND),
    "evolving": (
        STOCHASTIC_TREND + SEASONAL_PATTERN * (0.2 + MONTHS / 150),
        STOCHASTIC_TREND,
    ),
    "proportional": (STOCHASTIC_TREND * (1 + SEASONAL_PATTERN / 4), STOCHASTIC_TREND),
    "shocked": (TREND_WITH_SHOCKS + SEASONAL_PATTERN, TREND_WITH_SHOCKS),
    "holes": (
        np.where(MONTHS % 17 == 5, np.nan, STOCHASTIC_TREND + SEASONAL_PATTERN),
        STOCHASTIC_TREND,
    ),
    "long break": (
        np.where(abs(MONTHS - 150) < 40, np.nan, STOCHASTIC_TREND + SEASONAL_PATTERN),
        STOCHASTIC_TREND,
    ),
    "ten-year break": (
        np.where(MONTHS // 120 == 1, np.nan, STOCHASTIC_TREND + SEASONAL_PATTERN),
        STOCHASTIC_TREND,
    ),
    "negative": (STOCHASTIC_TREND - 9 + SEASONAL_PATTERN, STOCHASTIC_TREND - 9),
}
EXACT_CASES = {
    "line": (LINEAR_TREND + SEASONAL_PATTERN, LINEAR_TREND),
    "constant": (0 * LINEAR_TREND + 4, 0 * LINEAR_TREND + 4),
}
UNADJUSTABLE_CASES = {
    "short": (LINEAR_TREND[:35],),
    "never in March": (np.where(MONTHS % 12 == 2, np.inf, LINEAR_TREND),),
}


def monthly(country, values):
    return [
        (country, date(2000 + i // 12, i % 12 + 1, 1), float(value), None)
        for i, value in enumerate(values)
    ]


def run_seasonal_adjustment(query, spark, tables, cases):
    rows = [row for name, case in cases.items() for row in monthly(name, case[0])]
    result = (
        query(spark, tables(monthly_unadjusted=rows))
        .toPandas()
        .sort_values("month_start")
    )
    assert len(result) == len(rows) and result.youth_urate_sa.isna().all()
    return {
        name: group.urate_sa.to_numpy(float)
        for name, group in result.groupby("country")
    }


def error(estimate, expected):
    return np.sqrt(np.nanmean((estimate - expected) ** 2))


def test_additive_adjustment_recovers_linear_trend(spark, tables):
    adjusted = run_seasonal_adjustment(
        plans.seasonal_adjust_additive, spark, tables, EXACT_CASES
    )
    assert adjusted["line"] == approx(LINEAR_TREND)


def test_quarterly_series_are_adjusted_in_place(spark):
    rows = [
        (
            "a",
            date(2000 + i // 4, 3 * (i % 4) + 1, 1),
            10 + 0.5 * i + [2, -1, -3, 2][i % 4],
        )
        for i in range(16)
    ]
    panel_df = spark.createDataFrame(rows, "name string, start date, level double")
    adjusted_df = seasonal_adjust(
        panel_df, ["name"], "start", ["level"], period=QUARTERLY
    )
    assert adjusted_df.columns == panel_df.columns
    assert column(adjusted_df, "level", order="start") == approx(
        [10 + 0.5 * i for i in range(16)]
    )


def test_multiplicative_factors_have_unit_mean_and_are_scale_invariant(spark, tables):
    observed = KNOWN_SEASONALITY_CASES["proportional"][0]
    data_dir = tables(
        monthly_unadjusted=monthly("a", observed) + monthly("b", 7 * observed)
    )
    components_df = plans.seasonal_adjust_multiplicative(
        spark, data_dir, columns=["urate"]
    )
    factors = [
        row.factor for row in components_df.orderBy("month_start", "country").collect()
    ]
    assert factors[0::2] == approx(factors[1::2])
    assert np.mean(factors) == approx(1)


def test_model_based_adjustment_recovers_known_series(spark, tables):
    cases = KNOWN_SEASONALITY_CASES | EXACT_CASES | UNADJUSTABLE_CASES
    adjusted = run_seasonal_adjustment(
        plans.seasonal_adjust_model_based, spark, tables, cases
    )
    for name, (observed, expected) in KNOWN_SEASONALITY_CASES.items():
        assert error(adjusted[name], expected) < 0.15 * error(observed, expected), name
        assert (np.isnan(adjusted[name]) == np.isnan(observed)).all(), name
    for name, (_, expected) in EXACT_CASES.items():
        assert adjusted[name] == approx(expected, abs=1e-5), name
    for name in UNADJUSTABLE_CASES:
        assert np.isnan(adjusted[name]).all(), name

    additive_adjusted = run_seasonal_adjustment(
        plans.seasonal_adjust_additive, spark, tables, KNOWN_SEASONALITY_CASES
    )
    for name in ("evolving", "proportional"):
        assert (
            error(adjusted[name], STOCHASTIC_TREND)
            < error(additive_adjusted[name], STOCHASTIC_TREND) / 3
        ), name


@pytest.mark.parametrize(
    "model", [AirlineModel(0.4, 0.6, 1.0), AirlineModel(-0.5, 0.95, 1.0)]
)
def test_seasonal_component_ignores_missing_values_and_level_shifts(model):
    observed = STOCHASTIC_TREND + SEASONAL_PATTERN
    perturbed = observed + 50 * (MONTHS == 40) - 20 * (MONTHS >= 200)
    missing_indices = np.array([40])
    shift_indices = np.array([200])
    assert seasonal_component(
        perturbed, missing_indices, shift_indices, model
    ) == approx(
        seasonal_component(observed, missing_indices, shift_indices, model), abs=1e-6
    )


def test_detects_residual_seasonality_when_adjustment_underfits(spark, tables):
    cases = {name: KNOWN_SEASONALITY_CASES[name][0] for name in ("evolving", "holes")}
    cases |= {
        "unseasonal": STOCHASTIC_TREND,
        "line": LINEAR_TREND,
        "short": STOCHASTIC_TREND[:25],
    }
    rows = [row for name, values in cases.items() for row in monthly(name, values)]
    result = plans.residual_seasonality(
        spark, tables(monthly_unadjusted=rows)
    ).collect()
    diagnostics = {(row.country, row.method): row for row in result}
    assert len(diagnostics) == 4 * len(cases)
    assert [diagnostics[name, "unadjusted"].seasonal for name in cases] == [
        True,
        True,
        False,
        None,
        None,
    ]
    assert (
        diagnostics["evolving", "additive"].seasonal
        and not diagnostics["evolving", "model_based"].seasonal
    )

    diffs = np.diff(cases["holes"])
    diffs -= [np.nanmean(diffs[max(i - 6, 0) : i + 7]) for i in range(len(diffs))]
    n = np.isfinite(diffs).sum()
    terms = [np.nansum(diffs[lag:] * diffs[:-lag]) ** 2 / (n - lag) for lag in (12, 24)]
    qs = n * (n + 2) * sum(terms) / np.nansum(diffs**2) ** 2
    assert diagnostics["holes", "unadjusted"][2:4] == approx((n, qs))
