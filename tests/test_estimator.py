"""Hand-computed and property-based tests for turning points, splines and floor estimation."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from cyclefloor import Series, estimate_floor, fit_floor, plans
from cyclefloor.operators.dating import find_turning_points
from cyclefloor.operators.episodes import cycle_ids, episode_ids, follows_peak
from cyclefloor.operators.floor import shifted_floor
from cyclefloor.operators.sequential import BLOCK_ROWS, Step, run_steps
from cyclefloor.operators.spline import interpolate_anchors
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import SCHEMAS
from tests.support import (
    THREE_PEAKS,
    assert_same_rows,
    column,
    parameters,
    quarter,
    make_quarterly_rows,
)

# Each case is (rates, expected peak positions, expected trough positions, expected floor).
HAND_COMPUTED_CASES = {
    "three anchors": (
        THREE_PEAKS,
        [1, 5, 9],
        [3, 7],
        [3.25, 3, 2.46875, 2.125, 1.96875, 2, 2.21875, 2.625, 3.21875, 4, 4.5, 5],
    ),
    "confirmed too late": (
        THREE_PEAKS[:-1],
        [1, 5],
        [3, 7],
        [3.25 - 0.25 * i for i in range(11)],
    ),
    "shortest with a peak": ([5, 3, 6, 7], [1], [], [3, 3, 3, 3]),
    "slides after confirmation": ([5, 3, 6, 2, 7, 8], [2], [], [5, 3, 6, 2, 6, 6]),
    "rising": ([1, 2, 3, 4, 5, 6], [1], [], [1, 2, 2, 2, 2, 2]),
    "falling": ([6, 5, 4, 3, 2, 1], [], [], [None] * 6),
    "constant": ([4.1] * 6, [1, 3], [2], [4.1] * 6),
    "one row": ([4], [], [], [None]),
}

rates_strategy = st.lists(
    st.integers(-50, 150).map(lambda tenths: tenths / 10), min_size=1, max_size=40
)


def create_panel_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["urate_quarterly"])


@pytest.fixture(scope="module")
def hand_worked(spark):
    rows = [
        row
        for name, case in HAND_COMPUTED_CASES.items()
        for row in make_quarterly_rows(name, case[0])
    ]
    return (
        estimate_floor(create_panel_df(spark, rows[::-1]), QUARTERLY_RATES)
        .orderBy("quarter")
        .collect()
    )


@pytest.mark.parametrize("name", HAND_COMPUTED_CASES)
def test_estimate_matches_hand_computed_values(hand_worked, name):
    _, peaks, troughs, floor = HAND_COMPUTED_CASES[name]
    rows = [row for row in hand_worked if row.country == name]
    assert [row.pos for row in rows if row.is_peak] == peaks
    assert [row.pos for row in rows if row.is_trough] == troughs
    assert [row.floor for row in rows] == approx(floor)


def test_turning_point_ends_its_episode_and_cycle(hand_worked):
    rows = [row for row in hand_worked if row.country == "three anchors"]
    assert [row.episode for row in rows] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [row.cycle for row in rows] == [0, 0, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3]
    assert [row.pace for row in rows[::2]] == [-2, 2, -2.5, 3, -2, 2.5]


def test_confirmation_threshold_is_inclusive():
    values = [9.0, 1.0, 3.0, 3.0]
    negated = [-value for value in values]
    assert find_turning_points(values, negated, 2.0) == [1]
    assert find_turning_points(values, negated, 2.000001) == []


def test_shifted_peaks_use_rates_at_shifted_positions(spark):
    shifted_df = shifted_floor(
        create_panel_df(spark, make_quarterly_rows("a", THREE_PEAKS)), QUARTERLY_RATES
    )
    columns = shifted_df.orderBy("quarter").toArrow().to_pydict()
    assert np.flatnonzero(columns["is_peak_lb"]).tolist() == [0, 4, 8]
    assert columns["episode_lb"] == [0, 1, 1, 1, 2, 3, 3, 3, 4, 5, 5, 5]
    assert columns["cycle_lb"] == [0, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3]
    assert columns["floor_lb"] == approx(
        [5, 3, 4.25, 4.0625, 4, 2, 4.25, 4.5625, 5, 4, 5.5, 5.75]
    )


def test_shifted_peaks_are_dropped_only_when_out_of_bounds(spark):
    panel_df = create_panel_df(spark, make_quarterly_rows("a", [5, 3, 6, 7]))
    shifts = {"_lost": -2, "_first": -1, "_last": 2, "_gone": 3}
    floors_df = fit_floor(panel_df, QUARTERLY_RATES, hard_bound=False, shifts=shifts)
    shifted_df = floors_df.select([f"floor{suffix}" for suffix in shifts])
    assert_same_rows(shifted_df, [(None, 5.0, 7.0, None)] * 4)


def test_row_flagged_as_peak_and_trough_gets_own_episode(spark):
    flags_df = spark.createDataFrame(
        [("a", quarter(i), flag, flag) for i, flag in enumerate([0, 1, 0])],
        "country string, quarter string, is_peak int, is_trough int",
    )
    result_df = flags_df.select(
        [
            build_column(QUARTERLY_RATES)
            for build_column in (episode_ids, cycle_ids, follows_peak)
        ]
    )
    assert_same_rows(result_df, [(0, 0, None), (1, 0, None), (2, 1, False)])


def test_start_filter_applies_after_differencing_and_before_row_numbering(
    spark, tables
):
    data_dir = tables(
        urate_quarterly=make_quarterly_rows("a", [50, 0, 11, *THREE_PEAKS]),
        country_parameters=[(1, "a", 1.0, quarter(3))],
    )
    rows = plans.estimate_floor(spark, data_dir).orderBy("quarter").collect()
    assert [row.pos for row in rows if row.is_peak] == [1, 5, 9]
    assert [row.urate_floor for row in rows] == approx(
        HAND_COMPUTED_CASES["three anchors"][3]
    )
    assert rows[0].pace == approx((-6 - 2) / 2)


def test_estimate_floor_supports_custom_panel_schema(spark):
    rows = [
        (shop, None, 2 * day, int(v))
        for shop in (1, 2)
        for day, v in enumerate(THREE_PEAKS)
    ]
    sales_df = spark.createDataFrame(
        [*rows, (1, None, 5, None)], "shop int, aisle string, day int, n int"
    )
    estimates_df = estimate_floor(
        sales_df,
        Series(("shop", "aisle"), "day", "n"),
        multiplier=when(col("shop") == 1, 1.0).otherwise(50.0),
        hard_bound=False,
    )
    first_shop_floor = column(estimates_df.filter("shop = 1"), "floor", order="day")
    assert first_shop_floor == approx(HAND_COMPUTED_CASES["three anchors"][3])
    assert column(estimates_df.filter("shop = 2"), "floor", order="day") == [None] * 12


def test_series_requires_key_columns():
    with pytest.raises(ValueError, match="keys"):
        Series((), "quarter", "urate")


@pytest.mark.parametrize("stacked", [False, True])
def test_steps_receive_complete_series_across_batches(spark, stacked):
    long_series_length = BLOCK_ROWS + 11
    panel_df = spark.range(2 * long_series_length).select(
        when(col("id") < long_series_length, -1)
        .otherwise(col("id") % 700)
        .alias("key"),
        col("id").cast("double").alias("time"),
    )
    series = Series(("key",), "time", "time")
    step = Step(
        lambda *args: (args[-1].cumsum(axis=0),), ["time"], {"total": "double"}, stacked
    )
    with_expected_df = panel_df.coalesce(1).withColumn(
        "truth", F.sum("time").over(series.so_far)
    )
    assert (
        run_steps(with_expected_df, series, step).filter("total = truth").count()
        == 2 * long_series_length
    )


def test_realtime_gap_has_no_lookahead(spark, tables):
    panel_rows = make_quarterly_rows("short", THREE_PEAKS) + make_quarterly_rows(
        "long", [*THREE_PEAKS, 40, 1, 30]
    )
    gaps_df = plans.realtime_gaps(
        spark,
        tables(
            urate_quarterly=panel_rows, country_parameters=parameters("short", "long")
        ),
    )
    rows = gaps_df.orderBy("country", "quarter").collect()
    long_rows, short_rows = rows[:12], rows[15:]
    assert [row.realtime_gap for row in long_rows] == [
        row.realtime_gap for row in short_rows
    ]
    assert short_rows[-1].gap_revision == 0


@given(rates_strategy, st.floats(0, 5))
def test_turning_points_are_strictly_increasing_and_exclude_boundaries(
    values, threshold
):
    positions = find_turning_points(values, [-value for value in values], threshold)
    assert positions == sorted(set(positions))
    assert all(1 <= position <= len(values) - 3 for position in positions)


@given(rates_strategy.filter(lambda values: len(values) >= 3), st.data())
def test_interpolation_matches_dense_spline_solution(values, data):
    anchors = np.array(
        sorted(data.draw(st.sets(st.integers(0, len(values) - 1), min_size=3)))
    )
    values, positions = np.array(values), np.arange(len(values))
    knots = (anchors[1:-2] + anchors[2:-1]) / 2
    basis = np.column_stack(
        [np.vander(positions, 3), np.maximum(positions[:, None] - knots, 0) ** 2]
    )
    expected = basis @ np.linalg.solve(basis[anchors], values[anchors])
    for is_extrapolated, anchor_pair in (
        (positions < anchors[0], anchors[:2]),
        (positions > anchors[-1], anchors[-2:]),
    ):
        expected[is_extrapolated] = np.polyval(
            np.polyfit(anchor_pair, values[anchor_pair], 1), positions[is_extrapolated]
        )

    curve = interpolate_anchors(values, anchors)
    assert curve == approx(expected, abs=1e-7)
    assert (curve[anchors] == values[anchors]).all()
