"""Tests that compare analyses of a small series with manually calculated results.

The series has peaks of 3, 2 and 4 at rows 1, 5 and 9, so between them its floor is the parabola
``2 + (row - 5) / 8 + 3 (row - 5) ** 2 / 32``. Outside that range, the floor is linearly
extrapolated from the two nearest peaks, giving 3.25, 4.5 and 5.
"""

from datetime import UTC, date, datetime

import pytest

from cyclefloor import plans
from tests.support import (
    THREE_PEAKS,
    assert_same_rows,
    parameters,
    quarter,
    make_quarterly_rows,
)


@pytest.fixture
def run(spark, tables):
    default_inputs = {
        "urate_quarterly": make_quarterly_rows("a", THREE_PEAKS),
        "country_parameters": parameters("a"),
    }

    def run_query(query, **overrides):
        return query(spark, tables(**default_inputs | overrides)).drop("country")

    return run_query


def make_release_rows(rates, release_year, first_row=0):
    released_at = datetime(release_year, 6, 1, tzinfo=UTC)
    return [
        ("a", "s", f"{2000 + i // 4}-{3 * (i % 4) + 1:02d}-01", str(rate), released_at)
        for i, rate in enumerate(rates, first_row)
    ]


def test_recovery_times_reports_recovered_and_unrecovered_downturns(run):
    assert_same_rows(
        run(plans.recovery_times),
        [
            ("2000Q4", "2000Q2", 3.0, "2001Q2", True, 2),
            ("2001Q4", "2001Q2", 2.0, None, False, 4),
        ],
    )


def test_phase_survival_treats_ongoing_downturn_as_censored(run):
    assert_same_rows(
        run(plans.phase_survival),
        [("downturn", 2, 3, 2, 1, 2 / 3, 1 / 3), ("recovery", 2, 2, 2, 0, 1.0, 0.0)],
    )


def test_high_gap_spells_end_at_each_peak(run):
    assert_same_rows(
        run(plans.high_gap_spells),
        [
            ("2000Q1", "2000Q1", 1, 1.75, 1.75, False),
            ("2000Q3", "2001Q1", 3, 4.875, 10.4375, False),
            ("2001Q3", "2002Q1", 3, 5.375, 10.9375, False),
            ("2002Q3", "2002Q4", 2, 4.0, 6.5, True),
        ],
    )


def test_equidistant_announcement_matches_earlier_peak(run):
    announcements = [("a", "2000Q4", "peak", None), ("a", "2001Q3", "trough", None)]
    assert_same_rows(
        run(plans.dating_accuracy, announced_turns=announcements),
        [
            ("2000Q4", "peak", "2000Q2", -2, True),
            ("2001Q3", "trough", "2001Q4", 1, True),
        ],
    )


def test_deleting_last_quarter_retracts_last_peak(run):
    deletion = (1, "a", "2002Q4", None, "delete", datetime(2026, 1, 1, tzinfo=UTC))
    assert_same_rows(
        run(plans.turning_point_changes, panel_revisions=[deletion]),
        [("2002Q2", "peak", "retracted", "2001Q2")],
    )


def test_turning_point_is_reported_one_quarter_after_confirmation(run):
    kinds = {1: "peak", 3: "trough", 5: "peak", 7: "trough", 9: "peak"}
    expected = [(quarter(i), kind, quarter(i + 2), 2, 2) for i, kind in kinds.items()]
    assert_same_rows(run(plans.dating_delays), expected)


def test_parent_lead_lag_detects_lag_of_shifted_parent_series(run):
    rates = [*THREE_PEAKS, 6, 3, 1, 5, 9, 8, 4, 2, 2.5, 7, 10, 6]
    result_df = run(
        plans.parent_lead_lag,
        urate_quarterly=make_quarterly_rows("a", rates)
        + make_quarterly_rows("parent", [None, None, *rates]),
        country_parameters=parameters("a", "parent"),
        country_directory=[("a", "parent", None, None)],
    )
    assert_same_rows(result_df, [("parent", 2, 1.0, 24)])


def test_misplaced_decimal_point_is_flagged_as_outlier(run):
    observations = make_release_rows([5.0, 5.2, 4.8, 51.0, 5.1, 4.9, 5.0], 2010)
    assert_same_rows(
        run(plans.rate_outliers, raw_observations=observations),
        [("s", date(2000, 10, 1), 51.0, 5.0, 0.1)],
    )


def test_vintage_excludes_later_releases(run):
    observations = make_release_rows(THREE_PEAKS, 2012) + make_release_rows(
        [10.0], 2021, first_row=11
    )
    last_quarter_df = run(
        plans.vintage_gap_tables, raw_observations=observations
    ).filter("quarter = '2002Q4'")
    assert_same_rows(
        last_quarter_df.select("vintage", "urate", "urate_ceiling", "urate_gap"),
        [(2015, 9.0, 5.0, 4.0), (2020, 9.0, 5.0, 4.0), (2025, 10.0, 5.0, 5.0)],
    )


def test_reconciliation_reports_constant_offset_between_feed_and_panel(run):
    observations = make_release_rows([rate + 0.5 for rate in [*THREE_PEAKS, 1]], 2010)
    assert_same_rows(
        run(plans.source_reconciliation, raw_observations=observations),
        [("feed", 12, 1, 0.5, 0.5, 1.0)],
    )


def test_splicing_removes_level_shift_from_new_series(run):
    new_series_rows = [
        ("a", "t", *row[2:])
        for row in make_release_rows([9.0, 12.0], 2010, first_row=1)
    ]
    assert_same_rows(
        run(
            plans.splice_feed_series,
            raw_observations=make_release_rows([4.0, 5.0], 2010) + new_series_rows,
        ),
        [
            ("2000Q1", 1, 0, 4.0, None, 8.0),
            ("2000Q2", 2, 1, 7.0, 1.0, 9.0),
            ("2000Q3", 1, 1, 12.0, 3.0, 12.0),
        ],
    )
