import pytest
from pytest import approx

from cyclefloor import plans
from cyclefloor.operators.measures import WIDE_SUFFIXES
from cyclefloor.plans.estimation.other_panels import MEASURES
from tests.support import THREE_PEAKS, assert_same_rows, column, parameters, quarter


@pytest.fixture
def data_dir(tables):
    """Create inputs where the youth rate and labour force are strictly decreasing and concave."""
    rows = [
        ("a", quarter(i), rate, 200.0 - i * i, 200.0 - i * i, None)
        for i, rate in enumerate(THREE_PEAKS)
    ]
    return tables(quarterly_measures=rows, country_parameters=parameters("a"))


def test_measure_without_turning_points_borrows_peaks_but_not_troughs(spark, data_dir):
    floors_df = plans.multi_measure_floor(spark, data_dir).filter(
        "measure = 'youth_urate'"
    )
    rows = floors_df.orderBy("quarter").collect()
    assert [i for i, row in enumerate(rows) if row.is_peak] == [1, 5, 9]
    assert {(row.is_trough, row.episode, row.borrowed) for row in rows} == {
        (0, 0, True)
    }
    assert [row.level_floor for row in rows[1:10]] == approx(
        [row.level for row in rows[1:10]]
    )
    assert [row.level_floor_lb for row in rows[:9]] == approx(
        [row.level for row in rows[:9]]
    )


def test_hard_bound_clamps_all_measures(spark, data_dir):
    def get_unclamped_measures(**options):
        floors_df = plans.multi_measure_floor(spark, data_dir, **options)
        return set(column(floors_df.filter("level_floor > level + 1e-9"), "measure"))

    assert get_unclamped_measures() == {"youth_urate"}
    assert get_unclamped_measures(hard_bound=True) == set()


def test_result_is_independent_of_measure_order(spark, data_dir):
    assert_same_rows(
        plans.multi_measure_floor(spark, data_dir, measures=MEASURES[::-1]),
        plans.multi_measure_floor(spark, data_dir),
    )


def test_raises_when_peak_source_is_not_in_measures(spark, data_dir):
    with pytest.raises(ValueError, match="one of the measures"):
        plans.multi_measure_floor(spark, data_dir, measures=["ln_nks"])


def test_unpivoted_wide_format_matches_long_format(spark, awkward_dir):
    unpivoted_rows = [
        (
            row.country,
            measure,
            row.quarter,
            *(row[measure + suffix] for suffix in WIDE_SUFFIXES.values()),
        )
        for row in plans.multi_measure_floor_wide(spark, awkward_dir).collect()
        for measure in MEASURES
        if row[measure] is not None
    ]
    assert_same_rows(unpivoted_rows, plans.multi_measure_floor(spark, awkward_dir))
