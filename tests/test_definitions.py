"""Test that every batch query matches its SQL definition on the sample and edge-case tables."""

import pytest

from cyclefloor import plans
from cyclefloor.definitions import list_definition_names
from tests.support import assert_matches_reference, assert_same_rows

# The download job requires a running service, so it is checked in test_downloads.py.
QUERIES_WITH_DEFINITIONS = [
    n
    for n in plans.__all__
    if n in list_definition_names() and n != "fetch_series_payloads"
]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition_on_edge_case_tables(spark, awkward_dir, name):
    result_df = getattr(plans, name)(spark, awkward_dir)
    assert assert_matches_reference(result_df, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition_on_sample_tables(spark, sample_dir, name):
    assert_matches_reference(getattr(plans, name)(spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize(
    "wrong",
    [[], [("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("b", 1.0)], [("a",)]],
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [("a", 1.0)])
