import csv
import json
from pathlib import Path

import pandas as pd
import pytest

from cyclefloor import Inputs, plans
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    parameters,
    quarter,
    make_quarterly_rows,
    read_stored,
)


def test_prepare_series_quarantines_excluded_countries(spark, tables, out_dir):
    data_dir = tables(
        urate_quarterly=[
            row for name in "abc" for row in make_quarterly_rows(name, [1, 2])
        ],
        country_parameters=[(1, "a", 1.0, None), (2, "b", 1.0, "soon")],
    )
    assert plans.prepare_series(spark, data_dir, out_dir).count() == 2
    assert_same_rows(
        read_stored(spark, f"{out_dir}/quarantine/countries"),
        [("b", "bad_bound"), ("c", "no_parameters")],
    )


@pytest.fixture
def deliveries(spark, awkward_dir, tables):
    """Split the edge-case revisions into two batches, separating conflicts for the same quarter."""
    revisions = sorted(
        make_edge_case_tables()["panel_revisions"], key=lambda row: str(row[1:3])
    )
    batch_dirs = [tables(panel_revisions=revisions[start::2]) for start in (0, 1)]
    paths = [f"{batch_dir}/panel_revisions.parquet" for batch_dir in batch_dirs]
    return [Inputs(spark, awkward_dir, panel_revisions=path) for path in paths]
