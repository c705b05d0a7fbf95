from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from cyclefloor import plans
from cyclefloor.plans.ingestion.history import merge_delivery
from cyclefloor.sources.inputs import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    read_stored,
)


def make_timestamp(day):
    return datetime(2020, 2, day, tzinfo=UTC)


@pytest.mark.parametrize("job", [plans.clean_observations, plans.feed_gap_table])
def test_malformed_rows_are_quarantined_with_raw_values(spark, tables, out_dir, job):
    # Deliberately malformed rows.
    bad_date = ("a", "s", "2020-13-01", " 4", make_timestamp(1))
    bad_value = ("a", "s", "2020-01-01", "4,5", make_timestamp(1))
    valid_rows = [
        ("a", "s", "2020-01-01", value, make_timestamp(1))
        for value in ("4.5", ".", None)
    ]
    job(
        spark,
        tables(raw_observations=[bad_date, bad_value, bad_value, *valid_rows]),
        out_dir,
    )
    assert_same_rows(
        read_stored(spark, f"{out_dir}/quarantine/observations"),
        [(*bad_date, "bad_date"), (*bad_value, "bad_value"), (*bad_value, "bad_value")],
    )


def test_releases_are_ordered_by_microsecond_timestamp_before_rate(spark, tables):
    latest_ts = datetime(9999, 12, 30, tzinfo=UTC)
    releases = [
        ("999999999.999999999", latest_ts - timedelta(microseconds=1)),
        ("-999999999.999999999", latest_ts),
        ("-999999999.999999998", latest_ts),
        (".", latest_ts),
    ]
    data_dir = tables(
        raw_observations=[("a", "s", "2020-01-01", *row) for row in releases]
    )
    assert plans.resample_observations(spark, data_dir).first().urate == -1e9
    assert plans.release_revision_stats(spark, data_dir).first().mean_revision == -2e9


def test_late_arriving_release_turns_repeated_value_into_new_version(spark, out_dir):
    def merge_releases(*releases):
        rows = [
            ("a", "s", "2020-01-01", value, make_timestamp(day))
            for day, value in releases
        ]
        return merge_delivery(
            spark.createDataFrame(rows, SCHEMAS["raw_observations"]), out_dir
        )

    key = ("a", "s", date(2020, 1, 1))
    assert_same_rows(
        merge_releases((1, "5.1"), (3, "5.10")),
        [(*key, 1, 5.1, make_timestamp(1), None)],
    )
    assert_same_rows(
        merge_releases((2, ".")),
        [
            (*key, 1, 5.1, make_timestamp(1), make_timestamp(2)),
            (*key, 2, None, make_timestamp(2), make_timestamp(3)),
            (*key, 3, 5.1, make_timestamp(3), None),
        ],
    )


def test_history_merge_is_order_independent_and_idempotent(spark, awkward_dir, out_dir):
    feed_rows = make_edge_case_tables()["raw_observations"]
    for batch_index in (2, 0, 1, 0):
        batch_df = spark.createDataFrame(
            feed_rows[batch_index::3], SCHEMAS["raw_observations"]
        )
        history_df = merge_delivery(batch_df, out_dir)
    assert_matches_reference(history_df, "observation_history", awkward_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_sample_dir"])
def test_approximate_feed_profile_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    country_groups = (
        run_reference_query("clean_observations", data_dir)
        .to_pandas()
        .groupby("country")
    )
    profile = plans.feed_profile_approx(spark, data_dir).collect()
    assert len(profile) == country_groups.ngroups
    for row in profile:
        country_pdf = country_groups.get_group(row.country)
        valid_pdf = country_pdf[country_pdf.status == "ok"]
        n_missing = (country_pdf.status == "missing").sum()
        assert row[1:5] == (
            len(country_pdf),
            len(valid_pdf),
            n_missing,
            len(country_pdf) - len(valid_pdf) - n_missing,
        )
        n_distinct = len(valid_pdf.drop_duplicates(["series_id", "obs_day"]))
        assert abs(row.n_observations - n_distinct) <= 0.03 * n_distinct
        for quantile_level, rate in ((0.5, row.median_rate), (0.99, row.p99_rate)):
            if valid_pdf.empty:
                assert rate is None
            else:
                assert np.mean(valid_pdf.urate < rate) <= quantile_level + 0.002
                assert np.mean(valid_pdf.urate <= rate) >= quantile_level - 0.002
