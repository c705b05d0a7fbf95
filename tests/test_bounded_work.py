"""Test that task sizes, broadcasts and shuffles stay bounded at scale without changing results.

The rows-per-task limit is set low so that small tables exercise the large-table code paths.
"""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cyclefloor import plans, streaming
from cyclefloor.plans.ingestion.history import merge_delivery
from cyclefloor.sources.inputs import SCHEMAS
from cyclefloor.sources.stored import StoredTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    THREE_PEAKS,
    assert_matches_reference,
    assert_same_rows,
    parameters,
    make_quarterly_rows,
    settings,
)
from tests.test_streaming import StreamingHarness, make_release_row

MAX_ROWS_PER_TASK = 200
OBSERVATION_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\(country#\d+, series_id#\d+, obs_day#"
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {"spark.cyclefloor.rowsPerTask": str(MAX_ROWS_PER_TASK)}):
        yield


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every stored or scratch table written during a test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def capture_plan_and_write(writer, *args, **kwargs):
        with lock:
            captured_plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def stream_feed(spark, tables, tmp_path):
    """Return a runner that verifies a streaming job on two overlapping edge-case deliveries."""

    def run(job):
        rows = make_edge_case_tables()["raw_observations"]
        first_delivery = rows[0::2]
        second_delivery = rows[1::2] + rows[0::6]
        data_dir = tables(
            **make_edge_case_tables()
            | {"raw_observations": first_delivery + second_delivery}
        )
        harness = StreamingHarness(spark, job, "raw_observations", data_dir, tmp_path)
        with settings(spark, {"spark.cyclefloor.rowsPerTask": str(len(rows) // 12)}):
            result_df = harness.deliver(first_delivery).deliver(second_delivery).run()
        assert assert_matches_reference(result_df, job.__name__, data_dir)
        return Path(harness.out_dir)

    return run


def test_release_deduplication_does_not_use_state_store(stream_feed):
    out_dir = stream_feed(streaming.stream_release_activity)
    assert not (out_dir / "checkpoint" / "state").exists()


def test_small_batch_distinguishes_duplicates_from_hash_collisions(
    spark, empty_dir, tmp_path
):
    harness = StreamingHarness(
        spark,
        streaming.stream_release_activity,
        "raw_observations",
        empty_dir,
        tmp_path,
    )
    null_value_row = make_release_row(0, None, 2018)
    # Deliberately corrupt: Spark's hashes skip nulls, so swapping date and value forces a collision.
    colliding_row = (*null_value_row[:2], None, null_value_row[2], null_value_row[4])
    counts = (
        harness.deliver([null_value_row])
        .deliver([null_value_row, colliding_row, colliding_row])
        .run()
    )
    assert_same_rows(counts, [("(unknown)", date(2018, 1, 1), 4, 2, 0, 1, 1)])


def test_phase_profiles_are_never_broadcast(spark, awkward_dir, written_plans):
    groups_df = plans.synchronous_groups(spark, awkward_dir)
    assert assert_matches_reference(groups_df, "synchronous_groups", awkward_dir)
    profile_plans = [plan for plan in written_plans if "profile#" in plan]
    assert profile_plans and "Broadcast" not in "".join(
        [*profile_plans, get_query_plan(groups_df)]
    )


def test_alerts_deduplicate_observations_without_extra_shuffle(
    stream_feed, written_plans
):
    stream_feed(streaming.stream_rise_alerts)
    assert written_plans and not OBSERVATION_SHUFFLE_PATTERN.search(
        "".join(written_plans)
    )


def test_large_set_of_replaced_keys_is_not_broadcast(spark, out_dir):
    schema = "name string, value int"
    table = StoredTable(spark, out_dir, schema, key=["name"])
    old_rows = [(str(i), 0) for i in range(100)] + [(None, 0)]
    new_rows = [(str(i), 1) for i in range(50)] + [(None, 1)]
    table.overwrite(spark.createDataFrame(old_rows, schema))
    table.replace(
        spark.createDataFrame(old_rows[:80] + new_rows, schema),
        spark.createDataFrame(new_rows, schema),
    )
    assert_same_rows(table.read(), new_rows + old_rows[80:])
    assert "Broadcast" not in get_query_plan(table.read())


def test_streaming_panel_deduplicates_observations_without_extra_shuffle(
    stream_feed, written_plans
):
    stream_feed(streaming.stream_quarterly_panel)
    assert written_plans and not OBSERVATION_SHUFFLE_PATTERN.search(
        "".join(written_plans)
    )


def test_merge_delivery_avoids_extra_shuffles_and_broadcasts(
    spark, awkward_dir, out_dir, written_plans
):
    observations = make_edge_case_tables()["raw_observations"]
    schema = SCHEMAS["raw_observations"]
    merge_delivery(spark.createDataFrame(observations[0::2], schema), out_dir)
    assert [plan.count("Exchange") for plan in written_plans] == [1]
    history_df = merge_delivery(
        spark.createDataFrame(observations[1::2], schema), out_dir
    )
    assert assert_matches_reference(history_df, "observation_history", awkward_dir)
    assert "Broadcast" not in "".join(written_plans)


@pytest.fixture
def many_countries(tables):
    """Create tables for 200 districts of 12 quarters each, all with the first as their parent."""
    names = [f"district {i}" for i in range(200)]
    panel = [row for name in names for row in make_quarterly_rows(name, THREE_PEAKS)]
    return tables(
        urate_quarterly=panel,
        quarterly_measures=[
            (*row, 2 * row[2], 1 + row[2], 9.0) for row in panel[:1200]
        ],
        country_parameters=parameters(*names),
        country_directory=[(name, names[0], None, 5) for name in names],
    )


def assert_balanced_partitions(spark, query, data_dir):
    """Assert that no partition holds over 25% of the rows and the result matches an unsplit run."""
    result_df = query(spark, data_dir)
    result_table = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert (
        result_table["task"].to_pandas().value_counts().max()
        <= result_table.num_rows / 4
    )
    with settings(spark, {"spark.cyclefloor.rowsPerTask": "1000000"}):
        assert_same_rows(result_table.drop_columns("task"), query(spark, data_dir))


def test_multi_measure_floor_wide_has_balanced_partitions(spark, many_countries):
    assert_balanced_partitions(spark, plans.multi_measure_floor_wide, many_countries)


def test_linear_floor_curve_has_balanced_partitions(spark, many_countries):
    assert_balanced_partitions(spark, plans.linear_floor_curve, many_countries)


def test_measure_gap_response_has_balanced_partitions(spark, many_countries):
    assert_balanced_partitions(spark, plans.measure_gap_response, many_countries)


def test_multi_measure_floor_has_balanced_partitions_after_one_shuffle(
    spark, many_countries
):
    assert_balanced_partitions(spark, plans.multi_measure_floor, many_countries)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        plan = get_query_plan(plans.multi_measure_floor(spark, many_countries))
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_vintage_selection_avoids_extra_shuffle(spark, awkward_dir):
    vintages_df = plans.vintage_gap_tables(spark, awkward_dir)
    assert not OBSERVATION_SHUFFLE_PATTERN.search(get_query_plan(vintages_df))
    assert assert_matches_reference(vintages_df, "vintage_gap_tables", awkward_dir)


def test_resampling_shuffles_observations_once(spark, awkward_dir):
    resampled_df = plans.resample_observations(spark, awkward_dir)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(country#\d+, series_id#",
                get_query_plan(resampled_df),
            )
        )
        == 1
    )
    assert assert_matches_reference(resampled_df, "resample_observations", awkward_dir)


def test_hierarchy_rollup_repartitions_ancestor_join_into_small_tasks(
    spark, many_countries
):
    rollup_df = plans.hierarchy_gap_rollup(spark, many_countries)
    partition_counts = re.findall(
        r"hashpartitioning\(node#\d+, (\d+)\), REPARTITION", get_query_plan(rollup_df)
    )
    assert (
        partition_counts
        and min(map(int, partition_counts))
        >= 200 * len(THREE_PEAKS) / MAX_ROWS_PER_TASK
    )
    assert assert_matches_reference(rollup_df, "hierarchy_gap_rollup", many_countries)
