"""Tests that streaming and batch results match regardless of batching, duplicates and restarts."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cyclefloor import Inputs, streaming
from cyclefloor.errors import InputError
from cyclefloor.operators.gap_table import GAP_TABLE_SCHEMA
from cyclefloor.sources.published import publish
from cyclefloor.sources.stored import list_commits
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    read_stored,
    stop_before_writing,
    write_rows,
)


class StreamingHarness:
    """Write input files and run a streaming job that processes one file per micro-batch."""

    def __init__(self, spark, job, table, data_dir, folder):
        self.table = table
        self.folder = folder / "inbox"
        self.out_dir = str(folder / "out")
        self.n_deliveries = 0
        inputs = Inputs(spark, data_dir, **{table: str(self.folder)})
        self.run = lambda: job(
            spark, inputs, self.out_dir, pace=streaming.Pace(files_per_batch=1)
        )

    def deliver(self, rows):
        self.n_deliveries += 1
        write_rows(
            self.folder / f"delivery-{self.n_deliveries}.parquet", self.table, rows
        )
        return self


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Return a function that streams an edge-case table in three micro-batches.

    The second batch crashes before a write, and the job is then restarted.
    """

    def run(job, source_table, failing_sink):
        harness = StreamingHarness(spark, job, source_table, awkward_dir, tmp_path)
        rows = make_edge_case_tables()[source_table]
        harness.deliver(rows[0::3]).deliver(rows[1::3])
        with stop_before_writing(failing_sink, version=2), pytest.raises(
            StreamingQueryException
        ):
            harness.run()
        assert assert_matches_reference(
            harness.deliver(rows[2::3]).run(), job.__name__, awkward_dir
        )
        return harness.out_dir

    return run


def make_release_row(month_index, value, release_year):
    obs_date = f"{2000 + month_index // 12}-{month_index % 12 + 1:02d}-01"
    return "a", "s", obs_date, value, datetime(release_year, 1, 1, tzinfo=UTC)


def test_panel_and_quarantine_recover_after_crash(spark, awkward_dir, run_with_a_stop):
    out_dir = run_with_a_stop(
        streaming.stream_quarterly_panel, "raw_observations", "urate_quarterly"
    )
    statuses = run_reference_query("clean_observations", awkward_dir)[
        "status"
    ].to_pylist()
    assert_same_rows(
        read_stored(spark, f"{out_dir}/quarantine").select("reason"),
        [(status,) for status in statuses if status.startswith("bad")],
    )


def test_alerts_recover_after_crash(run_with_a_stop):
    run_with_a_stop(streaming.stream_rise_alerts, "raw_observations", "alerts")


def test_weekly_counts_recover_after_crash(run_with_a_stop):
    run_with_a_stop(streaming.stream_release_activity, "raw_observations", "activity")


def test_change_log_replay_reproduces_final_turning_points(
    spark, awkward_dir, run_with_a_stop
):
    out_dir = run_with_a_stop(
        streaming.stream_turning_points, "panel_revisions", "change_log"
    )
    initial_rows = run_reference_query("turning_points", awkward_dir).to_pylist()
    points = {
        (row["country"], row["quarter"]): tuple(row.values()) for row in initial_rows
    }
    for entry in (
        read_stored(spark, f"{out_dir}/change_log").orderBy("version").collect()
    ):
        previous = points.pop(entry[:2], None)
        assert (previous is None) == (entry.change == "added")
        assert (previous == entry[:5]) == (entry.change == "retracted")
        if entry.change != "retracted":
            points[entry[:2]] = entry[:5]
    assert_same_rows(
        points.values(), run_reference_query("stream_turning_points", awkward_dir)
    )


def test_late_arriving_older_release_does_not_restore_deleted_quarter(
    spark, empty_dir, tmp_path
):
    harness = StreamingHarness(
        spark, streaming.stream_quarterly_panel, "raw_observations", empty_dir, tmp_path
    )
    harness.deliver(
        [make_release_row(0, "4.0", 2010), make_release_row(3, "5.0", 2010)]
    ).run()
    harness.deliver([make_release_row(0, ".", 2012)]).deliver(
        [make_release_row(3, "junk", 2013)]
    ).run()
    assert_same_rows(
        harness.deliver([make_release_row(0, "9.0", 2011)]).run(),
        [("a", "2000Q2", 1, 5.0)],
    )


def test_revision_retracts_alert_two_calendar_years_later(spark, empty_dir, tmp_path):
    harness = StreamingHarness(
        spark, streaming.stream_rise_alerts, "raw_observations", empty_dir, tmp_path
    )
    december_dip_rows = [
        make_release_row(month, "2.0" if month == 11 else "5.0", 2010)
        for month in range(40)
    ]
    alerts = harness.deliver(december_dip_rows).run().collect()
    assert max(alert.month_start for alert in alerts) == date(2002, 2, 1)
    assert harness.deliver([make_release_row(11, "5.0", 2011)]).run().collect() == []


def test_stale_and_duplicate_downloads_are_not_republished(
    spark, awkward_dir, tmp_path
):
    harness = StreamingHarness(
        spark, streaming.stream_gap_refresh, "series_payloads", awkward_dir, tmp_path
    )
    payloads = make_edge_case_tables()["series_payloads"]
    harness.deliver(payloads).run()
    assert_matches_reference(
        harness.deliver(payloads[::2]).run(), "stream_gap_refresh", awkward_dir
    )
    last_commit = list_commits(spark, f"{harness.out_dir}/state/gaps")[-1]
    assert last_commit.version == 2
    assert spark.read.schema(GAP_TABLE_SCHEMA).parquet(last_commit.folder).isEmpty()


def test_stream_rejects_existing_output_without_checkpoint(spark, empty_dir, tmp_path):
    harness = StreamingHarness(
        spark, streaming.stream_gap_refresh, "series_payloads", empty_dir, tmp_path
    )
    publish(spark.range(1), f"{harness.out_dir}/gap_table")
    with pytest.raises(InputError, match="no checkpoint"):
        harness.deliver([]).run()
