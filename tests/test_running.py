"""Tests for the CLI and the shared working directory."""

import json
from unittest import mock

import pytest

from cyclefloor import cli, plans
from cyclefloor.sources.filesystem import glob_paths
from cyclefloor.workspace import (
    materialize,
    scratch_table,
    get_shared_folder,
    run_concurrently,
)
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    parameters,
    read_stored,
)


def test_cli_saves_query_result(spark, sample_dir, out_dir):
    cli.main(["panel_coverage", sample_dir, "--save", out_dir])
    assert_matches_reference(read_stored(spark, out_dir), "panel_coverage", sample_dir)


def test_cli_passes_options_to_job(spark, sample_dir, out_dir):
    options = "--measures youth_urate,ln_nks --reference-measure youth_urate --shift 2"
    options += " --no-hard-bound"
    cli.main(["measure_gap_response", sample_dir, "--out", out_dir, *options.split()])
    kwargs = {
        "measures": ["youth_urate", "ln_nks"],
        "reference_measure": "youth_urate",
        "shift": 2,
    }
    assert_same_rows(
        read_stored(spark, f"{out_dir}/measure_floors"),
        plans.multi_measure_floor(spark, sample_dir, hard_bound=False, **kwargs),
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["panel_coverage", "--strict"], "takes no strict"),
        (["fetch_series_payloads"], "needs --service-url"),
    ],
)
def test_cli_reports_invalid_arguments(
    spark, awkward_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, awkward_dir])
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_get_shared_folder_uses_session_config():
    session = make_session("yarn", "hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master, None))


def test_materialized_dataframe_reads_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch_table(spark.range(5), "numbers") as scratch_df:
        assert scratch_df.count() == 5
        path = scratch_df.inputFiles()[0]
        assert glob_paths(spark, path)
    assert not glob_paths(spark, path) and glob_paths(spark, get_shared_folder(spark))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
