from unittest import mock

import pytest

import corpus_pipeline
from cyclefloor.workspace import release_freed_memory
from tests.llm.support import make_df
from tests.support import SimulatedCrash


def test_jvm_releases_freed_memory_on_request(spark):
    assert release_freed_memory(spark)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_releases_freed_memory_before_running(spark, tmp_path, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    with (
        mock.patch.object(
            corpus_pipeline, "release_freed_memory", side_effect=SimulatedCrash
        ),
        pytest.raises(SimulatedCrash),
    ):
        stage(spark, make_df(spark, []), str(tmp_path))
