from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error

from cyclefloor.errors import InputError
from cyclefloor.sources.published import PublishedTable, publish
from tests.awkward import EDGE_CASE_NAMES
from tests.support import SimulatedCrash


def read_with_external_readers(spark, path):
    spark_ids = sorted(row.id for row in spark.read.parquet(path).collect())
    assert spark_ids == sorted(pd.read_parquet(path).id)
    return spark_ids


def test_publish_exposes_latest_version_and_archives_previous(spark, out_dir):
    initial_df = publish(spark.range(3), out_dir)
    publish(initial_df.filter("id > 0"), out_dir)
    assert read_with_external_readers(spark, out_dir) == [1, 2]
    (archived_path,) = Path(out_dir).parent.glob(".versions/*/*")
    assert len(pd.read_parquet(archived_path)) == 3


def test_failed_write_preserves_table_and_removes_staging_files(spark, out_dir):
    publish(spark.range(2), out_dir)
    with pytest.raises(Exception, match="stop"):
        publish(
            spark.range(5).select(raise_error("stop").cast("long").alias("id")), out_dir
        )
    assert read_with_external_readers(spark, out_dir) == [0, 1]
    assert not list(Path(out_dir).parent.glob(".versions/*/*"))


@pytest.mark.parametrize(
    ("n_renames", "expected"), [(0, [0]), (1, [0, 1]), (2, [0, 1])]
)
def test_restart_completes_interrupted_promotion(spark, out_dir, n_renames, expected):
    publish(spark.range(1), out_dir)
    original_rename = PublishedTable._rename
    allowed_renames = iter(range(n_renames))

    def rename_or_fail(self, source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_rename(self, source, target)

    with mock.patch.object(PublishedTable, "_rename", rename_or_fail), pytest.raises(
        SimulatedCrash
    ):
        publish(spark.range(2), out_dir)
    assert PublishedTable(spark, out_dir).exists()
    assert read_with_external_readers(spark, out_dir) == expected


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(InputError, match="no job of this package"):
        publish(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_csv_round_trip_preserves_names_nulls_infinities_and_precision(spark, out_dir):
    doubles = [
        None,
        float("inf"),
        float("-inf"),
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
    ]
    input_rows = [
        (name, doubles[i % 6]) for i, name in enumerate([*EDGE_CASE_NAMES, None])
    ]
    published_df = publish(
        spark.createDataFrame(input_rows, "name string, ratio double"), out_dir, "csv"
    )
    assert sorted(map(tuple, published_df.collect()), key=repr) == sorted(
        input_rows, key=repr
    )
    text = "".join(path.read_text() for path in Path(out_dir).glob("*.csv"))
    assert text.startswith("name,ratio\n") and ",inf\n" in text and ",-inf\n" in text
