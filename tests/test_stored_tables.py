from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from cyclefloor.sources.stored import (
    BUCKETS_SETTING,
    REPLACE,
    TIDY,
    WHOLE,
    StoredTable,
    list_commits,
)
from tests.support import assert_same_rows, settings

SCHEMA = "name string, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, out_dir):
    return StoredTable(spark, out_dir, SCHEMA, key=["name"], max_changes=3)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().collect() == [] and table.superseded() == []


def test_failed_write_preserves_existing_data(table, rows):
    table.overwrite(rows(("a", 1)))
    failing_df = rows(("a", 2), ("b", 3)).withColumn(
        "value", raise_error("stop").cast("int")
    )
    for write in (table.overwrite, lambda df: table.replace(df, df)):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_files_without_success_marker_are_ignored(table, rows, spark, out_dir):
    table.overwrite(rows(("a", 1)))
    no_marker_writer = rows(("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{out_dir}/v0000000001-whole-0000")
    assert_same_rows(table.read(), [("a", 1)])
    table.overwrite(rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_replace_upserts_and_deletes_all_rows_by_key(table, rows):
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    written_df = table.replace(
        rows(("a", 0), ("b", 0), ("d", 0)), rows(("a", 5), ("d", 6))
    )
    assert_same_rows(written_df, [("a", 5), ("d", 6)])
    table.append(rows(("b", 7)))
    assert_same_rows(table.read(), [("a", 5), ("b", 7), ("c", 4), ("d", 6)])
    assert_same_rows(table.read(before=1), [("a", 1), ("a", 2), ("b", 3), ("c", 4)])


def test_append_is_idempotent_per_version(table, rows):
    table.append(rows(("a", 1)), version=1)
    assert_same_rows(table.append(rows(("a", 2)), version=1), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])


def test_only_frequently_updated_partitions_are_compacted(table, rows, spark):
    table = replace(table, key=["name", "value"], year="value")
    table.overwrite(rows(("a", 2000), ("a", 1950), ("a", 1980)))
    for year in (2001, 2002, 2003):
        table.replace(rows(("a", year - 1), ("a", 1980)), rows(("a", year)))
    commits = list_commits(spark, table.path)
    assert [commit.kind for commit in commits] == [WHOLE, *[REPLACE] * 3, TIDY]
    assert_same_rows(
        spark.read.parquet(commits[-1].folder).select("value").dropna(), [(2003,)]
    )
    assert_same_rows(table.read(), [("a", 2003), ("a", 1950)])
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.replace(rows(), rows(), version=3), [("a", 2003)])
    assert table.superseded() == []

    table.replace(rows(("a", 2003)), rows())
    assert_same_rows(table.read(), [("a", 1950)])
    assert sorted(path[-3:] for path in table.superseded()) == ["198"] * 4 + ["200"] * 4


def test_read_prunes_partitions_for_bulk_update_with_one_historical_row(table, rows):
    table = replace(table, key=["name", "value"], year="value")
    names = [f"name {i}" for i in range(150)]
    table.overwrite(
        rows(*((name, year) for name in names for year in range(1950, 2030, 10)))
    )
    updates_df = rows(*((name, 2020) for name in names), (names[0], 1950))
    pruned_df = table.read(near=updates_df)
    assert_same_rows(pruned_df.intersect(updates_df), updates_df)
    decades = sorted(path.split("/")[-2][-3:] for path in pruned_df.inputFiles())
    assert decades == ["195", "202", "202"] and len(table.read().inputFiles()) == 16


def test_table_preserves_initial_bucket_count(table, rows, spark):
    table.overwrite(rows(*((str(i), 0) for i in range(20))))
    with settings(spark, {BUCKETS_SETTING: "5"}):
        table.replace(rows(("7", 0)), rows(("7", 1)))
        assert_same_rows(
            table.read(near=rows(("7", 0))).filter("name = '7'"), [("7", 1)]
        )
