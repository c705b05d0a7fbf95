import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cyclefloor.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import make_df, kept_clashing_columns, with_conflicting_columns

N_RECORDS = 20_000


def collect_shard_moves(spark, old_weights, new_weights):
    moved_df = find_moved_records(
        spark.range(N_RECORDS), "id", old_weights, new_weights
    )
    return [(row.from_shard, row.to_shard) for row in moved_df.collect()]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = rendezvous_shard(col("id"), {3: 1.0, 7: 3.0, 8: 4.0})
    counts = dict(spark.range(N_RECORDS).groupBy(shard_col).count().collect())
    assert counts == pytest.approx({3: 2_500, 7: 7_500, 8: 10_000}, rel=0.06)


def test_adding_shard_moves_only_its_share_of_records(spark):
    moves = collect_shard_moves(
        spark, uniform_shard_weights(9), uniform_shard_weights(10)
    )
    assert {target for _, target in moves} == {9}
    assert len(moves) == pytest.approx(N_RECORDS / 10, rel=0.08)


def test_removing_or_downweighting_shard_moves_only_its_records(spark):
    for new_weights in ({0: 1, 2: 1, 3: 1}, uniform_shard_weights(4) | {1: 0.5}):
        assert {
            source
            for source, _ in collect_shard_moves(
                spark, uniform_shard_weights(4), new_weights
            )
        } == {1}


def test_null_and_duplicate_keys_get_contiguous_slots(spark):
    keys = [None, None, 5, 5, 5, *range(200)]
    records = with_conflicting_columns(
        make_df(spark, [(key, 9) for key in keys], "key long, shard int")
    )
    rows = assign_shards(records, "key", uniform_shard_weights(4)).collect()
    assert Counter(row.key for row in rows) == Counter(keys)
    assert all(map(kept_clashing_columns, rows))
    assert len({(row.key, row.shard) for row in rows}) == len(set(keys))
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_tie_breaking_on_duplicate_keys_is_independent_of_partitioning(spark):
    records = spark.range(200).withColumn("site", lit("everywhere"))
    original_rows, repartitioned_rows = (
        sorted(
            assign_shards(
                df, "site", uniform_shard_weights(5), tie_cols=["id"]
            ).collect()
        )
        for df in (records, records.repartition(7))
    )
    assert (
        original_rows == repartitioned_rows
        and len({row.shard for row in original_rows}) == 1
    )
    assert sorted(row.slot for row in original_rows) == list(range(200))


def test_assignment_is_independent_of_partitioning_and_integer_key_type(spark):
    long_key_df = spark.range(300)
    int_key_df = spark.range(300).selectExpr("int(id) AS id").repartition(7)
    long_result, int_result = (
        assign_shards(df, "id", uniform_shard_weights(5))
        for df in (long_key_df, int_key_df)
    )
    assert sorted(long_result.collect()) == sorted(int_result.collect())


def test_assignment_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    assigned_df = assign_shards(
        spark.range(5).filter("id < 0"), "id", uniform_shard_weights(2)
    )
    assigned_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
    assert assigned_df.collect() == []


def test_shards_round_trip_through_parquet(spark, out_dir):
    assigned_df = assign_shards(spark.range(50), "id", uniform_shard_weights(3))
    write_shards(assigned_df, out_dir)
    written_df = spark.read.parquet(out_dir).select(*assigned_df.columns)
    assert sorted(written_df.collect()) == sorted(assigned_df.collect())


@pytest.mark.parametrize(
    "weights", [{}, {0: 0.0}, {0: float("nan")}, {0: float("inf")}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)
