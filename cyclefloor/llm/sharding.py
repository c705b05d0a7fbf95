"""Rendezvous hashing of records over weighted shards, in built-in functions only.

Every shard draws a score for every key from a hash of the two, and the highest score takes the
record. A score does not depend on the other shards. So a new shard takes records only into itself,
a retired one gives up only its own, and a change of weight moves records only to or from that
shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from cyclefloor.llm.frames import add_group_row_number

SLICES_PER_SHARD = 1024


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Shards ``0 .. n_shards - 1`` with the same weight."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key``; each wins with a probability in proportion to its weight.

    ``ln(u) / weight`` for a uniform ``u`` is minus an exponential variate of rate ``weight``, and
    of such variates each is the least in proportion to its rate. Keys are hashed as text, so a key
    keeps its shard when its column is widened. Null is a key like any other.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be shards, and their weights must be positive and finite"
        )
    shards = array(
        *(
            struct(lit(shard).alias("id"), lit(float(weight)).alias("weight"))
            for shard, weight in weights.items()
        )
    )

    def winner(key_hash: Column) -> Column:
        def bid(shard: Column) -> Column:
            draw = (
                shiftrightunsigned(xxhash64(key_hash, shard["id"]), 12) + 0.5
            ) / 2.0**52
            return struct(
                (log(draw) / shard["weight"]).alias("score"), shard["id"].alias("id")
            )

        return array_max(transform(shards, bid))["id"]

    return transform(array(xxhash64(key.cast("string"))), winner)[0]


def assign_shards(
    records: DataFrame,
    key_col: str,
    weights: Mapping[int, float],
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """``records`` with their ``shard``, and their ``slot`` there, gapless from 0.

    Slots follow a hash of the key, so a shard is shuffled the same way in every run. Records with
    equal keys, null ones too, share a shard and get neighbouring slots. If a key can be very
    common, name ``tie_cols`` that tell its records apart: they are then scattered over the shard,
    and numbered in parallel. Other columns are kept, but for any named ``shard`` or ``slot``, which
    are replaced. No rows give no rows.
    """
    key = col(key_col).cast("string")
    sharded = records.withColumn("shard", rendezvous_shard(key, weights))
    return add_group_row_number(
        sharded, "shard", [key, *tie_cols], "slot", SLICES_PER_SHARD
    )


def find_moved_records(
    records: DataFrame,
    key_col: str,
    before: Mapping[int, float],
    after: Mapping[int, float],
) -> DataFrame:
    """The records that other shards or weights would move, with ``from_shard`` and ``to_shard``."""
    key = col(key_col)
    moves = {
        "from_shard": rendezvous_shard(key, before),
        "to_shard": rendezvous_shard(key, after),
    }
    return records.withColumns(moves).filter(col("from_shard") != col("to_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` rows to a new ``path``: a folder per shard, its files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
