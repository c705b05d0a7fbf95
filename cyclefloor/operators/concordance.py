"""Compare the cycle phases of sibling economies (a family with the same ``parent_country``).

A self-join of quarterly rows would shuffle every pair once per quarter and put a large family in
one task. Instead, each economy is one row, each family is split into blocks of bounded size, and
each task compares two blocks by matrix multiplication and emits only the results.

Profiles are about 100 times smaller on disk than in memory, so Spark would auto-broadcast far more
of them than fit in driver memory. Every join with them needs an explicit join strategy hint.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cyclefloor.functions.statistics import MIN_VARIANCE
from cyclefloor.operators.graph import label_components
from cyclefloor.operators.spreading import group_without_coalescing
from cyclefloor.workspace import materialize

BLOCK_SIZE = 512
MIN_COMMON_QUARTERS = 20
# Two economies are linked if they share a phase in at least four quarters out of five.
LINK_SAME, LINK_COMMON = 4, 5
# Below this fraction of the mean square, a one-pass variance suffers catastrophic cancellation.
CANCELLATION_TOLERANCE = 1e-4


def build_phase_profiles(df: DataFrame) -> DataFrame:
    """Collect each country's ``period``, ``downturn`` and optional ``gap`` into a ``profile``.

    Rows with a null phase are excluded, so a profile may be empty.
    """
    entry = when(isnotnull("downturn"), struct(*df.drop("country").columns))
    return df.groupBy("country").agg(collect_list(entry).alias("profile"))


def compare_siblings(
    profiles: DataFrame, families: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute phase concordance and gap correlation for sibling pairs with enough common quarters.

    ``families`` maps each ``country`` to its ``parent_country``.
    """
    schema = (
        "country_a string, country_b string, parent_country string, n_common bigint, "
        "n_same bigint, concordance double, gap_correlation double"
    )
    return _group_by_block_pair(profiles, families, block_size).applyInArrow(
        _compute_pair_stats, schema
    )


def link_siblings(
    profiles: DataFrame, families: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return sibling links as a condensed edge list that grows with members rather than pairs.

    The ``(country, joined_to)`` edges have the same connected components as the full link graph.
    Summing a country's ``n_links`` gives the number of siblings it is linked to.
    """
    schema = "country string, joined_to string, n_links bigint"
    return _group_by_block_pair(profiles, families, block_size).applyInArrow(
        _condense_links, schema
    )


def are_profiles_linked(left: Column, right: Column) -> Column:
    """Check whether two profiles are linked. Use when there are too few pairs to need tiling."""
    n_common = size(array_intersect(left["period"], right["period"]))
    return _linked(
        n_common, size(array_intersect(_encode_phases(left), _encode_phases(right)))
    )


def _encode_phases(profile: Column) -> Column:
    """Encode each quarter and phase as one integer; Spark intersects these faster than structs."""
    return transform(profile, lambda row: 2 * row.period + row.downturn.cast("int"))


def _linked(
    n_common: Column | np.ndarray, n_same: Column | np.ndarray
) -> Column | np.ndarray:
    """Evaluate the link condition on Spark columns or NumPy arrays."""
    return (n_common >= MIN_COMMON_QUARTERS) & (
        LINK_COMMON * n_same >= LINK_SAME * n_common
    )


def _group_by_block_pair(
    profiles: DataFrame, families: DataFrame, block_size: int
) -> GroupedData:
    """Group by family and block pair, replicating each profile to every pair with its block."""
    children = families.select("country", "parent_country").dropna()
    block_counts = children.groupBy("parent_country").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    # Spark can split a large family's skewed join partition only if both sides are plain tables.
    members = children.join(
        materialize(block_counts, "family-sizes").hint("merge"), "parent_country"
    )
    replicated = (
        profiles.join(members.hint("shuffle_hash"), "country")
        .withColumn("block", pmod(xxhash64("country"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return group_without_coalescing(replicated, "parent_country", "low", "high")


class _Tile:
    """Two blocks of one family, as matrices with a row per member and a column per quarter."""

    def __init__(self, members: pa.Table) -> None:
        self.members = members.sort_by("country")
        profiles = self.members["profile"].combine_chunks()
        self._entries = pc.list_flatten(profiles)
        periods, col_indices = np.unique(
            self._entries.field("period").to_numpy(), return_inverse=True
        )
        self._cells = pc.list_parent_indices(profiles).to_numpy(), col_indices
        self._shape = members.num_rows, len(periods)

        block, low, high = (
            self.members[name].to_numpy() for name in ("block", "low", "high")
        )
        self.left = np.flatnonzero(block == low)
        self.right = np.flatnonzero(block == high)
        # Comparing a block with itself yields every pair twice, so keep only the upper triangle.
        self.counted = (low[0] != high[0]) | (self.left[:, None] < self.right)

        self.present = self.matrix(1.0)
        downturn = self.matrix(self.field("downturn"))
        recovery = self.present - downturn
        self.n_common = self.pair_sums(self.present, self.present)
        self.n_same = self.pair_sums(downturn, downturn) + self.pair_sums(
            recovery, recovery
        )

    def field(self, name: str) -> np.ndarray:
        return self._entries.field(name).to_numpy(zero_copy_only=False)

    def matrix(self, entries: np.ndarray | float) -> np.ndarray:
        dense = np.zeros(self._shape)
        dense[self._cells] = entries
        return dense

    def pair_sums(
        self, left_values: np.ndarray, right_values: np.ndarray
    ) -> np.ndarray:
        return left_values[self.left] @ right_values[self.right].T


def _compute_pair_stats(members: pa.Table) -> pa.Table:
    tile = _Tile(members)
    pairs = np.nonzero(tile.counted & (tile.n_common >= MIN_COMMON_QUARTERS))
    left_idx = tile.left[pairs[0]]
    right_idx = tile.right[pairs[1]]
    return pa.table(
        {
            "country_a": tile.members["country"].take(np.minimum(left_idx, right_idx)),
            "country_b": tile.members["country"].take(np.maximum(left_idx, right_idx)),
            "parent_country": tile.members["parent_country"].take(left_idx),
            "n_common": tile.n_common[pairs].astype(np.int64),
            "n_same": tile.n_same[pairs].astype(np.int64),
            "concordance": tile.n_same[pairs] / tile.n_common[pairs],
            "gap_correlation": pa.array(
                _compute_gap_correlations(tile, pairs), from_pandas=True
            ),
        }
    )


def _compute_gap_correlations(
    tile: _Tile, pairs: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return each pair's Pearson correlation over common quarters, or NaN if a gap is constant."""
    present = tile.present
    gap = tile.matrix(tile.field("gap"))
    n = tile.n_common[pairs]

    def mean(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return tile.pair_sums(left_values, right_values)[pairs] / n

    x, y = mean(gap, present), mean(present, gap)
    x_squared = mean(gap**2, present)
    y_squared = mean(present, gap**2)
    x_variance = x_squared - x**2
    y_variance = y_squared - y**2
    covariance = mean(gap, gap) - x * y

    inexact = (x_variance < CANCELLATION_TOLERANCE * x_squared) | (
        y_variance < CANCELLATION_TOLERANCE * y_squared
    )
    for pair in np.flatnonzero(inexact):
        pair_rows = [tile.left[pairs[0][pair]], tile.right[pairs[1][pair]]]
        cov_matrix = np.cov(
            gap[pair_rows][:, present[pair_rows].all(axis=0)], bias=True
        )
        (x_variance[pair], covariance[pair]), (_, y_variance[pair]) = cov_matrix

    has_variance = np.minimum(x_variance, y_variance) >= MIN_VARIANCE
    return covariance / np.sqrt(np.where(has_variance, x_variance * y_variance, np.nan))


def _condense_links(members: pa.Table) -> pa.Table:
    tile = _Tile(members)
    pairs = np.nonzero(tile.counted & _linked(tile.n_common, tile.n_same))
    left_idx = tile.left[pairs[0]]
    right_idx = tile.right[pairs[1]]
    labels = label_components(members.num_rows, left_idx, right_idx)
    linked, n_links = np.unique(
        np.concatenate([left_idx, right_idx]), return_counts=True
    )
    names = tile.members["country"]
    return pa.table(
        {
            "country": names.take(linked),
            "joined_to": names.take(labels[linked]),
            "n_links": n_links,
        }
    )
