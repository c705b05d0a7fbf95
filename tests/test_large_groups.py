"""Tests for operators that split large groups, using low limits to force splits on small inputs."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from cyclefloor.operators.bootstrap import bootstrap_slopes
from cyclefloor.operators.concordance import (
    compare_siblings,
    link_siblings,
    build_phase_profiles,
)
from cyclefloor.operators.graph import ancestors, connected_components, label_components
from cyclefloor.operators.medians import exact_median
from cyclefloor.operators.neighbours import MAX_CELLS, find_nearest_neighbours
from tests.support import assert_same_rows


def find_connected_components(edges):
    """Compute connected components by brute force."""
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)] for size in [*range(1, 40), 5_000]
    }
    groups |= {-1: [0.0] * 900 + [1.0] * 900, -2: [3.0] * 700 + [9.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        spark.createDataFrame(rows, "name int, x double"), ["name"], "x", accuracy
    )
    assert dict(medians_df.collect()) == {
        name: np.median(values) for name, values in groups.items()
    }


def test_ancestors_handles_long_chains_and_cycles(spark):
    parents = {f"n{i}": f"n{i + 1}" for i in range(40)} | {
        "n40": "n33",
        "alone": None,
        "own": "own",
    }
    expected = []
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) and parent not in path:
            expected.append((node, parent, len(path)))
            path.append(parent)
    edges_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    assert_same_rows(ancestors(edges_df), expected)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    edges = [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(120)]
    edges += [("hub", f"spoke{i}") for i in range(80)] + [
        ("own", "own"),
        ("x", "y"),
        ("y", "x"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    labels = components_df.collect()
    assert find_connected_components(labels) == find_connected_components(edges)
    assert (
        len(labels) == len(set().union(*edges))
        and len({row.component for row in labels}) == 4
    )


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1))
def test_label_components_uses_smallest_node_id(edges):
    labels = label_components(15, *np.array(edges).T)
    for component in find_connected_components(
        edges + [(node, node) for node in range(15)]
    ):
        assert set(labels[list(component)]) == {min(component)}


def test_sibling_pairs_are_compared_once_across_blocks(spark):
    rng = random.Random(2)
    siblings = {
        f"m{i:02d}": {
            period: (
                (period + 3 * (i % 3)) % 9 < 4,
                50 + rng.random() * [1, 1e-4, 0][i % 7 // 3],
            )
            for period in range(rng.randrange(25), 48)
            if rng.random() < 0.95
        }
        for i in range(30)
    }
    expected = []
    for (a, left), (b, right) in itertools.combinations(siblings.items(), 2):
        common_rows = [
            (*left[period], *right[period]) for period in left.keys() & right.keys()
        ]
        phase_a, gap_a, phase_b, gap_b = np.array(common_rows).T
        n_concordant = int((phase_a == phase_b).sum())
        correlation = (
            np.corrcoef(gap_a, gap_b)[0, 1] if min(gap_a.var(), gap_b.var()) else None
        )
        if len(common_rows) >= 20:
            expected.append(
                (
                    a,
                    b,
                    "p",
                    len(common_rows),
                    n_concordant,
                    n_concordant / len(common_rows),
                    correlation,
                )
            )

    rows = [
        (name, period, *row)
        for name, series in siblings.items()
        for period, row in series.items()
    ]
    schema = "country string, period int, downturn boolean, gap double"
    profiles_df = build_phase_profiles(spark.createDataFrame(rows, schema))
    parents_df = spark.createDataFrame(
        [(name, "p") for name in siblings], ["country", "parent_country"]
    )
    assert_same_rows(compare_siblings(profiles_df, parents_df, block_size=4), expected)

    expected_edges = [
        (a, b)
        for a, b, _, n_common, n_same, *_ in expected
        if 5 * n_same >= 4 * n_common
    ]
    condensed_edges = link_siblings(profiles_df, parents_df, block_size=4).collect()
    assert find_connected_components(
        row[:2] for row in condensed_edges
    ) == find_connected_components(expected_edges)
    endpoints = [row.country for row in condensed_edges for _ in range(row.n_links)]
    assert sorted(endpoints) == sorted(itertools.chain(*expected_edges))


@pytest.mark.parametrize(("n_points", "tile_side"), [(1, 4_096), (4, 4_096), (400, 16)])
def test_nearest_neighbours_are_exact_with_duplicate_vectors(
    spark, n_points, tile_side
):
    vectors = np.random.default_rng(4).normal(size=(n_points, 6)).cumsum(axis=1)
    vectors[: n_points // 3] = 0
    points_df = spark.createDataFrame(
        [(str(i), vector) for i, vector in enumerate(vectors.tolist())],
        "name string, vector array<double>",
    )
    neighbours = find_nearest_neighbours(
        points_df, 5, tile_side, n_probes=MAX_CELLS
    ).collect()

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    nearest_distances = np.sort(distances)[:, 1:6]
    expected = [
        (str(i), rank + 1, nearest_distances[i, rank])
        for i, rank in np.ndindex(nearest_distances.shape)
    ]
    assert_same_rows(
        [(row.name, row.rank, row.distance) for row in neighbours], expected
    )
    assert len(
        {(row.name, row.peer) for row in neighbours if row.name != row.peer}
    ) == len(neighbours)
    assert all(
        row.distance == approx(distances[int(row.name), int(row.peer)])
        for row in neighbours
    )


def test_default_probes_achieve_90_percent_recall(spark):
    vectors = np.random.default_rng(8).normal(size=(2_000, 40)).cumsum(axis=1)
    points_df = spark.createDataFrame(
        [(str(i), vector) for i, vector in enumerate(vectors.tolist())],
        "name string, vector array<double>",
    )
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors
    ]
    neighbours = find_nearest_neighbours(points_df, 5).collect()
    assert len(neighbours) == 5 * len(vectors)
    assert (
        np.mean(
            [row.distance <= kth_distances[int(row.name)] + 1e-9 for row in neighbours]
        )
        >= 0.9
    )


def test_bucketed_bootstrap_matches_reference_distribution(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(120, 3))
    y = x * rng.normal(1, 0.5, size=(120, 1)) + rng.normal(size=(120, 3))
    rows = [
        ("r", str(i), float(x[i, j]), float(y[i, j])) for i, j in np.ndindex(x.shape)
    ]
    pairs_df = spark.createDataFrame(
        rows, "relation string, cluster string, x double, y double"
    )

    def compute_slopes(df):
        replicates_df = bootstrap_slopes(df, 2_000, min_pairs=3, clusters_per_bucket=10)
        return [row.slope for row in replicates_df.orderBy("replicate").collect()]

    resamples = rng.integers(120, size=(5_000, 120))
    reference_slopes = [
        np.polyfit(x[indices].ravel(), y[indices].ravel(), 1)[0]
        for indices in resamples
    ]
    bucketed_slopes = compute_slopes(pairs_df)
    assert np.std(bucketed_slopes) == approx(np.std(reference_slopes), rel=0.06)
    quantile_levels = [0.025, 0.5, 0.975]
    assert np.quantile(bucketed_slopes, quantile_levels) == approx(
        np.quantile(reference_slopes, quantile_levels), abs=np.std(reference_slopes) / 4
    )
    assert compute_slopes(pairs_df.repartition(5)) == approx(bucketed_slopes, rel=1e-12)
