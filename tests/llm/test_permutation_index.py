import numpy as np
import pytest

from cyclefloor.llm.permutation_index import (
    ProbeConfig,
    Segment,
    build_permutation_index,
    nearest_pivots,
)
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"
VECTORS = np.random.default_rng(0).normal(size=(3_000, 24))
# A third of the rows are duplicates of one vector.
VECTORS[1::3] = VECTORS[1]
UNIT_VECTORS = VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_df(spark, enumerate(VECTORS.tolist()), SCHEMA)


@pytest.fixture(scope="module")
def index(vectors):
    return build_permutation_index(
        vectors, n_pivots=256, prefix_length=32, segment_size=1_200
    )


def brute_force_neighbours(k):
    for query_id in range(0, len(UNIT_VECTORS), 50):
        similarities = (UNIT_VECTORS * UNIT_VECTORS[query_id]).sum(axis=1)
        nearest_ids = [
            i
            for i in np.argsort(-similarities, kind="stable").tolist()
            if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, float(similarities[i]))
            for rank, i in enumerate(nearest_ids, 1)
        )


def test_recall_is_at_least_90_percent_and_scores_are_exact(vectors, index):
    rows = index.search(vectors.filter("vec_id % 50 = 0"), 5).collect()
    expected = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_neighbours(5)
    }
    assert len(rows) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in rows} & expected) >= 0.9 * len(
        expected
    )
    assert all(
        row.score
        == pytest.approx(UNIT_VECTORS[row.query_id] @ UNIT_VECTORS[row.vec_id])
        for row in rows
    )


def test_exhaustive_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    vectors, index
):
    probe_config = ProbeConfig(first_wave=1.0, queries_per_block=25)
    result_df = index.search(vectors.filter("vec_id % 50 = 0"), 5, probing=probe_config)
    assert_same_rows(result_df, brute_force_neighbours(5))


def test_results_are_independent_of_block_size_and_pass_growth(vectors):
    index = build_permutation_index(
        vectors, n_pivots=64, prefix_length=16, segment_size=500
    )
    queries = vectors.filter("vec_id % 50 = 0")
    multi_pass_df = index.search(
        queries, 5, probing=ProbeConfig(queries_per_block=2, pass_growth=2)
    )
    assert sorted(multi_pass_df.collect()) == sorted(index.search(queries, 5).collect())


def test_inverted_index_matches_footrule_distance_up_to_a_constant(index):
    segment = Segment(index.segments.limit(1).toArrow().to_batches()[0])
    query_prefix = nearest_pivots(UNIT_VECTORS[:1], index.pivots, 40)[0]

    def get_pivot_ranks(prefix):
        ranks = np.full(len(index.pivots), 40)
        ranks[prefix] = np.arange(len(prefix))
        return ranks

    prefixes = nearest_pivots(UNIT_VECTORS[segment.ids], index.pivots, 32)
    expected = [
        np.abs(get_pivot_ranks(prefix) - get_pivot_ranks(query_prefix)).sum()
        for prefix in prefixes
    ]
    assert np.ptp(segment.footrule(query_prefix) - expected) == 0


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e200, 4e200]), (3, [-1e-200, 0.0])]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    edge_case_df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    assert_same_rows(
        build_permutation_index(edge_case_df).search(
            edge_case_df.filter("vec_id <> 3"), 5
        ),
        [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)],
    )


def test_search_handles_heavily_duplicated_rows(spark):
    df = make_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0])] * 500, SCHEMA)
    result_df = build_permutation_index(df, n_pivots=1).search(df, 5)
    assert_same_rows(result_df, [(1, 1, 2, 0.0), (2, 1, 1, 0.0)])


def test_empty_tables(spark, vectors, index):
    empty_df = make_df(spark, [], SCHEMA)
    assert index.search(empty_df, 5).collect() == []
    assert build_permutation_index(empty_df).search(vectors, 5).collect() == []
