import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from cyclefloor.llm import shingle_weights
from cyclefloor.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cyclefloor.llm.weighted_minhash import (
    ConsistentSampler,
    WeightedSet,
    weighted_jaccard,
)
from tests.llm.support import (
    replace_words,
    make_df,
    kept_clashing_columns,
    prose,
    make_shingles,
    with_conflicting_columns,
    words_of,
)


def brute_force_classes(texts):
    counts = {text: Counter(make_shingles(words_of(text))) for text in texts}
    doc_freq = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {s: math.sqrt(1 + math.log(len(counts) / n)) for s, n in doc_freq.items()}
    vectors = [
        Counter({s: (1 + math.log(n)) * idf[s] for s, n in counts[text].items()})
        for text in texts
    ]
    classes = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(vectors), 2):
        if (
            texts[i] == texts[j]
            or left
            and (left & right).total() >= 0.8 * (left | right).total()
        ):
            low, high = sorted((classes[i], classes[j]))
            classes = [low if label == high else label for label in classes]
    return list(enumerate(classes))


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    elements = np.arange(400)
    weights = rng.exponential(3, 400)
    noisy_weights = weights[40:] * np.exp(rng.normal(0, spread, 360))
    similarity = weighted_jaccard(
        WeightedSet(elements, weights, weights.sum()),
        WeightedSet(elements[40:], noisy_weights, noisy_weights.sum()),
    )
    padded = np.append(np.zeros(40), noisy_weights)
    assert similarity == pytest.approx(
        np.minimum(weights, padded).sum() / np.maximum(weights, padded).sum()
    )
    sampler = ConsistentSampler(4_000)
    collisions = sampler.sample(elements, weights) == sampler.sample(
        elements[40:], noisy_weights
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("tile_entries", [1 << 20, 1_500])
def test_classes_match_brute_force_pairwise_comparison(
    spark, monkeypatch, tile_entries
):
    monkeypatch.setattr(shingle_weights, "TEXT_BYTES_PER_SHARD", 20 * tile_entries)
    rng = random.Random(3)
    original = prose(0, 150)
    passage = prose(1, 60)
    # Cover a large group near the threshold, a transitive chain of edits, and a common passage.
    texts = [
        replace_words(original, *rng.sample(range(0, 150, 10), rng.randint(0, 5)))
        for _ in range(70)
    ]
    texts += [
        replace_words(prose(2, 120), *range(0, 10 * step, 10)) for step in range(11)
    ]
    texts += [f"{prose(10 + i, 3 * i)} {passage}" for i in range(12)]
    rng.shuffle(texts)

    config = NearDuplicateConfig(tile_entries=tile_entries)
    classes_df = near_duplicate_classes(make_df(spark, enumerate(texts)), search=config)
    expected = brute_force_classes(texts)
    assert 5 < len({label for _, label in expected}) < 60
    assert sorted(classes_df.collect()) == expected


def test_links_bucket_members_that_do_not_match_the_bucket_leader(spark):
    original = prose(0, 100)
    # Each pair is close enough to share buckets led by the original, but only matches internally.
    duplicate_pairs = [
        replace_words(original, offset, offset + 30, offset + 60) + suffix
        for offset in range(5, 30, 5)
        for suffix in ("", " more")
    ]
    texts = [original, *duplicate_pairs]
    config = NearDuplicateConfig(n_bands=2, band_size=1, tile_entries=150)
    classes_df = near_duplicate_classes(make_df(spark, enumerate(texts)), search=config)
    assert sorted(classes_df.collect()) == brute_force_classes(texts)


def test_heavily_repeated_line_causes_no_false_negatives_or_positives(spark):
    line = f"\n{prose(9, 8)}"
    texts = [
        prose(0, 300) + line * 200,
        prose(0, 300) + line * 600,
        prose(1, 300) + line * 600,
    ]
    classes_df = near_duplicate_classes(make_df(spark, enumerate(texts)))
    assert (
        sorted(classes_df.collect())
        == brute_force_classes(texts)
        == [(0, 0), (1, 0), (2, 2)]
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "!!!"),
    (4, "???"),
    (5, "Short one."),
    (6, "short ONE"),
    (7, prose(1, 90_000)),
    (8, replace_words(prose(1, 90_000), 5)),
    (9, prose(1, 20_000) + " " + prose(2, 70_000)),
    (10, "repeated row"),
    (10, "repeated row"),
    (None, "repeated row"),
    (None, "no id"),
]


def test_assigns_a_class_to_every_edge_case_row(spark):
    actual = near_duplicate_classes(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    ).collect()
    classes = [1, 1, 3, 4, 5, 5, 7, 7, 9, 10, 10, 10, None]
    assert Counter(actual) == Counter(
        zip((row[0] for row in EDGE_CASE_ROWS), classes, strict=True)
    )


def test_deduplication_keeps_one_complete_row_per_class(spark):
    docs_df = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and all(
        map(kept_clashing_columns, rows)
    )
    assert Counter(row.doc_id for row in rows) == Counter([1, 3, 4, 5, 7, 9, 10, None])


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_df(spark, [])).collect() == []
