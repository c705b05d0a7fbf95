import math
from collections import Counter

import numpy as np
import pytest

from cyclefloor.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from cyclefloor.llm.simhash import HammingIndex, WindowHasher
from tests.llm.support import (
    replace_words,
    make_df,
    kept_clashing_columns,
    prose,
    make_shingles,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def leaks_in(spark, texts, items, **options):
    docs_df = make_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    leaks_df = find_leaks(docs_df, benchmark_df, search=LeakSearchConfig(**options))
    return leaks_df.selectExpr("doc_id", "inline(leaks)").collect()


@pytest.mark.parametrize("size", [1, 6, 255, 300])
def test_fingerprint_is_bitwise_majority_of_window(size):
    features = np.random.default_rng(size).integers(2**64, size=700, dtype=np.uint64)
    features[100:450] = features[100]
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = [2 * bits[i : i + size].sum(axis=0) > size for i in range(701 - size)]
    expected = [sum(1 << int(bit) for bit in np.flatnonzero(row)) for row in majorities]
    assert WindowHasher(features, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 10])
def test_hamming_index_returns_exactly_the_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    flips = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 13])
        for i in range(2_000)
    ]
    queries = np.resize(indexed, 2_000) ^ np.array(flips, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    actual = np.column_stack(HammingIndex(indexed, radius).search(queries))
    assert np.unique(actual, axis=0).tolist() == expected.tolist()


def test_hamming_index_finds_every_pair_when_all_fingerprints_share_a_block():
    fingerprints = np.random.default_rng(0).integers(2**48, size=1_000, dtype=np.uint64)
    expected = np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 11)
    actual = np.column_stack(HammingIndex(fingerprints, 11).search(fingerprints))
    assert np.unique(actual, axis=0).tolist() == expected.tolist()


@pytest.mark.parametrize("words_per_pass", [10**6, 300])
def test_detects_copies_of_any_length_at_any_offset(spark, words_per_pass):
    items = [prose(size, size) for size in (5, 14, 37, 61, 333)]
    texts = [
        f"{items[0]} {prose(1, 50)}",
        f"{prose(2, 50)}\n{items[1].upper().replace(' ', ', ')}.",
        f"{prose(3, 8_180)} {items[2]} {prose(4, 90_000)} {items[3]} {items[2]}",
        items[4],
        prose(6, 500),
        # An item split across two adjacent documents must not match either one.
        " ".join(items[3].split()[:30]),
        " ".join(items[3].split()[30:]),
    ]
    assert_same_rows(
        leaks_in(spark, texts, enumerate(items), words_per_pass=words_per_pass),
        [
            (0, 0, 1.0, 0),
            (1, 1, 1.0, 50),
            (2, 2, 1.0, 8_180),
            (2, 3, 1.0, 98_217),
            (3, 4, 1.0, 0),
        ],
    )


def test_detects_lightly_edited_item_but_not_reordered_words(spark):
    item = prose(7, 104)
    texts = [
        f"{prose(1, 20)} {replace_words(item, 50)} {prose(2, 20)}",
        " ".join(sorted(item.split())),
    ]
    assert_same_rows(leaks_in(spark, texts, [(9, item)]), [(0, 9, 0.95, 20)])


def test_detects_excerpts_at_threshold_but_not_below(spark):
    items = {size: prose(size, size).split() for size in range(15, 130, 6)}
    texts, expected = [], []
    for size, words in items.items():
        min_length = math.ceil(4 * (size - 4) / 5) + 4
        for start in (0, (size - min_length) // 2, size - min_length):
            excerpt = words[start : start + min_length]
            expected += [(len(texts), size), (len(texts) + 1, size)]
            texts += map(
                " ".join, [excerpt, ["x"] * 30 + excerpt + ["y"] * 30, excerpt[1:]]
            )
    leaks = leaks_in(
        spark, texts, [(size, " ".join(words)) for size, words in items.items()]
    )
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected


def test_detects_question_without_shared_preamble(spark):
    preamble = prose(100, 30)
    questions = [prose(i, 50) for i in range(40)]
    items = enumerate(f"{preamble} {question}" for question in questions)
    leaks = leaks_in(spark, [questions[7], f"{preamble} {prose(101, 50)}"], items)
    assert [(row.doc_id, row.item_id) for row in leaks] == [(0, 7)]


def test_similarities_match_brute_force_window_search(spark):
    def make_text(seed, length):
        return " ".join(np.random.default_rng(seed).choice(list("abc"), length))

    items = [make_text(i, 9 + i) for i in range(4)]
    texts = [make_text(9 + i, 40) for i in range(8)]
    counts = [Counter(make_shingles(words_of(item), 2)) for item in items]
    doc_freq = Counter(shingle for item_counts in counts for shingle in item_counts)

    def sum_weights(shingles):
        return sum(
            n * round(1000 + 1000 * math.log(4 / doc_freq[s]))
            for s, n in shingles.items()
        )

    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, item_counts in enumerate(counts):
            windows = make_shingles(words, item_counts.total() + 1)
            scores = [
                sum_weights(item_counts & Counter(make_shingles(w, 2)))
                / sum_weights(item_counts)
                for w in windows
            ]
            if max(scores) >= 0.75:
                expected.append(
                    (doc_id, item_id, max(scores), scores.index(max(scores)))
                )
    assert 5 < len(expected) < 32
    leaks = leaks_in(spark, texts, enumerate(items), shingle_size=2, threshold=0.75)
    assert_same_rows(leaks, expected)


@pytest.mark.parametrize("edit", ["replaced", "deleted", "inserted"])
def test_leaks_with_edited_phrase_match_brute_force_window_search(spark, edit):
    # The items and their edited copies are synthetic.
    cases = [(40, 3), (50, 4), (50, 5), (60, 7), (100, 10), (100, 15), (50, 9)] * 20
    items, texts, expected = [], [], []
    for case_id, (length, n_edited) in enumerate(cases):
        item = prose(case_id, length).split()
        start = length // 2 - case_id % 5
        phrase = [f"new{case_id}x{i}" for i in range(n_edited)] * (edit != "deleted")
        edited = item[:start] + phrase + item[start + n_edited * (edit != "inserted") :]
        words = [
            *prose(1_000 + case_id, 30).split(),
            *edited,
            *prose(2_000 + case_id, 30).split(),
        ]
        item_counts = Counter(make_shingles(item))
        overlaps = [
            (item_counts & Counter(make_shingles(w))).total()
            for w in make_shingles(words, length)
        ]
        if max(overlaps) / item_counts.total() >= 0.8:
            expected.append(
                (
                    case_id,
                    case_id,
                    max(overlaps) / item_counts.total(),
                    overlaps.index(max(overlaps)),
                )
            )
        items.append((case_id, " ".join(item)))
        texts.append(" ".join(words))
    assert 100 <= len(expected) < len(cases)
    assert_same_rows(leaks_in(spark, texts, items), expected)


def test_item_shorter_than_a_shingle_requires_full_match(spark):
    items = [(1, "one two three"), (2, prose(1, 20))]
    texts = ["one two three", f"and one two three {items[1][1]}", "one two and three"]
    expected = [(0, 1, 1.0, 0), (1, 1, 1.0, 1), (1, 2, 1.0, 4)]
    assert_same_rows(leaks_in(spark, texts, items, min_words=3), expected)


def test_handles_null_empty_short_and_duplicate_inputs(spark):
    item, null_id_item = prose(1, 20), prose(2, 20)
    items = [(1, item), (1, item), (2, item), (None, null_id_item)]
    items += [(3, None), (4, ""), (5, "too short")]
    texts = [None, "", "too short", item, item, null_id_item]
    actual = [(row.doc_id, row.item_id) for row in leaks_in(spark, texts, items)]
    assert actual == [(3, 1), (3, 2), (4, 1), (4, 2), (5, None)]

    docs_df = with_conflicting_columns(make_df(spark, [(None, text) for text in texts]))
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert [
        row.text for row in clean_df.collect() if kept_clashing_columns(row)
    ] == texts[:3]


def test_empty_tables(spark):
    assert leaks_in(spark, [], [(1, prose(1, 20))]) == []
    docs_df = make_df(spark, [(1, prose(1, 20))])
    assert drop_contaminated(docs_df, make_df(spark, [], ITEM_SCHEMA)).count() == 1
