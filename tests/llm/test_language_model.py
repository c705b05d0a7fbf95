import math
import re
import shutil
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cyclefloor.llm import elias_fano
from cyclefloor.llm.language_model import (
    Smoothing,
    fit_language_model,
    load_language_model,
)
from cyclefloor.llm.ngram_trie import NgramTrie, serialize_trie, build_trie_levels
from tests.llm.support import make_df, prose, with_conflicting_columns

SMOOTHING = Smoothing(trigram_prior=2.0, bigram_prior=5.0, discount=0.5)
VALUES = st.integers(0, 200) | st.integers(0, 2**50)
TRIGRAMS = st.lists(st.tuples(*[st.integers(0, 4) | st.just(2**33)] * 3), min_size=1)

TRAINING_TEXTS = [prose(i, 30, "a b") for i in range(20)] + [
    None,
    "",
    "Tab\tAND line ÉÉ",
    "a",
    "a",
]
HELD_OUT_TEXTS = [
    prose(50, 40, "a b"),
    "aaa never-seen bbb aaa",
    " \r\n",
    prose(51, 60_000, "a b c"),
]


class ReferenceModel:
    """Dictionary-based reference trigram model. The empty string is the boundary token."""

    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(3)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = ["", "", *re.findall(r"[^\x20\x09-\x0D]+", lowercased), ""]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def probability(self, trigram):
        count = self.counts[trigram[2:]]
        oov_mass = SMOOTHING.discount * len(self.words) + 1
        prob = (count - SMOOTHING.discount if count else oov_mass) / (
            self.contexts[()] + 1
        )
        for start, prior in ((1, SMOOTHING.bigram_prior), (0, SMOOTHING.trigram_prior)):
            ngram_count = self.counts[trigram[start:]]
            prob = (ngram_count + prior * prob) / (
                self.contexts[trigram[start:2]] + prior
            )
        return prob

    def assert_scores(self, row, text):
        trigrams = self.trigrams(text)
        counts = [self.counts[trigram[2:]] for trigram in trigrams]
        total = self.contexts[()] + len(self.words) + 1
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in counts)
        )
        exact_score = sum(math.log10(self.probability(trigram)) for trigram in trigrams)
        assert row.score == pytest.approx(exact_score, abs=0.003 * len(counts))


@pytest.fixture(scope="module", params=[1 << 20, 7])
def model(spark, request):
    docs_df = with_conflicting_columns(
        make_df(spark, enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS))
    )
    is_train = when(col("doc_id") < len(TRAINING_TEXTS), True)
    return fit_language_model(
        docs_df, train=is_train, smoothing=SMOOTHING, tokens_per_shard=request.param
    )


@settings(deadline=None)
@given(st.lists(VALUES, max_size=300), st.lists(VALUES))
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = elias_fano.EliasFano(*elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_exact = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_bits_per_value_is_about_log2_mean_gap_plus_two():
    values = np.random.default_rng(0).integers(2_048, size=50_000).cumsum()
    assert 8 * sum(map(len, elias_fano.encode(values))) / len(values) < 10 + 2.1


@settings(deadline=None)
@given(TRIGRAMS, TRIGRAMS)
def test_trie_finds_longest_stored_prefix(stored, queries):
    prefixes = [sorted({ngram[:length] for ngram in stored}) for length in (1, 2, 3)]
    values = {
        prefix: float(i % 100) for level in prefixes for i, prefix in enumerate(level)
    }
    by_level = [np.array([values[prefix] for prefix in level]) for level in prefixes]
    trie = NgramTrie(serialize_trie(build_trie_levels(np.array(stored).T), by_level))
    matches = [
        max((g[:n] for n in (1, 2, 3) if g[:n] in values), default=()) for g in queries
    ]
    lengths, actual = trie.longest_match(np.array(queries).T)
    assert lengths.tolist() == [len(match) for match in matches]
    assert actual.tolist() == pytest.approx(
        [values.get(match, 0.0) for match in matches]
    )


@pytest.mark.parametrize(
    "context", [("", ""), ("", "a"), ("aab", "bba"), ("aaa", "never-seen")]
)
def test_conditional_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS)
    assert sum(
        reference.probability((*context, w)) for w in [*reference.words, "?"]
    ) == pytest.approx(1)


def test_scores_match_reference_model_regardless_of_sharding(model):
    reference = ReferenceModel(TRAINING_TEXTS)
    rows = model.score_corpus().orderBy("doc_id").collect()
    for row, text in zip(rows, TRAINING_TEXTS + HELD_OUT_TEXTS, strict=True):
        reference.assert_scores(row, text)
    ngram_totals = model.shard_sizes.agg(
        F.sum("n_bigrams"), F.sum("n_trigrams")
    ).first()
    assert list(ngram_totals) == [
        sum(len(ngram) == n for ngram in reference.counts) for n in (2, 3)
    ]


def test_new_rows_are_scored_independently(spark, model):
    rows = [(None, "aaa bbb"), (7, "AAB"), (7, "AAB"), (7, "all of it unknown")]
    scored = model.score(make_df(spark, rows)).orderBy("doc_id", "n_tokens").collect()
    for row, (doc_id, text) in zip(scored, rows, strict=True):
        assert row.doc_id == doc_id
        ReferenceModel(TRAINING_TEXTS).assert_scores(row, text)


def test_model_loaded_from_copied_directory_returns_same_scores(spark, tmp_path):
    docs_df = make_df(spark, enumerate(TRAINING_TEXTS))
    fitted = fit_language_model(
        docs_df, tokens_per_shard=200, model_dir=str(tmp_path / "model")
    )
    loaded = load_language_model(
        spark, str(shutil.copytree(tmp_path / "model", tmp_path / "copy"))
    )
    assert sorted(loaded.score(docs_df).collect()) == sorted(
        fitted.score_corpus().collect()
    )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(make_df(spark, []))
    assert model.score_corpus().collect() == []
    assert model.score(make_df(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]
