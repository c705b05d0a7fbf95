import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cyclefloor.llm.language_id import (
    Landmarks,
    SpectrumKernel,
    fit_language_identifier,
)
from tests.llm.support import (
    make_df,
    kept_clashing_columns,
    prose,
    with_conflicting_columns,
)

# Synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ver ung ein zu", "cc": "да не ко ми ру"}
SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (prose(i, 5 + i, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for i in range(12)
]


def kernel_matrix(left_texts, right_texts):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    rows = list(map(extract_ngrams, left_texts))
    columns = list(map(extract_ngrams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (None, "aa"),
        ("123", "dd"),
        ("unlabelled words", None),
        *TRAINING_ROWS[:3],
    ]
    return fit_language_identifier(
        make_df(spark, TRAINING_ROWS + edge_cases, SCHEMA), n_landmarks=12
    )


def test_kernel_equals_normalised_count_of_shared_ngrams():
    texts = ["Banana band", "bandana", "", "ñandú"]
    kernel = SpectrumKernel()
    ngrams = kernel.ngrams(pa.array(texts))
    similarities = Landmarks(kernel, ngrams).similarities(ngrams)
    assert similarities == pytest.approx(kernel_matrix(texts, texts))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts = [text for text, _ in TRAINING_ROWS]
    queries = ["kalo schver", "мирука", "zuzu ein"]
    targets = np.array(
        [[lang == label for lang in SYLLABLES] for _, label in TRAINING_ROWS], float
    )
    regularised_gram = kernel_matrix(texts, texts) + 0.01 * len(texts) * np.eye(
        len(texts)
    )
    expected = kernel_matrix(queries, texts) @ np.linalg.solve(
        regularised_gram, targets
    )

    model = fit_language_identifier(make_df(spark, TRAINING_ROWS, SCHEMA), ridge=0.01)
    rows = (
        model.identify(make_df(spark, enumerate(queries))).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in rows] == [
        list(SYLLABLES)[i] for i in expected.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(expected.max(axis=1), abs=1e-3)


def test_fit_does_not_build_full_ngram_table_on_driver(spark, identifier):
    labelled_df = make_df(spark, TRAINING_ROWS, SCHEMA)
    tracemalloc.start()
    try:
        model = fit_language_identifier(labelled_df, n_landmarks=12)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.languages == identifier.languages
    assert peak < model.kernel.rows_of(model.vocabulary).nbytes / 2


def test_identifies_unseen_texts_without_truncation(spark, identifier):
    unseen = [
        (prose(99 + i, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(9)
    ]
    unseen.append(("kaka " * 150_000 + prose(5, 300, SYLLABLES["bb"]), "bb"))
    rows = identifier.identify(make_df(spark, unseen, SCHEMA)).collect()
    assert identifier.languages == list(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, identifier
):
    texts = [None, None, "", " 12 !? ", "καλημέρα κόσμε"]
    docs_df = with_conflicting_columns(make_df(spark, [(None, text) for text in texts]))
    *non_alphabetic, unknown_language = rows = identifier.identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in non_alphabetic] == [("und", 0.0)] * 4
    assert unknown_language.lang_pred in SYLLABLES and unknown_language.score < 0.2
    assert all(kept_clashing_columns(row, but_for="score") for row in rows)


def test_empty_tables(spark, identifier):
    empty_df = make_df(spark, [], SCHEMA)
    assert identifier.identify(empty_df).collect() == []
    (row,) = (
        fit_language_identifier(empty_df)
        .identify(make_df(spark, [(1, "kalo")]))
        .collect()
    )
    assert (row.lang_pred, row.score) == ("und", 0.0)
