import pickle

import numpy as np
import pyarrow as pa
import pytest

from cyclefloor.llm.quality import (
    SupportVectorModel,
    fit_quality_classifier,
    fit_support_vectors,
    log_count_ratios,
    scaled_vectors,
    extract_text_features,
)
from cyclefloor.llm.text import RaggedArray
from tests.llm.support import (
    make_df,
    kept_clashing_columns,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_document(doc_id):
    """Generate synthetic text: junk for every fourth ID, plain prose otherwise."""
    words = prose(doc_id, 40).split()
    junk_texts = [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 40]
    return " ".join(words) if doc_id % 4 else junk_texts[doc_id // 4 % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [
        *((i, make_document(i)) for i in range(120)),
        (None, "no id"),
        (500, None),
        (1, make_document(1)),
    ]
    labels = [
        *((i, int(i % 4 > 0)) for i in range(120)),
        (None, 1),
        (2, None),
        (3, 7),
        (1, 1),
    ]
    return fit_quality_classifier(
        make_df(spark, docs), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_log_count_ratios_use_smoothed_per_class_frequencies():
    features = RaggedArray(np.array([0, 1, 0, 1, 2]), np.array([0, 2, 3, 5]))
    ratios = log_count_ratios(features, np.array([True, True, False]))
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / [0.2, 0.4, 0.4]), 0]
    )


def test_svm_solver_converges_to_dual_optimum():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 12)) < 0.4
    labels = feature_mask[:, :3].sum(axis=1) + rng.normal(size=40) > 1
    features = RaggedArray(
        np.nonzero(feature_mask)[1], np.append(0, feature_mask.sum(axis=1).cumsum())
    )
    model = fit_support_vectors(
        features, labels, cost=1.0, tolerance=1e-5, max_epochs=20_000
    )

    design_matrix = np.column_stack([np.zeros(feature_mask.shape), np.ones(40)])
    design_matrix[np.nonzero(feature_mask)] = scaled_vectors(features, model.ratios)
    signed_matrix = design_matrix * np.where(labels, 1, -1)[:, None]
    duals = np.zeros(40)
    for _ in range(40_000):
        duals = np.clip(
            duals + 0.02 * (1 - signed_matrix @ (duals @ signed_matrix)), 0, 1
        )
    assert model.margins(features) == pytest.approx(
        design_matrix @ (duals @ signed_matrix), abs=2e-3
    )


def test_features_cover_full_text_and_are_independent_of_adjacent_rows():
    long_text = "word " * 200_000
    features = extract_text_features(
        pa.array([long_text, long_text + "end", "end", "end", None, "İSTANBUL ß"])
    )
    assert set(features.row(0)) < set(features.row(1))
    assert (
        features.row(2).tolist() == features.row(3).tolist()
        and len(features.row(4)) == 0
    )


def test_classifier_separates_junk_from_prose_on_unseen_documents(spark, classifier):
    rows = classifier.score(
        make_df(spark, ((i, make_document(i)) for i in range(200, 260)))
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in rows)


def test_pickled_classifier_is_under_1_mib(classifier):
    assert len(pickle.dumps(classifier)) < 1 << 20


def test_model_serialization_is_lossless():
    ratios, weights = np.random.default_rng(0).normal(size=(2, 50)).astype(np.float32)
    model = SupportVectorModel.unpack(SupportVectorModel(ratios, weights, 0.1).pack())
    assert (
        (model.ratios == ratios).all()
        and (model.weights == weights).all()
        and model.bias == 0.1
    )


def test_edge_case_rows_get_valid_probabilities(spark, classifier):
    texts = [None, "", "same", "same", prose(3, 120_000)]
    docs = with_conflicting_columns(make_df(spark, [(None, text) for text in texts]))
    rows = classifier.score(docs).collect()
    assert rows[0].score == rows[1].score and rows[2] == rows[3] and rows[4].score > 0.5
    assert all(
        0 <= row.score <= 1 and kept_clashing_columns(row, "score") for row in rows
    )
    assert classifier.score(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = make_df(spark, [(1, "one"), (2, "two"), (3, None)])
    scored_df = fit_quality_classifier(
        docs, make_df(spark, labels, LABEL_SCHEMA)
    ).score(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 3)
