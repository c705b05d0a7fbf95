"""Text quality classification with NBSVM, a naive Bayes SVM (Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between the two classes, and a linear
hinge-loss model is fitted to the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
Platt scaling, fitted on out-of-fold margins, converts margins to probabilities.

N-grams are extracted from tokens (words and runs of symbols) and from token shapes. Shape features
let the model detect all-caps text, repeated words or tables, even when the words are unseen.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    flatten_list_array,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
)
from cyclefloor.llm.frames import bounded_sample
from cyclefloor.llm.text import (
    SPACE,
    SYMBOL,
    RaggedArray,
    character_kinds,
    code_points,
    hash_spans,
    ngram_presence,
    text_batches,
    text_slices,
)

FEATURE_BITS = 20
TOKEN_NGRAM, SHAPE_NGRAM = 2, 4
LONG_WORD_LENGTH = 5
N_FOLDS = 4
MODEL_SCHEMA = "packed_model binary, slope double, intercept double"


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Hash each full text's distinct token and shape n-grams to ids below ``2 << FEATURE_BITS``."""
    codes, bounds = code_points(texts, lower_case=False)
    lowercase_codes = code_points(texts).values
    kinds = character_kinds(codes)
    run_boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    token_runs = np.flatnonzero(kinds[run_boundaries] != SPACE)
    starts = run_boundaries[token_runs]
    stops = run_boundaries[token_runs + 1]
    tokens = RaggedArray(
        hash_spans(lowercase_codes, starts, stops), np.searchsorted(starts, bounds)
    )

    is_repeat = np.append(False, tokens.values[1:] == tokens.values[:-1])[: len(starts)]
    is_repeat[tokens.bounds[:-1][tokens.lengths > 0]] = False
    shape_flags = [
        is_repeat,
        kinds[starts] == SYMBOL,
        codes[starts] != lowercase_codes[starts],
        codes[stops - 1] != lowercase_codes[stops - 1],
        (codes[starts] >= ord("0")) & (codes[starts] <= ord("9")),
        stops - starts >= np.where(kinds[starts] == SYMBOL, 2, LONG_WORD_LENGTH),
    ]
    shape_ids = sum(flag.view(np.uint8) << bit for bit, flag in enumerate(shape_flags))
    shapes = RaggedArray(
        mix64(np.arange(1 << len(shape_flags)))[shape_ids], tokens.bounds
    )

    token_ngrams = ngram_presence(tokens, TOKEN_NGRAM, FEATURE_BITS)
    shape_ngrams = ngram_presence(shapes, SHAPE_NGRAM, FEATURE_BITS)
    insert_positions = np.repeat(token_ngrams.bounds[1:], shape_ngrams.lengths)
    features = np.insert(
        token_ngrams.values, insert_positions, shape_ngrams.values + (1 << FEATURE_BITS)
    )
    return RaggedArray(features, token_ngrams.bounds + shape_ngrams.bounds)


@dataclass(frozen=True)
class SupportVectorModel:
    """A linear SVM over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: RaggedArray) -> np.ndarray:
        """Return the signed margin of each text, or ``bias`` for a text with no features."""
        terms = scaled_vectors(features, self.ratios) * self.weights.take(
            features.values
        )
        return segment_sums(terms.astype(np.float64), features.bounds) + self.bias

    def pack(self) -> bytes:
        """Serialize the model to losslessly compressed bytes.

        It compresses well because most weights are 0 and the ratios have few distinct values.
        """
        vectors = np.array([self.ratios, self.weights], "<f4")
        return zlib.compress(
            np.array(self.bias, "<f8").tobytes() + vectors.tobytes(), 1
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "SupportVectorModel":
        """Deserialize a model from the output of `pack`."""
        content = zlib.decompress(packed)
        ratios, weights = np.frombuffer(content, "<f4", offset=8).reshape(2, -1)
        return cls(ratios, weights, np.frombuffer(content, "<f8", count=1).item())


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, with the ``slope`` and ``intercept`` that convert its margins to log odds.

    The model stays serialized between the training task and the scoring tasks.
    """

    packed_model: bytes = field(repr=False)
    slope: float
    intercept: float

    @property
    def model(self) -> SupportVectorModel:
        """The SVM, deserialized on every access."""
        return SupportVectorModel.unpack(self.packed_model)

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add ``score_col``, the probability that each full text has label 1, without a shuffle.

        Null text is scored as an empty string. All rows, including duplicates, and all columns are
        preserved, except that an existing ``score_col`` is overwritten.
        """

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.model
            for texts in batches:
                margins = [
                    model.margins(extract_text_features(texts[s]))
                    for s in text_slices(texts)
                ]
                yield pa.array(
                    _logistic(self.slope * np.concatenate(margins) + self.intercept)
                )

        return docs.withColumn(
            score_col, predict_probability.asNondeterministic()(col(text_col))
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    cost: float = 1.0,
    max_examples: int = 8_000,
    max_chars: int = 32_000_000,
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    Null text is treated as empty. Rows with a null id or any other label are ignored, and a
    document with both labels counts once per class. Training uses a sample of at most
    ``max_examples`` distinct, untruncated texts totalling about ``max_chars`` characters. Features
    are extracted in parallel, while coordinate descent is sequential and runs in a single task. If
    the sample is missing a class, every text is scored with the smoothed proportion of label 1,
    which is 0.5 for an empty sample.
    """
    texts = docs.select(
        col(id_col).alias("id"), coalesce(col(text_col), lit("")).alias("text")
    )
    sampled_labels = (
        labels.select(col(id_col).alias("id"), col(label_col).alias("label"))
        .filter(col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"), "label")
        .limit(max_examples)
    )
    labelled_df = texts.join(broadcast(sampled_labels), "id").drop("id")
    sample = bounded_sample(labelled_df, lit("all"), max_examples, max_chars)
    model_rows = (
        sample.select(
            "text", (col("label") == 1).alias("good"), xxhash64("text").alias("draw")
        )
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_with_features, "good boolean, draw long, features array<int>")
        .repartition(1)
        .sortWithinPartitions("draw", "good")
        .mapInArrow(partial(_fit_calibrated_model, cost), MODEL_SCHEMA)
        .collect()
    )
    if not model_rows:
        zeros = np.zeros(2 << FEATURE_BITS, np.float32)
        return QualityClassifier(SupportVectorModel(zeros, zeros, 0.0).pack(), 0.0, 0.0)
    return QualityClassifier(*model_rows[0])


def log_count_ratios(
    features: RaggedArray, labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio between the two classes, or 0 if unseen."""
    is_positive = np.repeat(labels, features.lengths)
    counts = [
        np.bincount(features.values[class_mask], minlength=2 << FEATURE_BITS)
        for class_mask in (is_positive, ~is_positive)
    ]
    seen = np.flatnonzero(counts[0] + counts[1])
    positive, negative = (count[seen] + smoothing for count in counts)
    ratios = np.zeros(2 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    return ratios


def scaled_vectors(features: RaggedArray, ratios: np.ndarray) -> np.ndarray:
    """Return the log-count ratio of each feature, L2-normalised per text."""
    values = ratios.take(features.values)
    norms = np.sqrt(segment_sums(values * values, features.bounds))
    return values / np.repeat(np.where(norms > 0, norms, 1), features.lengths)


def fit_support_vectors(
    features: RaggedArray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> SupportVectorModel:
    """Minimise ``|w|^2 / 2 + cost * hinge losses`` by dual coordinate descent with exact steps.

    The bias is the weight of a constant feature. Examples whose dual variable stays at a bound are
    skipped until the active set converges (shrinking). Training stops when a full pass finds no
    projected gradient above ``tolerance``.
    """
    ratios = log_count_ratios(features, labels)
    vectors = RaggedArray(scaled_vectors(features, ratios), features.bounds)
    hessian_diag = (segment_sums(vectors.values**2, vectors.bounds) + 1.0).tolist()
    signs = np.where(labels, 1.0, -1.0).tolist()
    duals = [0.0] * len(signs)
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0

    rng = np.random.default_rng(0)
    all_indices = list(range(len(signs)))
    active_indices = all_indices
    for _ in range(max_epochs):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_indices).tolist():
            feature_ids = features.row(i)
            vector = vectors.row(i)
            gradient = signs[i] * (float(weights.take(feature_ids) @ vector) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[feature_ids] += step * vector
                duals[i], bias, max_gradient = (
                    dual,
                    bias + step,
                    max(max_gradient, abs(gradient)),
                )
                updated_indices.append(i)
        if max_gradient <= tolerance and active_indices is all_indices:
            break
        active_indices = updated_indices if max_gradient > tolerance else all_indices
    return SupportVectorModel(ratios, weights, bias)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        features = to_list_array(*extract_text_features(batch["text"]))
        yield batch.drop_columns("text").append_column("features", features)


def _fit_calibrated_model(
    cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM on the full sample and calibrate it on out-of-fold margins."""
    if not (batches := list(batches)):
        return
    examples = pa.Table.from_batches(batches)
    features = RaggedArray(*flatten_list_array(examples["features"]))
    labels = examples["good"].to_numpy()
    held_out_margins = np.zeros(len(labels))
    if labels.any() and not labels.all():
        folds = np.argsort(np.argsort(labels, kind="stable")) % N_FOLDS
        for fold in range(N_FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            held_out_indices = np.flatnonzero(folds == fold)
            model = fit_support_vectors(
                _rows(features, train_indices), labels[train_indices], cost
            )
            held_out_margins[held_out_indices] = model.margins(
                _rows(features, held_out_indices)
            )
    packed = fit_support_vectors(features, labels, cost).pack()
    slope, intercept = _fit_logistic(held_out_margins, labels)
    yield pa.record_batch(
        {"packed_model": [packed], "slope": [slope], "intercept": [intercept]}
    )


def _rows(features: RaggedArray, indices: np.ndarray) -> RaggedArray:
    lengths = features.lengths[indices]
    return RaggedArray(
        features.values[concat_ranges(features.bounds[indices], lengths)],
        lengths_to_bounds(lengths),
    )


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps, with targets smoothed away from 0 and 1."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        coefficients += step / max(np.abs(step).max(), 1.0)
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
