"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length up to ``max_n`` shared
by two texts, normalized by the geometric mean of their individual n-gram counts. The Nyström
method restricts the solution to the span of a few landmark texts, which reduces training to a sum
of small matrices over the examples. Each language is fitted one-vs-rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    row_number,
    spark_partition_id,
    xxhash64,
)

from cyclefloor.llm.arrays import (
    flatten_list_array,
    to_list_array,
    segment_ids,
    segment_sums,
)
from cyclefloor.llm.frames import bounded_sample, spare_name
from cyclefloor.llm.text import (
    RaggedArray,
    code_points,
    ngram_presence,
    text_batches,
    text_slices,
)
from cyclefloor.workspace import scratch_table

UNDETERMINED = "und"

# Number of tasks accumulating the normal equations. Each emits one landmark-by-landmark matrix.
N_TRAINING_TASKS = 8
MODEL_SCHEMA = "vocabulary binary, weights binary"


@dataclass(frozen=True)
class SpectrumKernel:
    """Presence kernel on lowercase character n-grams up to ``max_n``, hashed to ``bits`` bits."""

    max_n: int = 4
    bits: int = 22

    def ngrams(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct n-grams of each full text. Empty texts still have padding n-grams."""
        return ngram_presence(code_points(texts), self.max_n, self.bits)

    def rows_of(self, vocabulary: np.ndarray) -> np.ndarray:
        """Map each n-gram hash to its ``vocabulary`` index, or to ``len(vocabulary)`` if absent."""
        row_lookup = np.full(1 << self.bits, len(vocabulary), np.int32)
        row_lookup[vocabulary] = np.arange(len(vocabulary))
        return row_lookup


class Landmarks:
    """Landmark texts for the Nyström approximation, stored as an n-gram-by-landmark bit matrix."""

    def __init__(self, kernel: SpectrumKernel, ngrams: RaggedArray) -> None:
        self.ngrams = ngrams
        self.vocabulary, self._places = np.unique(ngrams.values, return_inverse=True)
        self._rows = kernel.rows_of(self.vocabulary)
        self._norms = np.sqrt(ngrams.lengths)
        self._bits = np.zeros(
            (len(self.vocabulary) + 1, (len(self._norms) + 7) // 8), np.uint8
        )
        landmark_ids = segment_ids(ngrams.bounds)
        np.bitwise_or.at(
            self._bits,
            (self._places, landmark_ids // 8),
            (128 >> landmark_ids % 8).astype(np.uint8),
        )

    def similarities(self, ngrams: RaggedArray) -> np.ndarray:
        """Compute the kernel matrix between the input texts and the landmarks."""
        shared_counts = [
            np.unpackbits(self._bits[self._rows[ngrams.row(i)]], axis=1).sum(
                0, dtype=np.int32
            )
            for i in range(len(ngrams.lengths))
        ]
        norms = np.outer(np.sqrt(ngrams.lengths), self._norms)
        return np.array(shared_counts)[:, : len(self._norms)] / norms

    def ngram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so scoring needs no kernel matrix."""
        weights = np.zeros((len(self.vocabulary) + 1, coefficients.shape[1]))
        for landmark_id, row in enumerate(coefficients / self._norms[:, None]):
            weights[self._rows[self.ngrams.row(landmark_id)]] += row
        return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model with per-language weights for each n-gram, plus an out-of-vocabulary row."""

    kernel: SpectrumKernel
    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang_pred",
        score_col: str = "score",
    ) -> DataFrame:
        """Add the predicted language of each full text and a score in [0, 1], without a shuffle.

        The score is the highest regression output, an estimate of that language's probability.
        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the language that sorts first. All rows are preserved,
        including duplicates, as are all columns except those overwritten by the output columns.
        """
        pred_col = spare_name("answer")

        @arrow_udf("language string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            row_lookup = self.kernel.rows_of(self.vocabulary)
            for texts in batches:
                yield pa.concat_arrays(
                    [self._predict(texts[s], row_lookup) for s in text_slices(texts)]
                )

        predictions_df = docs.withColumn(
            pred_col, predict.asNondeterministic()(col(text_col))
        )
        results = {
            language_col: col(pred_col)["language"],
            score_col: col(pred_col)["score"],
        }
        return predictions_df.withColumns(results).drop(pred_col)

    def _predict(self, texts: pa.Array, row_lookup: np.ndarray) -> pa.StructArray:
        ngrams = self.kernel.ngrams(texts)
        # Multiply the batch's sparse presence matrix by the weight matrix.
        outputs = segment_sums(
            self.weights.take(row_lookup.take(ngrams.values), axis=0), ngrams.bounds
        )
        outputs = outputs / np.sqrt(ngrams.lengths)[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        outputs[~has_letter.to_numpy(zero_copy_only=False)] = -np.inf
        best_indices = np.column_stack([np.full(len(texts), -np.inf), outputs]).argmax(
            axis=1
        )
        language = pa.array([UNDETERMINED, *self.languages]).take(best_indices)
        score = np.minimum(outputs.max(axis=1, initial=0.0), 1.0)
        return pa.StructArray.from_arrays(
            [language, pa.array(score)], ["language", "score"]
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    *,
    kernel: SpectrumKernel = SpectrumKernel(),
    n_landmarks: int = 384,
    ridge: float = 1e-5,
    max_examples: int = 12_000,
    max_chars: int = 48_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on rows with a language label and at least one letter of text.

    Training samples up to ``max_examples`` distinct, untruncated texts totalling about
    ``max_chars`` characters. Both limits and ``n_landmarks`` are split equally among the languages,
    so increase all three for more than a few dozen languages. If there are no usable rows, the
    returned model has no languages.
    """
    training_df = labelled_df.select(
        col(text_col).alias("text"), col(language_col).cast("string").alias("language")
    ).dropna(subset="language")
    ngrams_df = (
        bounded_sample(training_df, col("language"), max_examples, max_chars)
        .filter(col("text").rlike(r"\p{L}"))
        .repartition(N_TRAINING_TASKS)
        .mapInArrow(
            partial(_extract_ngrams, kernel), "language string, ngrams array<int>"
        )
    )
    with scratch_table(ngrams_df, "language-examples") as examples_df:
        languages = sorted(
            name for (name,) in examples_df.select("language").distinct().collect()
        )
        if len(languages) > n_landmarks:
            raise ValueError(
                f"there are more languages than the {n_landmarks} landmarks"
            )
        if not languages:
            return LanguageIdentifier(
                kernel, [], np.zeros(0, int), np.zeros((1, 0), np.float32)
            )
        landmarks = _choose_landmarks(examples_df, n_landmarks)
        accumulate = partial(_accumulate_normal_equations, kernel, landmarks, languages)
        (model_row,) = (
            examples_df.coalesce(N_TRAINING_TASKS)
            .mapInArrow(accumulate, "n long, sums array<double>")
            .withColumn("task", spark_partition_id())
            .repartition(1)
            .sortWithinPartitions("task")
            .mapInArrow(
                partial(_solve_normal_equations, kernel, landmarks, ridge), MODEL_SCHEMA
            )
            .collect()
        )

    weights = np.frombuffer(model_row.weights, "<f4").reshape(-1, len(languages))
    return LanguageIdentifier(
        kernel, languages, np.frombuffer(model_row.vocabulary, "<i4"), weights
    )


def _extract_ngrams(
    kernel: SpectrumKernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        ngrams = to_list_array(*kernel.ngrams(batch["text"]))
        yield pa.record_batch({"language": batch["language"], "ngrams": ngrams})


def _choose_landmarks(examples_df: DataFrame, n_landmarks: int) -> RaggedArray:
    """Select landmarks round-robin across languages, in hash order within each language."""
    rank = row_number().over(Window.partitionBy("language").orderBy(xxhash64("ngrams")))
    ranked_df = examples_df.withColumn("turn", rank).filter(col("turn") <= n_landmarks)
    landmarks_df = (
        ranked_df.orderBy("turn", "language").limit(n_landmarks).select("ngrams")
    )
    return RaggedArray(*flatten_list_array(landmarks_df.toArrow()["ngrams"]))


def _accumulate_normal_equations(
    kernel: SpectrumKernel,
    ngrams: RaggedArray,
    languages: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's example count and partial ``K'K`` and ``K'Y``, stacked horizontally."""
    landmarks = Landmarks(kernel, ngrams)
    n_landmarks = len(ngrams.lengths)
    sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
    n_examples = 0
    for batch in batches:
        features = landmarks.similarities(
            RaggedArray(*flatten_list_array(batch["ngrams"]))
        )
        label_indices = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
        sums += features.T @ np.hstack(
            [features, np.eye(len(languages))[label_indices]]
        )
        n_examples += len(batch)
    yield pa.record_batch({"n": [n_examples], "sums": to_list_array(sums.ravel())})


def _solve_normal_equations(
    kernel: SpectrumKernel,
    ngrams: RaggedArray,
    ridge: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum and solve the partial normal equations, yielding the landmark vocabulary and weights."""
    partials = pa.Table.from_batches(batches)
    landmarks = Landmarks(kernel, ngrams)
    n_landmarks = len(ngrams.lengths)
    total = (
        flatten_list_array(partials["sums"])[0]
        .reshape(len(partials), n_landmarks, -1)
        .sum(axis=0)
    )
    penalty = ridge * pc.sum(partials["n"]).as_py() * landmarks.similarities(ngrams)
    coefficients = np.linalg.lstsq(
        total[:, :n_landmarks] + penalty, total[:, n_landmarks:], rcond=1e-12
    )[0]
    yield pa.record_batch(
        {
            "vocabulary": [landmarks.vocabulary.astype("<i4").tobytes()],
            "weights": [landmarks.ngram_weights(coefficients).astype("<f4").tobytes()],
        }
    )
