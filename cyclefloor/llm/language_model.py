"""An unpruned trigram language model stored in sharded Elias-Fano tries.

Each order is smoothed towards the next lower order by a Dirichlet prior (MacKay and Peto, 1995)::

    P(w | u v) = (c(u v w) + trigram_prior * P(w | v)) / (c(u v) + trigram_prior)
    P(w | v)   = (c(v w)   + bigram_prior  * P(w))     / (c(v)   + bigram_prior)

Unigrams use absolute discounting to reserve mass for the unknown word. N-grams are sharded by their
last two words (Brants et al., 2007) and stored in reverse order, ``w, v, u``, so a longest-match
lookup is a single traversal in one shard. A context's back-off weight is applied to the token that
completes it instead of to the next one (Heafield et al., 2012). This preserves each document's log
probability and makes it a sum over shards: tokens are shuffled to their shard, and no task needs
more than one shard of the model at a time.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cyclefloor.llm import parcels
from cyclefloor.llm.arrays import mix64, run_bounds, segment_sums
from cyclefloor.llm.ngram_trie import NgramTrie, serialize_trie, build_trie_levels
from cyclefloor.llm.text import RaggedArray
from cyclefloor.llm.vocabulary import (
    BOUNDARY,
    UNKNOWN,
    WordCounts,
    build_vocabulary,
    encode_blocks,
    read_blocks,
    split_into_blocks,
)
from cyclefloor.sources.filesystem import TaskFolder, make_folder
from cyclefloor.workspace import materialize, scratch_table, create_working_folder

# Fixed-point unit for shuffled partial scores, so that their sum is independent of order.
GAIN_UNIT = 2.0**-20
SUMMARY_FILE = "summary.json"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Prior strengths in pseudo-counts, and the unigram discount, which must be less than 1."""

    trigram_prior: float = 300.0
    bigram_prior: float = 3000.0
    discount: float = 0.75


@dataclass(frozen=True)
class TrieShards:
    """Model metadata sent to each task: the trie location, unigram counts and smoothing."""

    folder: str
    n_shards: int
    words: WordCounts
    smoothing: Smoothing

    def address(self, records: parcels.Records) -> pa.RecordBatch:
        """Hash-partition records into parcels by their first two columns, ``w`` and ``v``."""
        return parcels.to_parcels(
            mix64(records[0] << 32 ^ records[1]), records, self.n_shards
        )

    def word_probabilities(self) -> np.ndarray:
        """Return ``P(w)`` per word-count step. Without training data, every word is unknown."""
        discount = self.smoothing.discount
        total = self.words.n_tokens + 1
        unk_count = discount * self.words.n_types + 1
        return (
            np.where(self.words.counts > 0, self.words.counts - discount, unk_count)
            / total
        )

    def word_backoffs(self) -> np.ndarray:
        """Return the back-off weight of ``P(w)`` after a unigram context, per word-count step."""
        return self.smoothing.bigram_prior / (
            self.words.counts + self.smoothing.bigram_prior
        )

    def pair_backoffs(self, counts: np.ndarray) -> np.ndarray:
        """Return the back-off weight of ``P(w | v)`` after bigram contexts with these counts."""
        return self.smoothing.trigram_prior / (counts + self.smoothing.trigram_prior)


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary mapping words to ids, and the n-gram tries over those ids."""

    vocabulary: DataFrame
    tries: TrieShards

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` tokens, ``base_score`` and ``score``.

        Tokens are a text's words plus an end token, so a null or empty text has one. ``score`` is
        their total log10 probability under the model, and ``base_score`` under add-one unigrams.
        Rows are scored independently, even with null or duplicate ids. Empty input returns no rows.
        """
        word_blocks = split_into_blocks(docs, id_col, text_col, lit(False))
        with scratch_table(word_blocks, "word-blocks") as blocks:
            encoded = materialize(encode_blocks(blocks, self.vocabulary), "id-blocks")
        return self._score_blocks(encoded).withColumnRenamed("id", id_col)

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        id_type = (
            blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()
        )
        unigram_df = blocks.mapInArrow(
            partial(_score_unigrams, self.tries),
            f"row long, id {id_type}, n_tokens long, n_known long, base_score double, score double",
        )
        tries, schema = self.tries, parcels.PARCEL_SCHEMA
        lookups = blocks.mapInArrow(partial(_emit_trigram_lookups, tries), schema)
        lookups = parcels.rebalance_by_shard(lookups, tries.n_shards)
        partial_gains = lookups.mapInArrow(partial(_look_up_gains, tries), schema)
        partial_gains = parcels.shuffle_by_shard(partial_gains, tries.n_shards)
        gains = partial_gains.mapInArrow(_aggregate_gains, "row long, gain double")
        score = col("score") + coalesce("gain", lit(0.0))
        return (
            unigram_df.join(gains, "row", "left")
            .withColumn("score", score)
            .drop("row", "gain")
        )


@dataclass(frozen=True)
class CorpusModel(LanguageModel):
    """A newly fitted model, with its shard sizes and its ``corpus`` encoded as word ids."""

    shard_sizes: DataFrame
    corpus: DataFrame
    id_col: str

    def score_corpus(self) -> DataFrame:
        """Compute `score` for all documents passed to the fit, without rereading the source."""
        return self._score_blocks(self.corpus).withColumnRenamed("id", self.id_col)


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    train: Column | None = None,
    smoothing: Smoothing = Smoothing(),
    tokens_per_shard: int = 1 << 20,
    model_dir: str | None = None,
) -> CorpusModel:
    """Fit a model by counting all n-grams in the rows where ``train`` is true (default: all rows).

    Text is split on ASCII whitespace, and A to Z are lowercased. Null text is treated as empty, and
    duplicate rows are each counted. Without training rows every token is unknown and every
    score is 0. The model lasts until the application ends, unless it is saved to a new
    ``model_dir``, from which `load_language_model` can load it.
    """
    spark = docs.sparkSession
    word_blocks = split_into_blocks(
        docs, id_col, text_col, lit(True) if train is None else train
    )
    with scratch_table(word_blocks, "word-blocks") as blocks:
        vocabulary, word_counts = build_vocabulary(blocks)
        corpus = materialize(encode_blocks(blocks, vocabulary), "id-blocks")

    if model_dir:
        vocabulary.write.parquet(f"{model_dir}/vocabulary")
        folder = make_folder(spark, f"{model_dir}/tries")
    else:
        folder = create_working_folder(spark, "tries")
    n_shards = max(math.ceil(word_counts.n_tokens / tokens_per_shard), 1)
    tries = TrieShards(folder, n_shards, word_counts, smoothing)
    counts = corpus.mapInArrow(
        partial(_emit_trigram_counts, tries), parcels.PARCEL_SCHEMA
    )
    shard_sizes = parcels.shuffle_by_shard(counts, n_shards).mapInArrow(
        partial(_write_tries, tries),
        "shard long, n_bigrams long, n_trigrams long, n_bytes long",
    )
    shard_sizes = materialize(shard_sizes, "trie-sizes")
    if model_dir:
        summary = json.dumps(asdict(tries), default=np.ndarray.tolist)
        TaskFolder(folder).write(SUMMARY_FILE, summary.encode())
    return CorpusModel(vocabulary, tries, shard_sizes, corpus, id_col)


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model saved by `fit_language_model`. ``model_dir`` may be a copy of the original."""
    folder = make_folder(spark, f"{model_dir}/tries")
    summary = json.loads(TaskFolder(folder).read(SUMMARY_FILE).to_pybytes())
    arrays = {
        name: np.array(summary["words"][name]) for name in ("first_ids", "counts")
    }
    words = WordCounts(**summary["words"] | arrays)
    smoothing = Smoothing(**summary["smoothing"])
    tries = TrieShards(folder, summary["n_shards"], words, smoothing)
    return LanguageModel(spark.read.parquet(f"{model_dir}/vocabulary"), tries)


def _extract_trigrams(tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token and its two predecessors, nearest first, padding starts with `BOUNDARY`."""
    middle = np.roll(tokens.values, 1)
    return (
        tokens.values,
        middle,
        np.where(middle == BOUNDARY, BOUNDARY, np.roll(middle, 1)),
    )


def _sum_trigram_counts(records: np.ndarray) -> parcels.Records:
    """Sum ``(w, v, u, count)`` records by trigram and return them in sorted order."""
    unigrams, bigrams, trigrams = build_trie_levels(records[:3])
    counts = np.bincount(trigrams.node_of_ngram, records[3]).astype(np.int64)
    last_words = unigrams.words[bigrams.parents]
    return (
        last_words[trigrams.parents],
        bigrams.words[trigrams.parents],
        trigrams.words,
        counts,
    )


def _emit_trigram_counts(tries: TrieShards, batches: Batches) -> Batches:
    for docs, tokens in read_blocks(batches):
        train_mask = np.repeat(
            docs["train"].to_numpy(zero_copy_only=False), tokens.lengths
        )
        trigrams = [column[train_mask] for column in _extract_trigrams(tokens)]
        yield tries.address(_sum_trigram_counts([*trigrams, np.ones(len(trigrams[0]))]))


def _write_tries(tries: TrieShards, batches: Batches) -> Batches:
    folder = TaskFolder(tries.folder)
    smoothing = tries.smoothing
    for shard, chunks in parcels.read_shards(batches):
        *word_columns, trigram_counts = parcels.aggregate_chunks(
            chunks, _sum_trigram_counts
        )
        unigrams, bigrams, trigrams = levels = build_trie_levels(word_columns)
        bigram_counts = np.bincount(trigrams.parents, trigram_counts)

        # These probabilities omit their context's back-off weights, applied at the previous token.
        p_unigram = tries.word_probabilities()[tries.words.step_of(unigrams.words)]
        p_bigram = p_unigram[bigrams.parents] + bigram_counts / smoothing.bigram_prior
        scale = (
            smoothing.trigram_prior
            * tries.word_backoffs()[tries.words.step_of(bigrams.words)]
        )
        p_trigram = (
            p_bigram[trigrams.parents] + trigram_counts / scale[trigrams.parents]
        )
        is_end = unigrams.words[bigrams.parents] == BOUNDARY
        backoffs = np.where(is_end, 1.0, tries.pair_backoffs(bigram_counts))

        level_probs = [
            p_unigram,
            p_bigram * backoffs,
            p_trigram * backoffs[trigrams.parents],
        ]
        buffer = serialize_trie(levels, [np.log10(probs) for probs in level_probs])
        folder.write(parcels.shard_file_name(shard), buffer)
        sizes = {
            "n_bigrams": len(p_bigram),
            "n_trigrams": len(p_trigram),
            "n_bytes": buffer.size,
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard, **sizes}])


def _score_unigrams(tries: TrieShards, batches: Batches) -> Batches:
    """Score each document without trie lookups, as if every token backed off to its unigram."""
    counts = tries.words.counts
    add_one_scores = np.log10(
        (counts + 1) / (tries.words.n_tokens + tries.words.n_types + 1)
    )
    backoff_scores = np.log10(tries.word_probabilities() * tries.word_backoffs())
    # A document has one start and one end, so both start-context back-offs go on the end token.
    backoff_scores[BOUNDARY] += np.log10(tries.pair_backoffs(counts[BOUNDARY]))
    per_token = {
        "n_known": np.sign(counts),
        "base_score": add_one_scores,
        "score": backoff_scores,
    }
    for docs, tokens in read_blocks(batches):
        steps = tries.words.step_of(tokens.values)
        sums = {
            name: segment_sums(vals[steps], tokens.bounds)
            for name, vals in per_token.items()
        }
        yield pa.record_batch(
            {"row": docs["row"], "id": docs["id"], "n_tokens": tokens.lengths, **sums}
        )


def _emit_trigram_lookups(tries: TrieShards, batches: Batches) -> Batches:
    for docs, tokens in read_blocks(batches):
        last, middle, first = _extract_trigrams(tokens)
        row_ids = np.repeat(docs["row"].to_numpy(), tokens.lengths)
        in_vocabulary = (last != UNKNOWN) & (middle != UNKNOWN)
        yield tries.address(
            [column[in_vocabulary] for column in (last, middle, first, row_ids)]
        )


def _look_up_gains(tries: TrieShards, batches: Batches) -> Batches:
    """Emit per-document log-probability gains of matched bigrams and trigrams over unigrams."""
    folder = TaskFolder(tries.folder)
    word_logp = np.log10(tries.word_probabilities())
    for shard, chunks in parcels.read_shards(batches):
        if not folder.exists(parcels.shard_file_name(shard)):
            continue
        trie = NgramTrie(folder.memory_map(parcels.shard_file_name(shard)))
        for *trigrams, row_ids in chunks:
            length, logp = trie.longest_match(trigrams)
            gains = np.where(
                length > 1, logp - word_logp[tries.words.step_of(trigrams[0])], 0.0
            )
            keys, sums = _sum_gains_by_row(
                row_ids, np.rint(gains / GAIN_UNIT).astype(np.int64)
            )
            yield parcels.to_parcels(mix64(keys), (keys, sums), tries.n_shards)


def _aggregate_gains(batches: Batches) -> Batches:
    def sort_and_sum(records: np.ndarray) -> parcels.Records:
        return _sum_gains_by_row(*records[:, np.argsort(records[0])])

    for _, chunks in parcels.read_shards(batches):
        row_ids, gains = parcels.aggregate_chunks(chunks, sort_and_sum)
        yield pa.record_batch({"row": row_ids, "gain": gains * GAIN_UNIT})


def _sum_gains_by_row(row_ids: np.ndarray, gains: np.ndarray) -> parcels.Records:
    bounds = run_bounds(row_ids)
    return row_ids[bounds[:-1]], segment_sums(gains, bounds)
