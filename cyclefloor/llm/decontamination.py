"""Detect benchmark contamination by weighted shingle overlap in item-length sliding windows.

Every document shingle is looked up in an inverted index of the items' shingles. A window's overlap
with an item cannot exceed its document's, so scoring windows only in documents that meet the
threshold causes no false negatives. Documents are only scanned, with no shuffle or join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    find_sorted,
    flatten_list_array,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
    slices_by_size,
)
from cyclefloor.llm.frames import column_type, spare_name
from cyclefloor.llm.text import (
    RaggedArray,
    shingle_hashes,
    text_batches,
    text_slices,
    word_hashes,
)
from cyclefloor.workspace import materialize, scratch_table

# Mask for the low bits of a shingle hash, used to reject most shingles before the index lookup.
PREFILTER_MASK = (1 << 22) - 1
POSTINGS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for matching benchmark items against documents.

    Matching ignores case and punctuation. An item has leaked if any window of exactly its length
    contains at least ``threshold`` of its weight in shingles of ``shingle_size`` words, regardless
    of other edits. A text shorter than the item is treated as a single window.
    Shingles are weighted by TF-IDF over the items, which downweights shared preambles. Items
    shorter than a shingle must match in full, and items with fewer than ``min_words`` words are
    skipped because they would match by chance.

    ``words_per_pass`` limits how much of the benchmark a task holds in memory. A larger benchmark
    takes multiple passes over the documents, with the same result.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    min_words: int = 5
    words_per_pass: int = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array of the benchmark items found in each document's full text, sorted by item id.

    Each leak contains the ``item_id``, the highest ``similarity`` and the ``first_word`` offset of
    the earliest window with that score. Null or empty text, or an empty benchmark, gives no leaks.
    Duplicate items are counted once, and items with a null id are reported with a null ``item_id``.
    All rows and columns of ``docs`` are preserved, except that an existing ``output_col`` is
    overwritten.
    """
    weighted_df = _build_weighted_items(benchmark, item_col, item_text_col, search)
    with scratch_table(weighted_df, "items") as items_df:
        n_words = items_df.agg(F.sum(size("words"))).first()[0] or 0
        n_passes = max(math.ceil(n_words / search.words_per_pass), 1)
        for pass_idx in range(n_passes):
            shard_df = items_df.filter(
                pmod(xxhash64("words"), lit(n_passes)) == pass_idx
            )
            leaks = _scan_for_leaks(col(text_col), shard_df, search)
            if pass_idx:
                docs, leaks = materialize(docs, "searched"), concat(
                    col(output_col), leaks
                )
            docs = docs.withColumn(output_col, sort_array(leaks))
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, leaving the other rows unchanged."""
    leaks_col = spare_name("leaks")
    scanned_df = find_leaks(
        docs, benchmark, text_col, item_col, item_text_col, search, leaks_col
    )
    return scanned_df.filter(size(leaks_col) == 0).drop(leaks_col)


class ItemIndex:
    """Task-local inverted index from shingles to the benchmark items of one pass."""

    def __init__(
        self,
        words: RaggedArray,
        shingles: RaggedArray,
        idf: np.ndarray,
        search: LeakSearchConfig,
    ) -> None:
        self._lengths = words.lengths
        self._search = search
        self._shingles = shingles
        self._idf = RaggedArray(idf, shingles.bounds)
        self._widths = np.unique(
            np.minimum(self._lengths, search.shingle_size)
        ).tolist()
        self._weights = segment_sums(idf, shingles.bounds)
        self._item_of = segment_ids(shingles.bounds)
        self._keys, self._n_posted = np.unique(shingles.values, return_counts=True)
        self._posted = RaggedArray(
            np.argsort(shingles.values), lengths_to_bounds(self._n_posted)
        )
        self._sieve = np.zeros(PREFILTER_MASK + 1, bool)
        self._sieve[self._keys & PREFILTER_MASK] = True

    def leaks(self, words: RaggedArray) -> list[tuple[int, int, float, int]]:
        """Return ``(doc_idx, item_idx, similarity, first_word)`` per leak, in document order."""
        hits, positions = self._hits(words)
        matches = []
        for doc_idx, item_idx in self._candidates(hits):
            keys = np.unique(np.searchsorted(self._keys, self._shingles.row(item_idx)))
            hit_keys = doc_idx * len(self._keys) + keys
            starts, stops = np.searchsorted(hits, [hit_keys, hit_keys + 1])
            hit_positions = np.sort(positions[concat_ranges(starts, stops - starts)])
            similarity, first_word = self._best_window(
                item_idx, words.row(doc_idx), hit_positions
            )
            if similarity >= self._search.threshold:
                matches.append((doc_idx, item_idx, similarity, first_word))
        return matches

    def _hits(self, words: RaggedArray) -> np.ndarray:
        """Return the sorted (document, shingle) composite keys and word offsets of index hits."""
        hits = [np.zeros((2, 0), np.int64)]
        for width in self._widths:
            values, bounds = shingle_hashes(words, width)
            shingles = values.view(np.int64)
            candidates = np.flatnonzero(self._sieve.take(shingles & PREFILTER_MASK))
            matched, keys = find_sorted(self._keys, shingles[candidates])
            doc_idx = np.searchsorted(bounds, candidates[matched], "right") - 1
            hits.append(
                np.stack(
                    [
                        doc_idx * len(self._keys) + keys,
                        candidates[matched] - bounds[doc_idx],
                    ]
                )
            )
        hits = np.concatenate(hits, axis=1)
        return hits[:, np.argsort(hits[0])]

    def _candidates(self, hits: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield sorted (document, item) pairs whose document-level overlap meets the threshold."""
        doc_idx, keys = np.divmod(np.unique(hits), len(self._keys))
        doc_bounds = run_bounds(doc_idx)
        n_postings = self._n_posted[keys]
        n_items = len(self._lengths)
        for doc_slice in slices_by_size(
            segment_sums(n_postings, doc_bounds), POSTINGS_PER_STEP
        ):
            batch = slice(doc_bounds[doc_slice.start], doc_bounds[doc_slice.stop])
            postings = self._posted.values[
                concat_ranges(self._posted.bounds[keys[batch]], n_postings[batch])
            ]
            pairs = (
                np.repeat(doc_idx[batch], n_postings[batch]) * n_items
                + self._item_of[postings]
            )
            pairs, pair_idx = np.unique(pairs, return_inverse=True)
            overlaps = (
                np.bincount(pair_idx, self._idf.values[postings])
                / self._weights[pairs % n_items]
            )
            for pair in pairs[overlaps >= self._search.threshold].tolist():
                yield divmod(pair, n_items)

    def _best_window(
        self, item_idx: int, words: np.ndarray, positions: np.ndarray
    ) -> tuple[float, int]:
        """Return the similarity and offset of the best window within one item length of a hit."""
        length = int(self._lengths[item_idx])
        width = min(length, self._search.shingle_size)
        best = (0.0, 0)
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * length) + 1
        ):
            start = max(int(cluster[0]) - length, 0)
            segment = words[start : cluster[-1] + 2 * length]
            shingles = shingle_hashes(
                RaggedArray(segment, np.array([0, len(segment)])), width
            ).values
            overlaps = self._shares(
                item_idx, shingles.view(np.int64), length - width + 1
            )
            if overlaps.max() > best[0]:
                best = (float(overlaps.max()), start + int(overlaps.argmax()))
        return best

    def _shares(
        self, item_idx: int, shingles: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return the fraction of the item's weight in each window of ``window_size`` shingles."""
        item_shingles = self._shingles.row(item_idx)
        idf = self._idf.row(item_idx)
        positions, shingle_idx = find_sorted(item_shingles, shingles)
        order = np.lexsort((positions, shingle_idx))
        positions = positions[order]
        shingle_idx = shingle_idx[order]
        # Clip each shingle's count within a window to its count in the item.
        lag_idx = np.arange(len(positions)) - (
            np.searchsorted(item_shingles, item_shingles[shingle_idx], "right")
            - shingle_idx
        )
        is_excess = (lag_idx >= 0) & (
            shingle_idx[np.maximum(lag_idx, 0)] == shingle_idx
        )
        min_start = np.where(is_excess, positions[np.maximum(lag_idx, 0)] + 1, 0)
        deltas = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(
            deltas, np.maximum(positions - window_size + 1, min_start), idf[shingle_idx]
        )
        np.subtract.at(deltas, positions + 1, idf[shingle_idx])
        return np.cumsum(deltas)[: max(len(shingles) - window_size, 0) + 1] / idf.sum()


def _build_weighted_items(
    benchmark: DataFrame, item_col: str, text_col: str, search: LeakSearchConfig
) -> DataFrame:
    """Return each item's hashed ``words``, sorted ``shingles`` and their ``idf`` scaled by 1000."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = word_hashes(batch["text"])
            hashes = {
                "words": words,
                "shingles": shingle_hashes(words, search.shingle_size),
            }
            columns = {
                k: to_list_array(v.values.view(np.int64), v.bounds)
                for k, v in hashes.items()
            }
            yield pa.record_batch({"item_id": batch["item_id"], **columns})

    schema = f"item_id {column_type(benchmark, item_col)}, words array<long>, shingles array<long>"
    items_df = materialize(
        benchmark.select(col(item_col).alias("item_id"), col(text_col).alias("text"))
        .mapInArrow(hash_items, schema)
        .filter(size("words") >= max(search.min_words, 1))
        .distinct()
        .withColumn("item", monotonically_increasing_id()),
        "hashed-items",
    )
    shingles_df = items_df.select("item", explode("shingles").alias("shingle"))
    idf = F.round(1000 * (1 + log(items_df.count() / count_distinct("item")))).cast(
        "long"
    )
    idf_df = materialize(
        shingles_df.groupBy("shingle").agg(idf.alias("idf")), "item-shingles"
    )
    entries = sort_array(collect_list(struct("shingle", "idf"))).alias("entries")
    weighted_df = shingles_df.join(idf_df, "shingle").groupBy("item").agg(entries)
    return items_df.join(weighted_df, "item").select(
        "item_id", "words", col("entries.shingle").alias("shingles"), col("entries.idf")
    )


def _scan_for_leaks(
    text: Column, items_df: DataFrame, search: LeakSearchConfig
) -> Column:
    leak_schema = f"item_id: {column_type(items_df, 'item_id')}, similarity: double, first_word: long"
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(items_df.toArrow())

    @arrow_udf(f"array<struct<{leak_schema}>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = broadcast_items.value
        words, shingles, idf = (
            flatten_list_array(table[name]) for name in ("words", "shingles", "idf")
        )
        index = ItemIndex(
            RaggedArray(words[0].view(np.uint64), words[1]),
            RaggedArray(*shingles),
            idf[0],
            search,
        )
        for texts in batches:
            matches = [
                (doc_slice.start + doc_idx, *rest)
                for doc_slice in text_slices(texts)
                for doc_idx, *rest in index.leaks(word_hashes(texts[doc_slice]))
            ]
            row_idx, item_idx, similarity, first_word = (
                np.array(matches).reshape(-1, 4).T
            )
            fields = {
                "item_id": table["item_id"]
                .combine_chunks()
                .take(item_idx.astype(np.int64)),
                "similarity": similarity,
                "first_word": first_word.astype(np.int64),
            }
            bounds = lengths_to_bounds(
                np.bincount(row_idx.astype(np.int64), minlength=len(texts))
            )
            yield to_list_array(pa.record_batch(fields).to_struct_array(), bounds)

    return scan.asNondeterministic()(text)
