"""Encoding of a corpus as blocks of word ids, for a vocabulary that need not fit on one machine.

A *block* is one row holding a few thousand documents. Each block is first encoded with its own
local dictionary. Only those dictionaries are aggregated and joined with the vocabulary, so a
frequent word costs one row per block, not one per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from cyclefloor.llm import parcels
from cyclefloor.llm.arrays import lengths_to_bounds, to_list_array, slices_by_size
from cyclefloor.llm.frames import column_type, add_group_row_number
from cyclefloor.llm.text import RaggedArray, text_batches
from cyclefloor.workspace import materialize, scratch_table

# Ids below FIRST_WORD are reserved. BOUNDARY marks both the start and the end of a document.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2

TEXT_BYTES_PER_BLOCK = 12 << 20
TOKENS_PER_RUN = 1 << 19
N_COMMON_WORDS = 1 << 16
SLICES_PER_COUNT = 1024


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts by id. Word ids are assigned in descending count order.

    The table is small because ``N`` tokens have fewer than ``sqrt(2 N)`` distinct counts.
    `BOUNDARY` is counted once per document, as its end marker, and `UNKNOWN` has a count of zero.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_types: int

    def step_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's index into ``counts``. Only rare words need their own binary search."""
        common_lookup = np.searchsorted(
            self.first_ids, np.arange(N_COMMON_WORDS), "right"
        )
        positions = common_lookup.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= N_COMMON_WORDS)
        positions[rare] = np.searchsorted(self.first_ids, ids[rare], "right")
        return positions - 1


def split_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, is_train: Column
) -> DataFrame:
    """Group ``docs`` into blocks whose ``tokens`` index a local ``words`` dictionary.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each entry in a block's
    ``docs`` has a unique ``row``, its ``id``, its ``n_words`` and a ``train`` flag. The word
    ``counts`` cover training documents only. Row numbers are non-deterministic, so the result must
    be materialized before use.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        coalesce(is_train, lit(False)).alias("train"),
        coalesce(text_col, lit("")).alias("text"),
    )
    doc_fields = (
        f"row: long, id: {column_type(docs, id_col)}, train: boolean, n_words: long"
    )
    columns = f"docs array<struct<{doc_fields}>>, tokens binary, words array<string>, counts array<long>"
    return texts.mapInArrow(_split, f"block long, {columns}")


def build_vocabulary(blocks: DataFrame) -> tuple[DataFrame, WordCounts]:
    """Return a materialized table of each training ``word`` and its ``id``, and the id counts."""
    spark = blocks.sparkSession
    entries = blocks.select(inline(arrays_zip("words", "counts"))).toDF("word", "n")
    totals = entries.filter(col("n") > 0).groupBy("word").agg(F.sum("n").alias("n"))
    n_train_docs = (
        blocks.select(explode("docs.train").alias("train")).filter("train").count()
    )
    with scratch_table(totals, "word-counts") as words:
        count_histogram = sorted(words.groupBy("n").count().collect(), reverse=True)
        counts, group_sizes = np.array(count_histogram, np.int64).reshape(-1, 2).T
        first_ids = FIRST_WORD + lengths_to_bounds(group_sizes)[:-1]
        id_offsets = spark.createDataFrame(
            pa.table({"n": counts, "first_id": first_ids})
        )
        ranked = add_group_row_number(words, "n", ["word"], "rank", SLICES_PER_COUNT)
        with_offsets = ranked.join(broadcast(id_offsets), "n")
        ids = with_offsets.select("word", (col("first_id") + col("rank")).alias("id"))
        return materialize(ids, "vocabulary"), WordCounts(
            np.concatenate([[BOUNDARY, UNKNOWN], first_ids]),
            np.concatenate([[n_train_docs, 0], counts]),
            n_tokens=n_train_docs + int(counts @ group_sizes),
            n_types=min(n_train_docs, 1) + int(group_sizes.sum()),
        )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each block's ``docs``, with ``tokens`` remapped to vocabulary ids or `UNKNOWN`."""
    id_mappings = (
        blocks.select("block", posexplode("words").alias("place", "word"))
        .join(vocabulary.hint("shuffle_hash"), "word")
        .repartition("block")
        .groupBy("block")
        .agg(collect_list("place").alias("places"), collect_list("id").alias("ids"))
    )
    with_mappings = blocks.select("block", "docs", "tokens").join(
        id_mappings, "block", "left"
    )
    return with_mappings.mapInArrow(
        _remap_token_ids, blocks.select("docs", "tokens").schema
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield chunks of documents and their token ids, with `BOUNDARY` appended to each document."""
    for batch in batches:
        for docs, tokens in zip(batch["docs"], batch["tokens"], strict=True):
            docs = pa.RecordBatch.from_struct_array(docs.values)
            ids = RaggedArray(
                parcels.unpack(tokens.as_py())[0],
                lengths_to_bounds(docs["n_words"].to_numpy()),
            )
            for chunk in slices_by_size(ids.lengths + 1, TOKENS_PER_RUN):
                chunk_ids = ids.values[ids.bounds[chunk.start] : ids.bounds[chunk.stop]]
                terminated_ids = np.insert(
                    chunk_ids, np.cumsum(ids.lengths[chunk]), BOUNDARY
                )
                yield docs[chunk], RaggedArray(
                    terminated_ids, lengths_to_bounds(ids.lengths[chunk] + 1)
                )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, TEXT_BYTES_PER_BLOCK):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        encoded = word_lists.values.dictionary_encode()
        empty_indices = np.flatnonzero(
            pc.binary_length(word_lists.values).to_numpy() == 0
        )
        bounds = word_lists.offsets.to_numpy()
        n_words = np.diff(bounds - np.searchsorted(empty_indices, bounds))
        tokens = np.delete(encoded.indices.to_numpy(), empty_indices)
        train_mask = np.repeat(batch["train"].to_numpy(zero_copy_only=False), n_words)
        docs = batch.drop_columns("text").append_column(
            "n_words", pa.array(n_words, pa.int64())
        )
        yield pa.record_batch(
            {
                "block": batch["row"][:1],
                "docs": to_list_array(docs.to_struct_array()),
                "tokens": [parcels.pack([tokens])],
                "words": to_list_array(encoded.dictionary),
                "counts": to_list_array(
                    np.bincount(tokens[train_mask], minlength=len(encoded.dictionary))
                ),
            }
        )


def _remap_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = batch[row : row + 1]
            tokens = parcels.unpack(block["tokens"][0].as_py())[0]
            id_lookup = np.full(tokens.max(initial=0) + 1, UNKNOWN)
            id_lookup[block["places"].flatten().to_numpy()] = (
                block["ids"].flatten().to_numpy()
            )
            yield pa.record_batch(
                {"docs": block["docs"], "tokens": [parcels.pack([id_lookup[tokens]])]}
            )
