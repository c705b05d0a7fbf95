"""Tokenization of whole documents, using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    flatten_list_array,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from cyclefloor.llm.frames import column_type
from cyclefloor.llm.text import RaggedArray, text_batches, text_slices

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKEN_TYPE = np.dtype("<u4")

TEXT_BYTES_PER_VOCABULARY = 32 << 20
WORDS_PER_CALL = 512

# A plain word is a stem of Latin-1 letters, optionally followed by ASCII punctuation.
STEM_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD = f"^(?P<stem>[{STEM_LETTERS}]+)(?P<rest>[[:punct:]]*)$"


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], file_name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition to ship with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    """Encode each text as token ids, without adding special tokens."""
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    bounds = lengths_to_bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), TOKEN_TYPE, bounds[-1]), bounds
    )


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_length``.

    Each output row has the document id, the zero-based ``piece`` index, the piece's ``start`` and
    ``length`` in tokens, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text yields only ``end_id``. Every row of ``docs`` is a separate document, even if its id is
    null or duplicated.

    Set ``by_word`` for a tokenizer that drops whitespace, so that a text's ids are the
    concatenation of its words' ids. Each distinct word in a batch is then encoded only once, which
    is several times faster.
    """
    definition = read_tokenizer(tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if by_word else TextEncoder)(definition)
        for batch in text_batches(batches, TEXT_BYTES_PER_VOCABULARY):
            chunks = [batch[row_slice] for row_slice in text_slices(batch["text"])]
            encoded = encoder.encode([chunk["text"] for chunk in chunks])
            for chunk, ids in zip(chunks, encoded, strict=True):
                yield _split_into_pieces(chunk["id"], ids, end_id, max_length)

    schema = f"id {column_type(docs, id_col)}, piece int, start long, length long, ids binary"
    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("id", id_col)


class TextEncoder:
    """Encodes whole texts directly with the tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)

    def encode(self, batches: list[pa.Array]) -> Iterator[RaggedArray]:
        """Yield the token ids for each batch of texts."""
        return (encode_texts(self._tokenizer, texts.to_pylist()) for texts in batches)


class WordEncoder:
    """Encodes each distinct word once, then concatenates the words' token ids for each text.

    Most of a tokenizer's time goes into normalisation and pre-tokenization. If a probe shows that
    it normalises stems character by character and splits them from punctuation, stems bypass those
    steps and go straight to its model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._spelling = {
            ord(letter): "".join(self._split(letter)) for letter in STEM_LETTERS
        }
        normalized = STEM_LETTERS.translate(self._spelling)
        self._parts_stems = all(
            self._split(STEM_LETTERS + punct) == [normalized, *self._split(punct)]
            for punct in string.punctuation
        )

    def encode(self, batches: list[pa.Array]) -> Iterator[RaggedArray]:
        """Yield the token ids for each batch of texts."""
        word_lists = [pc.ascii_split_whitespace(texts) for texts in batches]
        word_bounds = [words.offsets.to_numpy() for words in word_lists]
        words = pa.chunked_array(
            [words.values for words in word_lists]
        ).dictionary_encode()
        del word_lists
        ids_by_word = self._encode_words(words.chunk(0).dictionary)
        for chunk, bounds in zip(words.chunks, word_bounds, strict=True):
            ids, id_bounds = flatten_list_array(ids_by_word.take(chunk.indices))
            yield RaggedArray(ids, id_bounds[bounds])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._parts_stems:
            return self._encode_in_full(words)
        stems, remainders = pc.extract_regex(words, PLAIN_WORD).flatten()
        normalized = " ".join(stems.fill_null("").to_pylist()).translate(self._spelling)
        stems = pc.split_pattern([normalized], " ").values.dictionary_encode()
        remainders = pc.coalesce(remainders, words).dictionary_encode()
        parts = [
            self._encode_stems(stems.dictionary),
            self._encode_in_full(remainders.dictionary),
        ]
        index_pairs = np.column_stack(
            [stems.indices, remainders.indices.to_numpy() + len(parts[0])]
        )
        ids, bounds = flatten_list_array(
            pa.concat_arrays(parts).take(index_pairs.ravel())
        )
        return to_list_array(ids, bounds[::2])

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        bounds = array("q", [0])
        for stem in stems.to_pylist():
            ids.extend([token.id for token in tokenize(stem)])
            bounds.append(len(ids))
        return to_list_array(np.asarray(ids, TOKEN_TYPE), np.asarray(bounds))

    def _encode_in_full(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_TYPE))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_bounds(np.concatenate(counts))
        )

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the strings the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: RaggedArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
    doc_lengths = ids.lengths + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_index = segment_ids(lengths_to_bounds(n_pieces))
    piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(doc_lengths[doc_index] - piece * max_length, max_length)
    offsets = (lengths_to_bounds(length) * TOKEN_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(terminated_ids)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece.astype(np.int32),
            "start": piece * max_length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )
