"""Vectorised hashing of the characters, words and n-grams in a batch of texts.

No step creates a Python object per word. Batches are limited to about a megabyte, so that the
arrays stay in the CPU cache; a longer text gets its own batch and is never truncated.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    slices_by_size,
)

BATCH_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 64

SPACE, WORD, SYMBOL = 0, 1, 2

# An odd multiplier for polynomial hashes modulo 2 ** 64.
HASH_BASE = 0x9FB21C651E98DF25


class RaggedArray(NamedTuple):
    """One sequence per text: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each text."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the text at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``max_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    return slices_by_size(sizes, max_bytes)


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def code_points(texts: pa.Array, lower_case: bool = True) -> RaggedArray:
    """Return each text's code points, padded with a space on each side. Null counts as empty."""
    texts = texts.fill_null("")
    strings = (pc.utf8_lower(texts) if lower_case else texts).to_pylist()
    padded = f" {'  '.join(strings)} " if strings else ""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    return RaggedArray(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), lengths_to_bounds(lengths)
    )


def character_kinds(codes: np.ndarray) -> np.ndarray:
    """Classify code points as `WORD` (letters, marks, digits), `SPACE` (whitespace) or `SYMBOL`."""
    is_present = np.zeros(max(int(codes.max(initial=0)) + 1, 256), bool)
    is_present[:256] = is_present[codes[codes > 255]] = True
    kinds = np.zeros(len(is_present), np.uint8)
    kinds[is_present] = [
        _classify_character(chr(code)) for code in np.flatnonzero(is_present).tolist()
    ]
    return kinds.take(codes)


def hash_spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:stop]`` in constant time per span."""
    powers = np.cumprod(np.full(len(values) + 1, HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    # Scale every span to a common power, then divide it out to make the hash position-independent.
    aligned = (prefix_sums[stops] - prefix_sums[starts]) * powers[len(values) - starts]
    return mix64(aligned * np.uint64(pow(HASH_BASE, -len(values), 1 << 64)))


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each word after lowercasing. Words are runs of letters, marks and digits."""
    codes, bounds = code_points(texts)
    in_word = character_kinds(codes) == WORD
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[0::2]
    stops = word_boundaries[1::2]
    return RaggedArray(
        hash_spans(codes, starts, stops), np.searchsorted(starts, bounds)
    )


def shingle_hashes(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each ``size``-word shingle. A shorter text is one shingle, unless it has no words."""
    widths = np.minimum(words.lengths, size)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    stops = starts + np.repeat(widths, counts)
    return RaggedArray(
        hash_spans(words.values, starts, stops), lengths_to_bounds(counts)
    )


def ngram_presence(sequences: RaggedArray, max_n: int, bits: int) -> RaggedArray:
    """Return each text's sorted, distinct ``bits``-bit n-gram hashes, for n from 1 to ``max_n``."""
    n_texts = len(sequences.bounds) - 1
    n_values = len(sequences.values)
    key_type = np.uint32 if (n_texts + 1) << bits < 1 << 32 else np.uint64
    first_keys = np.arange(n_texts + 1, dtype=key_type) << bits
    text_keys = np.repeat(first_keys[:-1], sequences.lengths)
    values = sequences.values.astype(np.uint32, copy=False)

    keys = np.empty((max_n, n_values), key_type)
    ngram_hashes = np.ones(n_values, np.uint32)
    for shift in range(max_n):
        ngram_hashes ^= ngram_hashes >> 15
        ngram_hashes[: max(n_values - shift, 0)] += values[shift:]
        ngram_hashes *= np.uint32(HASH_BASE >> 32 | 1)
        np.bitwise_or(text_keys, ngram_hashes >> (32 - bits), out=keys[shift])
        # N-grams that would run past the end of their text get a sentinel key that sorts last.
        n_incomplete = np.minimum(sequences.lengths, shift)
        keys[
            shift, concat_ranges(sequences.bounds[1:] - n_incomplete, n_incomplete)
        ] = first_keys[-1]

    keys = keys.ravel()
    keys.sort()
    keep_mask = keys < first_keys[-1]
    keep_mask[1:] &= keys[1:] != keys[:-1]
    keys = keys[keep_mask]
    return RaggedArray(
        (keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys, first_keys)
    )


def count_within_texts(
    hashes: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash) pairs in sorted order, with their counts."""
    values = hashes.values.copy()
    text_indices = segment_ids(hashes.bounds)
    for start, stop in zip(
        hashes.bounds[:-1].tolist(), hashes.bounds[1:].tolist(), strict=True
    ):
        values[start:stop].sort()
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = (values[1:] != values[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return (
        text_indices[run_starts],
        values[run_starts],
        np.diff(run_starts, append=len(values)),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return WORD if unicodedata.category(character)[0] in "LMN" else SYMBOL
