"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017), stored as one memory-mappable file.

Each level lists the children of the previous level's nodes, grouped by parent. Its *pointers* hold
the offset of each parent's first child. Its *words* are also made monotonic, by adding the last
value stored for the previous parent to each child. A child lookup is therefore a successor search
relative to its context. Each node's value is stored as a one-byte index into its level's codebook.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cyclefloor.llm import elias_fano
from cyclefloor.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    segment_ids,
    run_bounds,
)

N_CODES = 256


class TrieLevel(NamedTuple):
    """The sorted distinct prefixes of one length, and the node index of each n-gram's prefix."""

    parents: np.ndarray
    words: np.ndarray
    node_of_ngram: np.ndarray


def build_trie_levels(ngrams: Sequence[np.ndarray]) -> list[TrieLevel]:
    """Build trie levels from n-grams given as one column of word ids per position."""
    levels = []
    nodes = np.zeros(len(ngrams[0]), np.int64)
    for words in ngrams:
        bits = int(words.max(initial=0)).bit_length()
        unique_keys, nodes = _factorize(nodes << bits | words)
        levels.append(
            TrieLevel(unique_keys >> bits, unique_keys & ((1 << bits) - 1), nodes)
        )
    return levels


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise into `N_CODES` equal-width bins, returning the codes and a codebook of bin means."""
    bin_width = max(float(np.ptp(values)), 1e-9) / N_CODES
    codes = np.minimum((values - values.min()) / bin_width, N_CODES - 1).astype(
        np.uint8
    )
    return codes, np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)


def serialize_trie(
    levels: Sequence[TrieLevel], values: Sequence[np.ndarray]
) -> pa.Buffer:
    """Serialize a non-empty trie, with one value per node of each level, as an Arrow IPC file."""
    sections, n_parents = {}, 1
    for depth, (level, level_values) in enumerate(zip(levels, values, strict=True)):
        sibling_bounds = run_bounds(level.parents)
        bases = lengths_to_bounds(level.words[sibling_bounds[1:] - 1] + 1)[:-1]
        sequences = {
            "words": level.words + 1 + np.repeat(bases, np.diff(sibling_bounds)),
            "pointers": lengths_to_bounds(
                np.bincount(level.parents, minlength=n_parents)
            ),
        }
        parts = dict(zip(("codes", "codebook"), quantise(level_values), strict=True))
        for name, sequence in sequences.items():
            parts[f"{name}_high"], parts[f"{name}_low"] = elias_fano.encode(sequence)
        sections |= {
            f"{depth}/{name}": to_list_array(part) for name, part in parts.items()
        }
        n_parents = len(level.words)

    batch = pa.record_batch(sections)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


class NgramTrie:
    """A reader that queries the output of `serialize_trie` in place, without decoding it."""

    def __init__(self, buffer: pa.Buffer) -> None:
        batch = pa.ipc.open_file(buffer).get_batch(0)
        self._sections = {
            name: batch[name].values.to_numpy() for name in batch.schema.names
        }

    def longest_match(
        self, ngrams: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of each n-gram's longest matching prefix, or 0 if none.

        Each distinct prefix is looked up once, in sorted order.
        """
        node = np.zeros(1, np.int64)
        length = np.zeros(1, np.int8)
        value = np.zeros(1)
        levels = build_trie_levels(ngrams)
        for depth, level in enumerate(levels):
            node = node[level.parents]
            length = length[level.parents]
            value = value[level.parents]
            active = np.flatnonzero(length == depth)
            child, exists = self._children(depth, node[active], level.words[active])
            found, child = active[exists], child[exists]
            codes = self._sections[f"{depth}/codes"]
            codebook = self._sections[f"{depth}/codebook"]
            node[found], length[found], value[found] = (
                child,
                depth + 1,
                codebook[codes[child]],
            )
        return length[levels[-1].node_of_ngram], value[levels[-1].node_of_ngram]

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pointers = self._sequence(depth, "pointers")
        encoded_words = self._sequence(depth, "words")
        sibling_bounds = run_bounds(parents)
        contexts = parents[sibling_bounds[:-1]]
        sizes = np.diff(sibling_bounds)
        begin = pointers[contexts]
        end = pointers[contexts + 1]
        base = np.where(begin > 0, encoded_words[np.maximum(begin - 1, 0)], 0)
        index, is_exact = encoded_words.successor(np.repeat(base, sizes) + words + 1)
        return index, is_exact & (index < np.repeat(end, sizes))

    def _sequence(self, depth: int, name: str) -> elias_fano.EliasFano:
        parts = (self._sections[f"{depth}/{name}_{part}"] for part in ("high", "low"))
        return elias_fano.EliasFano(*parts)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them.

    A direct sort is several times faster than argsort, so the original indices are packed into the
    keys' unused bits when they fit.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    bounds = run_bounds(packed >> bits)
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & ((1 << bits) - 1)] = segment_ids(bounds)
    return packed[bounds[:-1]] >> bits, inverse
