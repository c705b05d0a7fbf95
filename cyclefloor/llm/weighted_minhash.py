"""Improved consistent weighted sampling (Ioffe, 2010) and exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np

from cyclefloor.llm.arrays import find_sorted, mix64

ELEMENTS_PER_BLOCK = 256


class WeightedSet(NamedTuple):
    """Sorted 64-bit ``elements`` and their positive ``weights``.

    ``total`` may exceed the sum of the weights. The difference is the weight of elements unique to
    this set, which need not be listed because they only contribute to the union.
    """

    elements: np.ndarray
    weights: np.ndarray
    total: float


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    right_matches, left_matches = find_sorted(left.elements, right.elements)
    intersection = float(
        np.minimum(left.weights[left_matches], right.weights[right_matches]).sum(
            dtype=np.float64
        )
    )
    return intersection / (left.total + right.total - intersection)


class ConsistentSampler:
    """Draws samples whose collision probability is the weighted Jaccard similarity of two sets."""

    def __init__(self, n_samples: int) -> None:
        # Multiplying five hashes of an element by these gives its five uniform variates per sample.
        seeds = mix64(np.arange(5 * n_samples)).reshape(5, n_samples, 1)
        self._multipliers = seeds.astype(np.uint32) | np.uint32(1)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantised weight for each sample."""
        sample_ids = np.arange(self._multipliers.shape[1])
        min_log_a = np.full(len(sample_ids), np.inf, np.float32)
        selected = np.zeros(len(sample_ids), np.int64)
        levels = np.zeros(len(sample_ids), np.int64)
        hashes = mix64(elements + np.arange(5)[:, None]).astype(np.uint32) | np.uint32(
            1
        )
        log_weights = np.log(weights.astype(np.float32))
        for start in range(0, len(elements), ELEMENTS_PER_BLOCK):
            block = slice(start, start + ELEMENTS_PER_BLOCK)
            log_a, level = self._draw(hashes[:, None, block], log_weights[block])
            argmin = log_a.argmin(axis=1)
            improved = np.flatnonzero(log_a[sample_ids, argmin] < min_log_a)
            min_log_a[improved], levels[improved] = (
                log_a[improved, argmin[improved]],
                level[improved, argmin[improved]],
            )
            selected[improved] = elements[block][argmin[improved]]
        return mix64(mix64(selected) + levels.view(np.uint64))

    def _draw(
        self, hashes: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the paper's ``ln a`` and level ``t``, with ``r`` and ``c`` from Gamma(2, 1)."""
        bits = hashes * self._multipliers
        bits >>= 8
        bits |= 1
        uniform = bits.view(np.int32).astype(np.float32)
        uniform *= np.float32(2.0**-24)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(log_weights / r + beta)
        return np.log(c) - r * (level - beta + 1), level


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive samples to an LSH key. Identical bands get the same key."""
    positional_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
