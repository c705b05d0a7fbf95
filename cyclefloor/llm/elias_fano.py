"""Elias-Fano encoding of monotone sequences, with vectorized random access and successor search.

For ``n`` values below ``u``, the low ``log2(u / n)`` bits are stored verbatim. The high bits are
unary-coded: the value at index ``i`` sets bit ``high + i``. This costs two bits per value on top
of the low bits.
"""

import numpy as np

from cyclefloor.llm.arrays import lengths_to_bounds

# Low bits are read with one unaligned 64-bit load, which may start up to 7 bits before the value.
MAX_LOW_BITS = 56

# Lookup table from each byte value to the positions of its set bits, in ascending order.
SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative, non-decreasing values as byte arrays of their high and low bits."""
    n_values = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(n_values, 1)).bit_length() - 1, 0), MAX_LOW_BITS)
    high = np.zeros(((max_value >> width) + n_values) // 64 * 64 + 64, bool)
    high[(values >> width) + np.arange(n_values)] = True
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    # The trailing bytes store the width and also pad the final 64-bit load.
    low = np.append(np.packbits(low, bitorder="little"), np.full(8, width, np.uint8))
    return np.packbits(high, bitorder="little"), low


class EliasFano:
    """Zero-copy reader for the two arrays returned by `encode`, which may be memory-mapped."""

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self._words = high.view("<u8")
        self._width = int(low[-1])
        self._low_windows = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._ones_before, indices, "right") - 1
        bit = 64 * word + _select_in_words(
            self._words[word], indices - self._ones_before[word]
        )
        return (bit - indices) << self._width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        indices = self._count_below(high)
        bucket_end = self._count_below(high + 1)
        active = np.flatnonzero(bucket_end - indices > 1)
        start = indices[active]
        size = (bucket_end - indices)[active]
        target_low = low[active]
        # Binary search within each bucket, dropping completed searches every two steps.
        while len(active):
            for _ in range(2):
                half = size >> 1
                start += half * (self._low_bits(start + half) < target_low)
                size -= half
            indices[active], keep = start, np.flatnonzero(size > 1)
            active = active[keep]
            start = start[keep]
            size = size[keep]
            target_low = target_low[keep]
        indices += (indices < bucket_end) & (self._low_bits(indices) < low)
        return indices, (indices < bucket_end) & (self._low_bits(indices) == low)

    def _count_below(self, high: np.ndarray) -> np.ndarray:
        """Count values with smaller high bits: the 1s before the 0 ending the previous bucket."""
        zero_rank = np.clip(high - 1, 0, self._zeros_before[-1] - 1)
        word = np.searchsorted(self._zeros_before, zero_rank, "right") - 1
        bit = 64 * word + _select_in_words(
            ~self._words[word], zero_rank - self._zeros_before[word]
        )
        return np.where(high > 0, bit - zero_rank, 0)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        return self._low_windows[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._width) - 1
        )


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Locate the set bit of the given rank in each word, using cumulative per-byte popcounts."""
    byte_lsbs = np.uint64(0x0101010101010101)
    byte_msbs = np.uint64(0x8080808080808080)
    ranks = ranks.astype(np.uint64)
    prefix_sums = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * byte_lsbs
    shift = (
        np.bitwise_count(((ranks * byte_lsbs | byte_msbs) - prefix_sums) & byte_msbs)
        << 3
    )
    lookup_index = (words >> shift & 0xFF) << 3 | (
        ranks - (prefix_sums << 8 >> shift & 0xFF)
    )
    return shift + SELECT_IN_BYTE.take(lookup_index.view(np.int64))
