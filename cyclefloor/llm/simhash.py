"""64-bit SimHash of sliding windows, and exhaustive search within a Hamming radius."""

import numpy as np

from cyclefloor.llm.arrays import lengths_to_bounds, concat_ranges, slices_by_size

BITS, N_BLOCKS, BLOCK_BITS = 64, 4, 16
PAIRS_PER_STEP = 1 << 18


class WindowHasher:
    """Prefix sums of the feature bits, which give any window's bit counts in one subtraction.

    Each of the 64 counts has a lane just wide enough for ``max_size``. Sums are taken over whole
    machine words: they overflow and carry between lanes, but both cancel out on subtraction.
    """

    def __init__(self, features: np.ndarray, max_size: int) -> None:
        self._lane = np.min_scalar_type(max_size)
        feature_bits = np.zeros((len(features) + 1, BITS), self._lane)
        feature_bits[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, BITS)
        self._sums = np.cumsum(feature_bits.view(np.uint64), axis=0)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each window of ``size`` features."""
        counts = (self._sums[size:] - self._sums[:-size]).view(self._lane)
        return np.packbits(counts.ravel() > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` bits of each other differ in at most ``(radius - b) // 4`` bits
    in some block ``b`` of their four. Each fingerprint is indexed under every value within that
    distance of each of its blocks, so four lookups find all matches within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        self._tables = []
        for block_index, block in enumerate(_split_fingerprints(fingerprints)):
            flip_masks = masks[
                np.bitwise_count(masks) <= max(radius - block_index, 0) // N_BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=1 << BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_bounds(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) index pairs within the radius. Pairs may repeat."""
        pairs = [np.zeros((2, 0), np.int64)]
        for block, (is_occupied, bounds, postings) in zip(
            _split_fingerprints(queries), self._tables, strict=True
        ):
            hit_query_ids = np.flatnonzero(is_occupied.take(block))
            keys = block[hit_query_ids].astype(np.int64)
            starts = bounds.take(keys)
            lengths = bounds[1:].take(keys) - starts
            for chunk in slices_by_size(lengths, PAIRS_PER_STEP):
                query_ids = np.repeat(hit_query_ids[chunk], lengths[chunk])
                candidate_ids = postings.take(
                    concat_ranges(starts[chunk], lengths[chunk])
                )
                distances = np.bitwise_count(
                    queries.take(query_ids) ^ self._fingerprints.take(candidate_ids)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.append(np.stack([query_ids[matches], candidate_ids[matches]]))
        return tuple(np.concatenate(pairs, axis=1))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
