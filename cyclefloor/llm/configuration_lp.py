"""Bin packing of a length histogram by the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of chunk lengths that fits in one sequence. The LP chooses how often
to use each one to cover the histogram with the fewest sequences. It is solved approximately with
multiplicative weights: each length has a price that decays as its demand is covered, and a knapsack
subproblem finds the highest-value configurations at those prices. The histogram has one entry per
length up to the capacity, so the cost does not grow with the corpus.
"""

from bisect import bisect_right
from collections import Counter

import numpy as np

# Chunk lengths in descending order.
Configuration = tuple[int, ...]

# (learning rate, step) pairs. A low rate suits histograms that can fill every sequence;
# higher rates let prices move far enough when some lengths are hard to combine.
SCHEDULES = ((0.02, 0.25), (0.2, 0.05), (1.0, 0.02))

# Accept configurations whose value is within this relative tolerance of the best.
TOLERANCE = 0.005
# Skip the remaining schedules once at most this fraction of the capacity is unused.
NEGLIGIBLE_WASTE = 0.0005
EPSILON = 1e-9


def plan_sequences(histogram: np.ndarray) -> dict[Configuration, int]:
    """Return the number of sequences per configuration that packs exactly the histogram's chunks.

    ``histogram[n]`` counts the chunks of length ``n``, from 0 up to the capacity. The LP solution
    is rounded down, and the few remaining chunks are packed by best fit.
    """
    remaining, plan = histogram.tolist(), Counter()
    for config, usage in solve_relaxation(histogram).items():
        plan[config] += _consume_pieces(config, int(usage * (1 + EPSILON)), remaining)
    lengths = [length for length, count in enumerate(remaining) if count]
    while lengths:
        config = _fill_by_best_fit(lengths, remaining)
        plan[config] += _consume_pieces(config, remaining[config[0]], remaining)
        for length in set(config):
            if not remaining[length]:
                lengths.remove(length)
    return dict(+plan)


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation and return each configuration's fractional usage."""
    lower_bound = (
        histogram @ np.arange(len(histogram), dtype=np.float64) / (len(histogram) - 1)
    )
    solutions = []
    for learning_rate, step in SCHEDULES:
        solutions.append(_multiplicative_weights(histogram, learning_rate, step))
        if solutions[-1].total() <= lower_bound * (1 + NEGLIGIBLE_WASTE) + 1:
            break
    return dict(min(solutions, key=Counter.total))


def knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    capacity = len(prices) - 1
    reversed_dp = np.zeros(capacity + 1)
    for space in range(1, capacity + 1):
        reversed_dp[capacity - space] = (
            prices[: space + 1] + reversed_dp[capacity - space :]
        ).max()
    return reversed_dp[::-1]


def _multiplicative_weights(
    histogram: np.ndarray, learning_rate: float, step: float
) -> Counter:
    """Cover up to a ``step`` fraction of each length's demand per round, then decay its price."""
    lengths = np.arange(len(histogram))
    demand = np.maximum(histogram, 1)
    uncovered = histogram.astype(np.float64)
    usage = Counter()
    prices = np.where(histogram > 0, lengths, 0.0)
    while uncovered.any():
        quota = np.minimum(uncovered, np.maximum(step * demand, 1))
        covered = _cover_at_prices(prices, quota, usage)
        uncovered -= covered
        uncovered[uncovered < EPSILON * demand] = 0
        prices *= np.exp(-learning_rate * covered / demand) * (uncovered > 0)
    return usage


def _cover_at_prices(
    prices: np.ndarray, quota: np.ndarray, usage: Counter
) -> np.ndarray:
    """Add near-optimal configurations to ``usage`` and return the demand covered per length.

    All configurations are backtracked from a single knapsack table, each from a different first
    length, skipping lengths whose quota is exhausted. Ties favour the longer length, since short
    chunks are easier to place later.
    """
    capacity = len(prices) - 1
    residual_value = knapsack(prices)[::-1]
    min_value = (1 - TOLERANCE) * residual_value[0]
    remaining = quota.copy()
    biased_prices = np.where(remaining > 0, prices * (1 + TOLERANCE), -np.inf)
    for first_length in np.flatnonzero(prices + residual_value >= min_value)[
        ::-1
    ].tolist():
        while remaining[first_length] > 0:
            config = [first_length]
            while True:
                scores = (
                    biased_prices[: capacity - sum(config) + 1]
                    + residual_value[sum(config) :]
                )
                if not (length := int(scores.argmax())):
                    break
                config.append(length)
            if (
                prices[config].sum() < (1 - TOLERANCE) * min_value
                and (remaining < quota).any()
            ):
                break
            counts = Counter(config)
            n_sequences = min(
                remaining[length] / count for length, count in counts.items()
            )
            usage[tuple(sorted(config, reverse=True))] += n_sequences
            for length, count in counts.items():
                remaining[length] -= n_sequences * count
                if remaining[length] < EPSILON * quota[length]:
                    remaining[length], biased_prices[length] = 0, -np.inf
    return quota - remaining


def _consume_pieces(
    config: Configuration, max_sequences: int, remaining: list[int]
) -> int:
    """Deduct chunks for up to ``max_sequences`` from ``remaining``; return the sequence count."""
    counts = Counter(config)
    n_sequences = min(
        max_sequences, *(remaining[length] // count for length, count in counts.items())
    )
    for length, count in counts.items():
        remaining[length] -= n_sequences * count
    return n_sequences


def _fill_by_best_fit(lengths: list[int], remaining: list[int]) -> Configuration:
    """Greedily fill one sequence with the longest chunks that fit. ``lengths`` must be sorted."""
    config = []
    space = len(remaining) - 1
    index = len(lengths)
    while (index := bisect_right(lengths, space, hi=index) - 1) >= 0:
        length = lengths[index]
        count = min(remaining[length], space // length)
        config += [length] * count
        space -= length * count
    return tuple(config)
