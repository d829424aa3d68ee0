"""Solve the bin packing configuration linear program (LP) over a histogram of piece lengths.

A configuration is a combination of lengths that fits in one sequence. The LP chooses how often to
use each configuration so that all pieces are covered by the fewest sequences (Gilmore and Gomory,
1961). Its size depends only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort

import numpy as np

# The (length, multiplicity) pairs of one sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
Plan = list[tuple[Configuration, int]]

_STEPS_PER_PRICING = 100
_PRICE_RATE = 0.001
_USE_RATE = 6.0
# Usage at which a configuration enters or leaves the pool, as a fraction of its maximum usage.
_ENTERING_SHARE = 1e-3
_LEAVING_SHARE = 1e-5


def plan_sequences(histogram: np.ndarray, n_pricings: int = 60) -> Plan:
    """Return (configuration, sequence count) pairs that cover exactly the pieces in `histogram`.

    `histogram[n]` counts the pieces of length `n`, from 0 to the capacity. The fractional solution
    is rounded down, then up where enough pieces remain. The rest is packed by best-fit decreasing.
    """
    remaining = histogram.tolist()
    usages = solve_fractional(histogram, n_pricings)
    plan = []
    for configuration in sorted(usages, key=_total_length, reverse=True):
        plan += _fill_sequences(configuration, int(usages[configuration]), remaining)
    for configuration in sorted(usages, key=lambda c: usages[c] % 1, reverse=True):
        if usages[configuration] % 1 > 0.25 and all(
            remaining[n] >= multiplicity for n, multiplicity in configuration
        ):
            plan += _fill_sequences(configuration, 1, remaining)
    return _best_fit_decreasing(plan, remaining)


def solve_fractional(
    histogram: np.ndarray, n_pricings: int
) -> dict[Configuration, float]:
    """Return each configuration's fractional usage, using primal-dual multiplicative weights.

    Each length has a dual price, which increases while its pieces are under-covered and decreases
    while they are over-covered. Each configuration has a usage, which increases while the total
    price of its pieces exceeds its cost of one sequence. Between rounds of updates, a knapsack
    pricing step finds the highest-value configurations at the current prices.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    prices = np.where(histogram > 0, np.arange(capacity + 1) / capacity, 0)
    usages = {
        ((n, capacity // n),): histogram[n] / (capacity // n) for n in lengths.tolist()
    }

    def max_usage(configuration: Configuration) -> float:
        return min(histogram[n] / multiplicity for n, multiplicity in configuration)

    for _ in range(n_pricings if usages else 0):
        usages = {
            c: usage
            for c, usage in usages.items()
            if usage > _LEAVING_SHARE * max_usage(c)
        }
        for configuration in _solve_pricing_knapsack(prices, lengths):
            initial_usage = _ENTERING_SHARE * max_usage(configuration)
            usages[configuration] = max(usages.get(configuration, 0), initial_usage)
        usages, prices = _update_weights(usages, prices, histogram)
    return usages


def _solve_pricing_knapsack(
    prices: np.ndarray, lengths: np.ndarray
) -> list[Configuration]:
    """Find the highest-value configuration containing each length, with one unbounded knapsack."""
    capacity = len(prices) - 1
    best_values, solutions = np.zeros(capacity), [{}]
    for size in range(1, capacity):
        # Lengths with no pieces have a zero price, so they represent unused capacity.
        candidates = prices[size:0:-1] + best_values[:size]
        remainder = int(candidates.argmax())
        best_values[size] = candidates[remainder]
        has_pieces = prices[size - remainder] > 0
        solutions.append(
            _add_pieces(solutions[remainder], size - remainder, 1)
            if has_pieces
            else solutions[remainder]
        )
    return [
        _to_configuration(_add_pieces(solutions[capacity - n], n, 1))
        for n in lengths.tolist()
    ]


def _update_weights(
    usages: dict[Configuration, float], prices: np.ndarray, histogram: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    entries = [
        (i, n, multiplicity)
        for i, configuration in enumerate(usages)
        for n, multiplicity in configuration
    ]
    config_idx, length, multiplicity = np.array(entries).T.copy()
    usage = np.array(list(usages.values()))
    for _ in range(_STEPS_PER_PRICING):
        coverage = np.bincount(length, multiplicity * usage[config_idx], len(histogram))
        demand_ratio = np.clip(histogram / np.maximum(coverage, 1e-12), 0.1, 10)
        new_prices = np.where(
            histogram > 0, np.maximum(prices * demand_ratio**_PRICE_RATE, 1e-9), 0
        )
        # Include the price change in the usage update to damp primal-dual oscillation.
        adjusted_prices = _USE_RATE * new_prices + (new_prices - prices) / _PRICE_RATE
        gain = (
            np.bincount(config_idx, multiplicity * adjusted_prices[length]) - _USE_RATE
        )
        usage = usage * np.exp(np.clip(gain, -1, 1))
        prices = new_prices
    return dict(zip(usages, usage.tolist())), prices


def _fill_sequences(
    configuration: Configuration, count: int, remaining: list[int]
) -> Plan:
    """Fill up to `count` sequences, decrementing `remaining` and skipping exhausted lengths."""
    plan = []
    while count and (
        available := tuple(
            (n, min(m, remaining[n])) for n, m in configuration if remaining[n]
        )
    ):
        n_sequences = min(
            count, *(remaining[n] // multiplicity for n, multiplicity in available)
        )
        for n, multiplicity in available:
            remaining[n] -= multiplicity * n_sequences
        plan.append((available, n_sequences))
        count -= n_sequences
    return plan


def _best_fit_decreasing(plan: Plan, remaining: list[int]) -> Plan:
    """Add the `remaining` pieces, longest first, to the fullest sequences that can fit them."""
    capacity = len(remaining) - 1
    bins = sorted(
        (capacity - _total_length(c), c, count)
        for c, count in [*plan, ((), sum(remaining))]
    )
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, configuration, count = bins.pop(bisect_left(bins, (length,)))
            multiplicity = min(free_space // length, remaining[length])
            n_sequences = min(count, remaining[length] // multiplicity)
            remaining[length] -= multiplicity * n_sequences
            extended = _to_configuration(
                _add_pieces(dict(configuration), length, multiplicity)
            )
            insort(bins, (free_space - length * multiplicity, extended, n_sequences))
            if count > n_sequences:
                insort(bins, (free_space, configuration, count - n_sequences))
    return [(configuration, count) for _, configuration, count in bins if configuration]


def _add_pieces(
    piece_counts: dict[int, int], length: int, multiplicity: int
) -> dict[int, int]:
    return piece_counts | {length: piece_counts.get(length, 0) + multiplicity}


def _to_configuration(piece_counts: dict[int, int]) -> Configuration:
    return tuple(sorted(piece_counts.items(), reverse=True))


def _total_length(configuration: Configuration) -> int:
    return sum(length * multiplicity for length, multiplicity in configuration)
