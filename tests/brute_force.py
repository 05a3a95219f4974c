"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence

from tests.support import collect_rows, run_sql
from troylake.specs import expand_statement

_MASK = 2**32 - 1


def select(snapshot: str, statement: str) -> list[tuple]:
    """Run a SQL statement and return its rows. It may reference shared relations such as `ticks` and `daily`."""
    return collect_rows(run_sql(snapshot, expand_statement(statement)))


def murmur3_key(text: str) -> int:
    """Return the absolute 32-bit Murmur3 hash (seed 42), mixing each tail byte as a separate signed block."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & _MASK

    data, state = text.encode(), 42
    aligned_length = len(data) - len(data) % 4
    blocks = [data[i : i + 4] for i in range(0, aligned_length, 4)] + [
        data[i : i + 1] for i in range(aligned_length, len(data))
    ]
    for block in blocks:
        mixed = (
            rotate_left(
                int.from_bytes(block, "little", signed=True) * 0xCC9E2D51 & _MASK, 15
            )
            * 0x1B873593
            & _MASK
        )
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK
    return min(state, 2**32 - state)


def thin_ticks(ticks: Iterable[tuple]) -> list[tuple]:
    """Downsample each currency's ticks in time order, keeping those at least 1% from the last retained price."""
    retained_ticks = []
    states = defaultdict(lambda: (0, None, 0))
    for currency, timestamp, price in sorted(ticks, key=lambda tick: tick[1:]):
        n_retained, reference_price, n_skipped = states[currency]
        if (
            reference_price is None
            or price / reference_price >= 1.01
            or price / reference_price <= 0.99
        ):
            retained_ticks.append(
                (currency, n_retained + 1, timestamp, price, reference_price, n_skipped)
            )
            states[currency] = n_retained + 1, price, 0
        else:
            states[currency] = n_retained, reference_price, n_skipped + 1
    return retained_ticks


def sigma_clip(prices: Sequence[float]) -> tuple[int, int, float, int]:
    """Iteratively clip at 3 sigma. Return (input count, inlier count, inlier mean, passes that removed outliers)."""
    remaining, n_passes = list(prices), 0
    while True:
        mean = statistics.fmean(remaining)
        max_deviation = 3 * statistics.pstdev(remaining) + 1e-9 * mean
        inliers = [price for price in remaining if abs(price - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            return len(prices), len(remaining), mean, n_passes
        remaining, n_passes = inliers, n_passes + 1


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def evaluate_garch(
    returns: Sequence[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Return the log-likelihood and one-step volatility forecast of a GARCH(1,1) model with variance targeting."""
    long_run_variance = variance = statistics.fmean(value**2 for value in returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(variance) + value**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, math.sqrt(variance)
