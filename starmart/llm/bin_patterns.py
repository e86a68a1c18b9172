"""Which mixes of a few item sizes fill the fewest bins: cutting-stock patterns by column generation."""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How many items of each size to put in one bin so that their worth is greatest."""
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    value, chosen = np.zeros(capacity + 1), []
    while True:
        offers = np.where(room >= 0, value[np.maximum(room, 0)] + worth[:, None], -1.0)
        pick = offers.argmax(axis=0)
        better = offers[pick, np.arange(capacity + 1)]
        gain = better > value + 1e-12
        if not gain[capacity]:
            break
        chosen.append(np.where(gain, pick, -1))
        value = np.where(gain, better, value)
    pattern, left = np.zeros(len(sizes), np.int64), capacity
    for picks in reversed(chosen):
        if picks[left] >= 0:
            pattern[picks[left]] += 1
            left -= int(sizes[picks[left]])
    return pattern, float(worth @ pattern)


def bin_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 2e-4) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that all items fit into nearly the fewest bins.

    Solves the linear relaxation: the numbers are fractions, and at most as many
    patterns are used as there are sizes. Stops within ``gap`` of its optimum.
    """
    many = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    cost, amount = np.ones(many), counts / np.diag(basis)
    for _ in range(60 * many):
        worth = np.linalg.solve(basis.T, cost)
        if worth.min() < -1e-9:  # one item fewer of that size would do
            column, price = np.zeros(many), 0.0
            column[worth.argmin()] = -1.0
        else:
            pattern, value = best_pattern(sizes, np.maximum(worth, 0), capacity)
            if value <= 1 + gap:
                break
            column, price = pattern.astype(float), 1.0
        change = np.linalg.solve(basis, column)
        with np.errstate(divide="ignore", invalid="ignore"):
            limit = np.where(change > 1e-9, amount / change, np.inf)
        leaving = int(limit.argmin())
        step = limit[leaving]
        amount = np.maximum(amount - step * change, 0)
        amount[leaving], cost[leaving], basis[:, leaving] = step, price, column
    return [(basis[:, i].astype(np.int64), float(amount[i])) for i in range(many) if cost[i] and amount[i] > 0]
