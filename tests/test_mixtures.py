"""Mixtures of pollutants found in made-up readings."""

import numpy as np
import pytest

from smogscope.config import POLLUTANTS
from smogscope.models.mixtures import activities, best_amounts, find_mixtures

COLUMNS = "id INT, " + ", ".join(f"{p} DOUBLE" for p in POLLUTANTS)


def test_best_amounts_are_optimal():
    """No amount can grow or shrink to come closer (the conditions for an optimum)."""
    rng = np.random.default_rng(4)
    for k in (1, 3, 5):
        profiles = rng.random((k, 8)) * (rng.random((k, 8)) < 0.6)
        profiles[0] = profiles[-1]
        rows = rng.random((200, 8))
        rows[:5] = 0
        found, gain = best_amounts(profiles @ profiles.T, rows @ profiles.T)
        slope = (found @ profiles - rows) @ profiles.T
        assert found.min() >= 0 and slope.min() > -1e-9 and np.abs(slope * found).max() < 1e-9
        assert ((rows - found @ profiles) ** 2).sum(axis=1) == pytest.approx((rows**2).sum(axis=1) - gain)


def _multiplied(x, rng, steps=1500):
    """Squared error that plain multiplicative updates reach from one random start."""
    w, h = rng.random((len(x), 5)), rng.random((5, x.shape[1]))
    for _ in range(steps):
        h *= w.T @ x / np.maximum(w.T @ w @ h, 1e-12)
        w *= x @ h.T / np.maximum(w @ h @ h.T, 1e-12)
    return ((x - w @ h) ** 2).sum()


def test_mixtures_come_as_close_as_random_starts(spark):
    rng = np.random.default_rng(9)
    planted = rng.random((6, 8)) * (rng.random((6, 8)) < 0.5)
    x = rng.exponential(1, (300, 6)) * (rng.random((300, 6)) < 0.5) @ planted + 0.05 * rng.random((300, 8))
    x[:, 3] = 0
    x[:100] = x[0]
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)] + [(-1, *[None] * 8)], COLUMNS)
    found = find_mixtures(rows, ["id"])
    assert found.profiles.min() >= 0 and found.profiles.sum(axis=1) == pytest.approx(np.ones(5))
    assert list(found.activity) == sorted(found.activity, reverse=True) and found.means[3] == 0
    active = {r.id: r.activities for r in activities(rows, found, ["id"]).collect()}
    assert set(active) == set(range(300))
    active = np.array([active[i] for i in range(300)])
    assert active.mean(axis=0) == pytest.approx(found.activity)
    scaled = x / np.where(x.mean(axis=0) > 0, x.mean(axis=0), 1)
    assert ((scaled - active @ found.profiles) ** 2).sum() <= 1.02 * min(_multiplied(scaled, rng) for _ in range(6))
    again = find_mixtures(rows.repartition(5), ["id"])
    assert again.profiles == pytest.approx(found.profiles, abs=1e-6)
    assert find_mixtures(rows.where("id < 0"), ["id"]) is None
