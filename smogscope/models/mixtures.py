"""Pollutant mixtures found in the readings alone, as a check on the rule labels.

Every reading is taken as a sum of a few fixed mixtures (profiles), each in some
non-negative amount (activity). Profiles and activities are found by turns: with
one side fixed, the best other side is a small least-squares problem. Random
starts are compared on a bounded sample; the best then follow all readings,
where a step needs only sums of products of the activities and amounts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.config import POLLUTANTS, SEED

PROFILES = 5
STARTS = 16
# Starts that follow all readings.
FINALISTS = 3
# Readings that random starts are compared on, at most.
START_ROWS = 4_000
START_STEPS = 400
# Steps over all readings, at most, and the least relative gain that is worth another.
STEPS = 40
LEAST_GAIN = 1e-4


class Mixtures(NamedTuple):
    """Profiles (each sums to 1) over the pollutants, the most active first; how
    active each is in the mean reading; and each pollutant's mean."""

    profiles: np.ndarray
    activity: np.ndarray
    means: np.ndarray


def best_amounts(gram: np.ndarray, cross: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row c of ``cross`` the non-negative w that makes w gram w - 2 w c
    least, and by how much that lies below 0.

    The best w solves the plain problem on the parts where it is not 0, so with
    a handful of parts every choice of them is tried.
    """
    best, gain = np.zeros_like(cross), np.zeros(len(cross))
    for size in range(1, len(gram) + 1):
        for chosen in map(list, combinations(range(len(gram)), size)):
            own, given = gram[np.ix_(chosen, chosen)], cross[:, chosen]
            amounts = np.maximum(given @ np.linalg.pinv(own, hermitian=True), 0)
            gained = (amounts * (2 * given - amounts @ own)).sum(axis=1)
            better = gained > gain
            gain[better] = gained[better]
            best[better] = 0
            best[np.ix_(better, chosen)] = amounts[better]
    return best, gain


def _shares(profiles: np.ndarray) -> np.ndarray:
    """Profiles scaled to sum to 1; one that vanished starts again as an even mixture."""
    total = profiles.sum(axis=1, keepdims=True)
    return np.where(total > 0, profiles / np.where(total > 0, total, 1), 1 / profiles.shape[1])


def _step(rows: np.ndarray, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Products of the best activities with each other and with the rows (their
    own sums last), and the squared error that they leave."""
    active, gain = best_amounts(profiles @ profiles.T, rows @ profiles.T)
    return active.T @ active, active.T @ np.column_stack([rows, np.ones(len(rows))]), float((rows**2).sum() - gain.sum())


def fit_from(rows: np.ndarray, profiles: np.ndarray, steps: int = START_STEPS) -> tuple[float, np.ndarray]:
    """Squared error and profiles that one start reaches on a small set of rows."""
    last = np.inf
    for _ in range(steps):
        among, with_rows, error = _step(rows, profiles)
        if last - error <= 1e-5 * error:
            break
        last, profiles = error, _next_profiles(among, with_rows)
    return error, profiles


def _next_profiles(among: np.ndarray, with_rows: np.ndarray) -> np.ndarray:
    return _shares(best_amounts(among, with_rows[:, :-1].T)[0].T)


def _best_starts(rows: DataFrame, means: np.ndarray, key: list[str], profiles: int, seed: int) -> list[np.ndarray]:
    """The profiles that the best random starts reach, one start per task."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64(F.lit(seed), *key), *POLLUTANTS).limit(START_ROWS).select(*POLLUTANTS).toArrow()
    shared = spark.sparkContext.broadcast(_scaled(sample, means))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in batch.column("id").to_pylist():
                rng = np.random.default_rng([seed, start])
                error, found = fit_from(known, _shares(rng.random((profiles, known.shape[1]))))
                yield pa.RecordBatch.from_pylist([{"id": start, "error": error, "profiles": found.ravel().tolist()}])

    starts = spark.range(0, STARTS, 1, STARTS).mapInArrow(fit, "id BIGINT, error DOUBLE, profiles ARRAY<DOUBLE>").collect()
    ranked = sorted(starts, key=lambda r: (r["error"], r["id"]))
    return [np.reshape(r["profiles"], (profiles, -1)) for r in ranked[:FINALISTS]]


def _scaled(batch: pa.RecordBatch | pa.Table, means: np.ndarray) -> np.ndarray:
    """Amounts in units of their means, one row per reading."""
    return np.stack([batch.column(p).to_numpy(zero_copy_only=False) for p in POLLUTANTS], axis=1) / np.where(means > 0, means, 1)


def _full_step(rows: DataFrame, means: np.ndarray, candidates: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """One step of each candidate over all rows; only sums reach the driver."""
    k, m = candidates[0].shape
    width = k * k + k * (m + 1) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(candidates), width))
        for batch in batches:
            scaled = _scaled(batch, means)
            for own, profiles in zip(total, candidates):
                among, with_rows, error = _step(scaled, profiles)
                own += np.concatenate([among.ravel(), with_rows.ravel(), [error]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.select(*POLLUTANTS).mapInArrow(add_up, "place INT, value DOUBLE").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(len(candidates) * width)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return [(own[: k * k].reshape(k, k), own[k * k : -1].reshape(k, m + 1), float(own[-1])) for own in total.reshape(len(candidates), -1)]


def find_mixtures(readings: DataFrame, key: list[str], profiles: int = PROFILES, seed: int = SEED) -> Mixtures | None:
    """The mixtures that come closest to the readings in total squared error.

    Every pollutant counts in units of its mean. Rows that lack an amount are
    left out; None without rows. ``key`` tells readings apart, so that the
    sample doesn't depend on partitions.
    """
    rows = complete_rows(readings)
    size, *means = rows.agg(F.count("*"), *[F.avg(p) for p in POLLUTANTS]).first()
    if not size:
        return None
    means = np.array(means)
    candidates = _best_starts(rows, means, key, profiles, seed)
    last = np.inf
    for _ in range(STEPS):
        steps = _full_step(rows, means, candidates)
        best = min(range(len(steps)), key=lambda i: steps[i][2])
        found, (_, with_rows, error) = candidates[best], steps[best]
        if last - error <= LEAST_GAIN * error:
            break
        last, candidates = error, [_next_profiles(*step[:2]) for step in steps]
    order = np.argsort(-with_rows[:, -1], kind="stable")
    return Mixtures(found[order], with_rows[order, -1] / size, means)


def complete_rows(readings: DataFrame) -> DataFrame:
    """Readings with all pollutants, as doubles."""
    amounts = {p: F.col(p).cast("double") for p in POLLUTANTS}
    return readings.withColumns(amounts).dropna(subset=POLLUTANTS)


def activities(readings: DataFrame, found: Mixtures, keep: list[str]) -> DataFrame:
    """``keep`` columns with each reading's best ``activities``, in the order of the profiles."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            active, _ = best_amounts(found.profiles @ found.profiles.T, _scaled(batch, found.means) @ found.profiles.T)
            yield pa.RecordBatch.from_arrays([batch.column("_keep"), pa.array(active.tolist(), pa.list_(pa.float64()))], names=["kept", "activities"])

    rows = complete_rows(readings).select(F.struct(*keep).alias("_keep"), *POLLUTANTS)
    return rows.mapInArrow(solve, f"kept {rows.schema['_keep'].dataType.simpleString()}, activities ARRAY<DOUBLE>").select("kept.*", "activities")
