"""Cross-validation of many boosted-tree settings at once.

A Spark job per boosting round would make a grid of settings take hours. So
every fold is fitted inside tasks, one per setting, fold and class, on a sample
of bounded size, by the rule that MLlib's boosted trees follow; accuracy is
then counted over all held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.config import FEATURES, SEED

# Training rows that the folds are fitted on, at most.
SEARCH_ROWS = 100_000
BINS = 32


class Trees(NamedTuple):
    """Full binary trees, one row each: feature and bin to compare at each inner
    node (root first, then level by level), and each leaf's weighted value."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray


def _below(trees: Trees, turn: int, bins: np.ndarray, depth: int) -> np.ndarray:
    """The leaf of each row in one tree."""
    node, each = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
    for _ in range(depth):
        right = bins[each, trees.features[turn, node]] > trees.cuts[turn, node]
        node = 2 * node + 1 + right
    return node - (2**depth - 1)


def best_splits(count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the squared error of each node falls most: feature, last bin that goes
    left (``BINS`` if it can't fall) and by how much. Takes the number of rows and
    the sum of their goals per node, feature and bin."""
    count, total = count.cumsum(axis=2), total.cumsum(axis=2)
    n, t = count[:, :, -1:], total[:, :, -1:]
    split = (count > 0) & (count < n)
    gain = np.where(split, total**2 / np.maximum(count, 1) + (t - total) ** 2 / np.maximum(n - count, 1) - t**2 / np.maximum(n, 1), 0)
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(axis=1)
    most = gain[np.arange(len(gain)), best]
    useful = most > 1e-9
    return np.where(useful, best // BINS, 0), np.where(useful, best % BINS, BINS), np.where(useful, most, 0.0)


def fit_trees(bins: np.ndarray, positive: np.ndarray, rounds: int, depth: int, step: float) -> Trees:
    """Boosted regression trees for log loss. The first tree fits the labels
    (1 and -1), each later one the gradient, shrunk by ``step``. A node is split
    where the squared error falls most, or not at all if it can't fall."""
    rows, columns = bins.shape
    inner = 2**depth - 1
    trees = Trees(np.zeros((rounds, inner), np.int16), np.full((rounds, inner), BINS, np.int16), np.zeros((rounds, inner + 1), np.float32))
    label = np.where(positive, 1.0, -1.0)
    margin, goal = np.zeros(rows), label
    cell = np.arange(columns) * BINS + bins
    for turn in range(rounds):
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            size = (2**level, columns, BINS)
            at = (node[:, None] * (columns * BINS) + cell).ravel()
            count = np.bincount(at, minlength=np.prod(size)).reshape(size)
            total = np.bincount(at, np.repeat(goal, columns), np.prod(size)).reshape(size)
            first = 2**level - 1
            at_level = slice(first, 2 * first + 1)
            trees.features[turn, at_level], trees.cuts[turn, at_level], _ = best_splits(count, total)
            here = first + node
            node = 2 * node + (bins[np.arange(rows), trees.features[turn, here]] > trees.cuts[turn, here])
        sums, counts = np.bincount(node, goal, inner + 1), np.bincount(node, minlength=inner + 1)
        trees.leaves[turn] = (1.0 if turn == 0 else step) * sums / np.maximum(counts, 1)
        margin += trees.leaves[turn, node]
        goal = 4 * label / (1 + np.exp(2 * label * margin))
    return trees


def class_margins(trees: Trees, bins: np.ndarray, depth: int, rounds: list[int]) -> dict[int, np.ndarray]:
    """Summed leaves of each row after each of the given numbers of rounds."""
    margin, found = np.zeros(len(bins)), {}
    for turn in range(max(rounds)):
        margin = margin + trees.leaves[turn, _below(trees, turn, bins, depth)]
        if turn + 1 in rounds:
            found[turn + 1] = margin
    return found


def binned(batch: pa.RecordBatch | pa.Table, edges: np.ndarray) -> np.ndarray:
    """Bin of every feature's value; a value on an edge lies below it."""
    return np.stack([np.searchsorted(edges[i], batch.column(f).to_numpy(zero_copy_only=False)) for i, f in enumerate(FEATURES)], axis=1)


def fold_accuracies(
    rows: DataFrame, label: str, classes: int, rounds: list[int], depths: list[int], steps: list[float], max_rows: int = SEARCH_ROWS
) -> dict[tuple[int, int, float], float]:
    """Mean held-out accuracy over the folds for each (rounds, depth, step).

    ``rows`` has the features, the class index ``label`` and the ``fold`` of
    each row. Fits with fewer rounds are the first trees of those with most.
    """
    spark = rows.sparkSession
    data = rows.select(*FEATURES, F.col(label).cast("int").alias("label"), "fold")
    sample = data.orderBy(F.xxhash64(F.lit(SEED), *FEATURES, "label"), *FEATURES, "label", "fold").limit(max_rows).toArrow()
    values = np.stack([sample.column(f).to_numpy() for f in FEATURES])
    edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=1, method="lower").T
    known, target, fold_of = binned(sample, edges), sample["label"].to_numpy(), sample["fold"].to_numpy()
    shared = spark.sparkContext.broadcast((known.astype(np.uint8), target, fold_of))
    folds = sorted(set(fold_of.tolist()))
    fits = [(i, depth, step, fold, c) for i, (depth, step, fold, c) in enumerate((d, s, f, c) for d in depths for s in steps for f in folds for c in range(classes))]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, target, fold_of = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                learn = fold_of != row["fold"]
                trees = fit_trees(bins[learn].astype(np.int64), target[learn] == row["class"], max(rounds), row["depth"], row["step"])
                parts = [pa.array([part.tobytes()], pa.binary()) for part in trees]
                yield pa.RecordBatch.from_arrays([pa.array([row["fit"]], pa.int32()), *parts], names=["fit", *Trees._fields])

    table = spark.createDataFrame(fits, "fit INT, depth INT, step DOUBLE, fold INT, class INT")
    # Deep trees take longest; each fit is a task of its own.
    fitted = table.repartitionByRange(len(fits), "fit").mapInArrow(fit, "fit INT, features BINARY, cuts BINARY, leaves BINARY").toArrow().to_pylist()
    models = {}
    for row in fitted:
        _, depth, step, fold, c = fits[row["fit"]]
        kinds = (np.int16, np.int16, np.float32)
        trees = Trees(*[np.frombuffer(row[name], kind).reshape(max(rounds), -1) for name, kind in zip(Trees._fields, kinds)])
        models.setdefault((fold, depth, step), {})[c] = trees
    # Bounded by the grid: trees of at most a few hundred nodes.
    shared_models = spark.sparkContext.broadcast(models)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            bins, target, fold_of = binned(batch, edges), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for (fold, depth, step), trees in shared_models.value.items():
                held = fold_of == fold
                margins = [class_margins(trees[c], bins[held], depth, rounds) for c in range(classes)]
                for n in rounds:
                    right = np.argmax([m[n] for m in margins], axis=0) == target[held]
                    found.append({"fold": fold, "rounds": n, "depth": depth, "step": step, "right": int(right.sum()), "total": len(right)})
        yield pa.RecordBatch.from_pylist(found, schema=counts)

    counts = pa.schema([("fold", pa.int32()), ("rounds", pa.int32()), ("depth", pa.int32()), ("step", pa.float64()), ("right", pa.int64()), ("total", pa.int64())])
    judged = data.mapInArrow(judge, "fold INT, rounds INT, depth INT, step DOUBLE, right BIGINT, total BIGINT")
    by_fold = judged.groupBy("fold", "rounds", "depth", "step").agg((F.sum("right") / F.sum("total")).alias("accuracy"))
    return {(r["rounds"], r["depth"], r["step"]): r["accuracy"] for r in by_fold.groupBy("rounds", "depth", "step").agg(F.avg("accuracy").alias("accuracy")).collect()}
