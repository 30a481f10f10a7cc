"""Boosted trees on any number of rows.

Features are put into up to 32 quantile bins. While the rows fit a task, the trees
of each class grow in one. Of more rows, one short Spark job splits a level of the
trees of all classes: partitions add up counts and gradients per bin, and only
these sums leave them. Sums are exact, so both ways and any partitions give the
same trees. The result is MLlib's model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.models.forest import bin_edges, row_blocks, saved_tree
from smogscope.models.search import BINS, Trees, best_splits
from smogscope.session import new_work_dir
from smogscope.sources.sinks import remove_own_folder, write_parquet

# Up to so many rows meet in one task per class, which spares a job for each level.
# They take about 50 bytes each there.
TASK_ROWS = 4_000_000
# Rows of a partition: fewer are not worth a task, more are dealt to further tasks.
PARTITION_ROWS = (20_000, 1_000_000)
# Sums of more partitions than this are first merged by other tasks.
DIRECT_PARTITIONS = 32
# Gradients are whole multiples of 1 / UNIT. A block's sum of them and its count of
# rows then fit one float without rounding: COUNT per row plus the gradients.
BLOCK_ROWS, UNIT, COUNT = 1 << 14, 1 << 20, float(1 << 37)
# After so many rounds the rows' sums of leaves are taken anew from all trees.
ROUNDS_KEPT = 25


class Block(NamedTuple):
    """Some rows: the bins of each feature, the class, and per class the sum of
    the leaves reached so far."""

    bins: np.ndarray
    label: np.ndarray
    margins: np.ndarray


class Grown(NamedTuple):
    """What is known of one class's trees beside their splits, for each node from
    the root, level by level: rows, sum of gradients and gain of the split."""

    counts: np.ndarray
    sums: np.ndarray
    gains: np.ndarray


def split_edges(rows: DataFrame, features: int) -> list[np.ndarray]:
    """Limits between the bins: every value of a feature with few, else quantiles."""
    fine = bin_edges(rows, features, 8 * BINS, unique=False)
    return [np.unique(e if len(np.unique(e)) < BINS else e[7::8]) for e in fine]


def nodes_below(node: np.ndarray, features: np.ndarray, cuts: np.ndarray, bins: np.ndarray, level: int) -> np.ndarray:
    """The nodes that rows in the nodes ``node`` of ``level`` reach on the next one."""
    here, rows = node + (2**level - 1), bins.shape[1]
    at = (features.astype(np.int64) * rows).take(here)
    at += np.arange(rows)
    return 2 * node + (bins.reshape(-1).take(at) > cuts.take(here))


def node_at(features: np.ndarray, cuts: np.ndarray, bins: np.ndarray, depth: int) -> np.ndarray:
    """The node of each row on one level of a tree, counted from the left."""
    node = np.zeros(bins.shape[1], np.int64)
    for level in range(depth):
        node = nodes_below(node, features, cuts, bins, level)
    return node


def with_trees(block: Block, trees: list[Trees], first: int, last: int, depth: int) -> Block:
    """``block`` after the rounds from ``first`` up to ``last``."""
    margins = block.margins.copy()
    for own, part in zip(margins, trees):
        for turn in range(first, last):
            own += part.leaves[turn, node_at(part.features[turn], part.cuts[turn], block.bins, depth)]
    return block._replace(margins=margins)


def gradients(block: Block, c: int, turn: int) -> np.ndarray:
    """What the next tree of class ``c`` is to fit, in multiples of 1 / UNIT: the
    labels (1 and -1) at first, then the gradient of the log loss."""
    label = np.where(block.label == c, 1.0, -1.0)
    return np.rint(UNIT * (4 * label / (1 + np.exp(2 * label * block.margins[c])) if turn else label))


def bin_sums(bins: np.ndarray, node: np.ndarray, goal: np.ndarray, counted: np.ndarray | None) -> np.ndarray:
    """Sums of ``goal`` per node, feature and bin. Below the root, only one child of
    each node is counted, the one that ``counted`` names."""
    nodes = 1
    if counted is not None:
        nodes, own = len(counted), np.flatnonzero((node & 1) == counted.take(node >> 1))
        node, bins, goal = node.take(own) >> 1, bins.take(own, axis=1), goal.take(own)
    node, found = node * BINS, np.empty((nodes, len(bins), BINS))
    for f, column in enumerate(bins):
        found[:, f] = np.bincount(node + column, goal, nodes * BINS).reshape(nodes, BINS)
    return found


def counts_and_gradients(found: np.ndarray) -> np.ndarray:
    """One block's sums of ``COUNT`` plus gradient, taken apart."""
    count = np.rint(found / COUNT)
    return np.stack([count, found - count * COUNT])


def level_sums(blocks: Iterator[Block], splits: list[tuple], counted: np.ndarray | None, turn: int, level: int) -> Iterator[np.ndarray]:
    """Counts and sums of gradients per class, node, feature and bin on one level of
    the trees with the ``splits`` so far."""
    total = None
    for block in blocks:
        found = counts_and_gradients(np.stack([
            bin_sums(block.bins, node_at(features, cuts, block.bins, level), COUNT + gradients(block, c, turn), counted[c] if level else None)
            for c, (features, cuts) in enumerate(splits)
        ]))
        total = found if total is None else total + found
    if total is not None:
        yield total


def _packed_blocks(rows: DataFrame, edges: list[np.ndarray], classes: int) -> RDD:
    width = len(edges) + 1

    def unpack(row: tuple) -> Iterator[Block]:
        data = np.frombuffer(row[0], np.uint8).reshape(-1, width)
        for start in range(0, len(data), BLOCK_ROWS):
            part = data[start : start + BLOCK_ROWS]
            yield Block(np.ascontiguousarray(part[:, :-1].T), part[:, -1].copy(), np.zeros((classes, len(part)), np.float32))

    return row_blocks(rows, edges).select("rows").rdd.flatMap(unpack)


class TaskRows:
    """Blocks within one task that grows the trees of one class. Each row's node and
    gradient are kept from level to level."""

    def __init__(self, blocks: list[Block], depth: int):
        self.blocks, self.depth = blocks, depth
        self._start(0)

    def _start(self, turn: int) -> None:
        self.goals = [COUNT + gradients(block, 0, turn) for block in self.blocks]
        self.nodes = [np.zeros(len(block.label), np.int64) for block in self.blocks]

    def _descend(self, features: np.ndarray, cuts: np.ndarray, level: int) -> None:
        self.nodes = [nodes_below(node, features, cuts, block.bins, level) for node, block in zip(self.nodes, self.blocks)]

    def advance(self, trees: list[Trees], turn: int) -> None:
        (own,) = trees
        self._descend(own.features[turn - 1], own.cuts[turn - 1], self.depth - 1)
        self.blocks = [block._replace(margins=block.margins + own.leaves[turn - 1, node]) for node, block in zip(self.nodes, self.blocks)]
        self._start(turn)

    def sums(self, splits: list[tuple], counted: np.ndarray | None, turn: int, level: int) -> np.ndarray:
        if level:
            self._descend(*splits[0], level - 1)
        own, total = counted[0] if level else None, 0
        for block, node, goal in zip(self.blocks, self.nodes, self.goals):
            total = total + counts_and_gradients(bin_sums(block.bins, node, goal, own)[None])
        return total


class DealtRows:
    """Blocks in the partitions of ``start``."""

    def __init__(self, start: RDD, depth: int):
        self.start, self.state, self.before, self.depth = start, start, None, depth
        self.spread = 1 if start.getNumPartitions() <= DIRECT_PARTITIONS else 2

    def advance(self, trees: list[Trees], turn: int) -> None:
        source, first = (self.start, 0) if turn % ROUNDS_KEPT == 0 else (self.state, turn - 1)
        new, depth = [Trees(*[part[first:turn].copy() for part in own]) for own in trees], self.depth
        self.before, self.state = self.state, source.map(lambda block: with_trees(block, new, 0, turn - first, depth)).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(self, splits: list[tuple], counted: np.ndarray, turn: int, level: int) -> np.ndarray:
        found = self.state.mapPartitions(lambda blocks: level_sums(blocks, splits, counted, turn, level)).treeReduce(np.add, self.spread)
        if self.before is not None and self.before is not self.start:
            self.before.unpersist()
        self.before = None
        return found

    def close(self) -> None:
        if self.state is not self.start:
            self.state.unpersist()


def grow_trees(rows: TaskRows | DealtRows, classes: int, features: int, rounds: int, depth: int, step: float) -> tuple[list[Trees], list[list[Grown]]]:
    """Trees of each class against the others, one per round."""
    inner = 2**depth - 1
    trees = [Trees(np.zeros((rounds, inner), np.int16), np.full((rounds, inner), BINS, np.int16), np.zeros((rounds, inner + 1), np.float32)) for _ in range(classes)]
    grown = [[Grown(np.zeros(2 * inner + 1), np.zeros(2 * inner + 1), np.zeros(inner)) for _ in range(rounds)] for _ in range(classes)]
    for turn in range(rounds):
        if turn:
            rows.advance(trees, turn)
        counted = whole = None
        for level in range(depth):
            splits = [(own.features[turn].copy(), own.cuts[turn].copy()) for own in trees]
            sums = rows.sums(splits, counted, turn, level)
            if level:
                # The other child has what is left of its parent.
                both = np.stack([sums, whole - sums], axis=3)
                both = np.where((counted == 0)[None, :, :, None, None, None], both, both[:, :, :, ::-1])
                sums = both.reshape(2, classes, 2**level, features, BINS)
            whole, counted = sums, np.zeros((classes, 2**level), np.int64)
            first = 2**level - 1
            at, below = slice(first, 2 * first + 1), slice(2 * first + 1, 4 * first + 3)
            for c in range(classes):
                n, t = sums[0, c], sums[1, c] / UNIT
                feature, cut, gain = best_splits(n, t)
                trees[c].features[turn, at], trees[c].cuts[turn, at], grown[c][turn].gains[at] = feature, cut, gain
                for known, table in ((grown[c][turn].counts, n), (grown[c][turn].sums, t)):
                    each = np.arange(len(table))
                    known[at] = table[:, 0].sum(axis=1)
                    left = table[each, feature].cumsum(axis=1)[each, np.minimum(cut, BINS - 1)]
                    known[below] = np.stack([left, known[at] - left], axis=1).ravel()
                sides = grown[c][turn].counts[below].reshape(-1, 2)
                counted[c] = sides[:, 1] < sides[:, 0]
        for own, known in zip(trees, grown):
            leaves = known[turn].sums[inner:] / np.maximum(known[turn].counts[inner:], 1)
            own.leaves[turn] = (step if turn else 1.0) * leaves
    return trees, grown


def grow_boosted(start: RDD, classes: int, features: int, rounds: int, depth: int, step: float) -> tuple[list[Trees], list[list[Grown]]]:
    """The trees of all classes by sums over the partitions of ``start``."""
    rows = DealtRows(start, depth)
    try:
        return grow_trees(rows, classes, features, rounds, depth, step)
    finally:
        rows.close()


def grow_in_tasks(start: RDD, classes: int, features: int, rounds: int, depth: int, step: float) -> tuple[list[Trees], list[list[Grown]]]:
    """The same trees, those of each class grown by a task that all rows reach."""

    def grow(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, Trees, list[Grown]]]:
        dealt = list(blocks)
        if dealt:
            trees, grown = grow_trees(TaskRows([block for _, block in dealt], depth), 1, features, rounds, depth, step)
            yield dealt[0][0], trees[0], grown[0]

    # Within a task there are two classes: its own, which is 0, and all others.
    own = lambda block: [(c, Block(block.bins, (block.label != c).astype(np.uint8), block.margins[:1])) for c in range(classes)]
    found = sorted(start.flatMap(own).partitionBy(classes, int).mapPartitions(grow).collect(), key=lambda row: row[0])
    return [trees for _, trees, _ in found], [grown for _, _, grown in found]


def _tree_table(number: int, features: np.ndarray, cuts: np.ndarray, known: Grown, edges: list[np.ndarray]) -> pa.Table:
    """A tree without the nodes that no row reaches, in the form in which MLlib saves it."""
    places, left = [0], []
    for at in places:
        split = at < len(cuts) and cuts[at] < BINS
        left.append(len(places) if split else -1)
        places += [2 * at + 1, 2 * at + 2] if split else []
    places, left = np.array(places), np.array(left)
    inner = places[left >= 0]
    feature, gain = np.full(len(places), -1), np.full(len(places), -1.0)
    feature[left >= 0], gain[left >= 0] = features[inner], known.gains[inner] / known.counts[inner]
    threshold = np.array([edges[f][c] for f, c in zip(features[inner], cuts[inner])], dtype=float)
    counts, sums = known.counts[places], known.sums[places]
    value = sums / np.maximum(counts, 1)
    # The spread of the gradients within a node is not known, and no prediction needs it.
    return saved_tree(number, feature, threshold, left, gain, value, np.zeros(len(places)), np.stack([counts, sums, sums * value], axis=1), counts)


def _as_models(spark: SparkSession, trees: list[Trees], grown: list[list[Grown]], edges: list[np.ndarray], vector: str, label: str, depth: int, step: float) -> list[GBTClassificationModel]:
    """MLlib reads the trees of all classes as one forest; each class then takes its own."""
    rounds, features = len(grown[0]), len(edges)
    estimator = RandomForestRegressor(featuresCol=vector, labelCol=label, numTrees=rounds * len(trees), maxDepth=depth, maxBins=BINS)
    folder = new_work_dir(spark, "boosted")
    estimator.fit(spark.createDataFrame([(Vectors.dense([0.0] * features), 0.0)], [vector, label])).write().save(folder)
    tables = [_tree_table(c * rounds + t, own.features[t], own.cuts[t], grown[c][t], edges) for c, own in enumerate(trees) for t in range(rounds)]
    write_parquet(spark.createDataFrame(pa.concat_tables(tables)), f"{folder}/data")
    read = RandomForestRegressionModel.load(folder)._java_obj.trees()
    remove_own_folder(spark, folder)
    context = spark.sparkContext
    jvm, kind = context._jvm, context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    models = []
    for c in range(len(trees)):
        own, weights = context._gateway.new_array(kind, rounds), context._gateway.new_array(jvm.double, rounds)
        for t in range(rounds):
            own[t], weights[t] = read[c * rounds + t], step if t else 1.0
        java = jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"GBTClassifier_{uuid.uuid4().hex[:12]}", own, weights, features, 2)
        models.append(GBTClassificationModel(java).setFeaturesCol(vector))
    return models


def fit_boosted_trees(train: DataFrame, vector: str, label: str, classes: int, rounds: int, depth: int, step: float) -> list[GBTClassificationModel]:
    """For each class a model that tells it from the others, over the assembled column ``vector``."""
    spark = train.sparkSession
    rows = train.select(vector_to_array(vector).alias("x"), F.col(label).cast("int").alias("label"))
    features, total = len(train.select(vector).first()[0]), rows.count()
    edges = split_edges(rows, features)
    start = _packed_blocks(rows, edges, classes)
    if total <= TASK_ROWS:
        trees, grown = grow_in_tasks(start, classes, features, rounds, depth, step)
        return _as_models(spark, trees, grown, edges, vector, label, depth, step)
    least, most = PARTITION_ROWS
    wanted = min(-(-total // least), max(spark.sparkContext.defaultParallelism, -(-total // most)))
    start = start.coalesce(max(1, wanted)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees, grown = grow_boosted(start, classes, features, rounds, depth, step)
    finally:
        start.unpersist()
    return _as_models(spark, trees, grown, edges, vector, label, depth, step)
