"""Random forests on any number of rows.

Features are put into up to 256 quantile bins. Nodes with many rows are split by
counts summed over all partitions; once a node's rows fit a task, they meet in
one and its subtree is grown there. So counts are never exchanged for the many
small nodes of a deep tree.

Deep trees of many rows have millions of nodes. MLlib's objects for them would fill
the driver, so it only keeps arrays of about 40 bytes a node, and tasks predict from
these. A saved forest can also be loaded as MLlib's model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.session import new_work_dir
from smogscope.sources.sinks import remove_own_folder, write_parquet

BINS = 256
# A node with more rows than this is split by counts over all partitions.
TASK_ROWS = 1_000_000
# Rows of a partition while such nodes are split: each sends one table per node.
PARTITION_ROWS = 500_000
LEAST_GAIN = 1e-12


class Nodes(NamedTuple):
    """A tree's nodes, parents first: feature (-1 for a leaf) and last bin that
    goes left, the left child (the right one follows it), gain of the split and
    drawn rows per class."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    counts: np.ndarray


KINDS = (np.int16, np.int16, np.int32, np.float64, np.int32)
# A node as MLlib saves it.
SAVED = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE, "
    "leftChild: INT, rightChild: INT, split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>"
)
PACKED = ", ".join(f"{name} BINARY" for name in Nodes._fields)


def compact(parts: Nodes | list) -> Nodes:
    return Nodes(*[np.asarray(part, kind) for part, kind in zip(parts, KINDS)])


def packed(nodes: Nodes) -> list[bytes]:
    return [part.tobytes() for part in compact(nodes)]


def unpacked(row: dict, classes: int) -> Nodes:
    parts = [np.frombuffer(row[name], kind) for name, kind in zip(Nodes._fields, KINDS)]
    return Nodes(*parts[:-1], parts[-1].reshape(-1, classes))


class Best:
    """The best split found so far of each of some nodes with the given counts."""

    def __init__(self, counts: np.ndarray, class_weights: np.ndarray):
        self.counts, self.class_weights = counts, class_weights
        self.feature, self.cut = np.full(len(counts), -1), np.zeros(len(counts), np.int64)
        self.gain = np.full(len(counts), LEAST_GAIN)

    def try_bins(self, key: np.ndarray, table: np.ndarray, features: np.ndarray) -> None:
        """``table`` counts classes per ``key``, ascending: node times ``BINS`` plus
        the bin of the node's feature in ``features``."""
        node = key // BINS
        inner = np.flatnonzero(node[1:] == node[:-1])
        if not len(inner):
            return
        before = np.vstack([np.zeros_like(self.counts[:1]), self.counts.cumsum(axis=0)])
        at = node[inner]
        low = table.cumsum(axis=0)[inner] - before[at]
        sides = [low * self.class_weights, (self.counts[at] - low) * self.class_weights]
        whole = self.counts[at] * self.class_weights
        total = whole.sum(axis=1)
        gain = sum((side**2).sum(axis=1) / side.sum(axis=1) for side in sides) / total - (whole**2).sum(axis=1) / total**2
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        top = np.repeat(np.maximum.reduceat(gain, starts), np.diff(np.r_[starts, len(at)]))
        first = np.flatnonzero(gain == top)[::-1]
        pick = np.full(len(self.gain), -1)
        pick[at[first]] = first
        better = np.flatnonzero(pick >= 0)
        better = better[gain[pick[better]] > self.gain[better]]
        self.gain[better] = gain[pick[better]]
        self.feature[better], self.cut[better] = features[better], key[inner[pick[better]]] % BINS


def draw_features(rng: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    """For each node the square root of the feature count, rounded up, without repeats."""
    return rng.random((nodes, features)).argsort(axis=1)[:, : int(np.ceil(np.sqrt(features)))]


def grow(rows: np.ndarray, class_weights: np.ndarray, depth: int, rng: np.random.Generator) -> Nodes:
    """A tree of at most ``depth`` levels below its root. A row holds the bins of
    its features, its class and how often it was drawn."""
    bins, label, times = rows[:, :-2], rows[:, -2].astype(np.int64), rows[:, -1]
    classes, levels, first = len(class_weights), [], 0
    node, width = np.zeros(len(rows), np.int64), 1
    while width:
        counts = np.bincount(node * classes + label, times, width * classes).reshape(width, classes).astype(np.int64)
        mixed = np.flatnonzero(((counts > 0).sum(axis=1) > 1) & (depth > len(levels)))
        number = np.full(width, -1)
        number[mixed] = np.arange(len(mixed))
        going = number[node] >= 0
        bins, label, times, node = bins[going], label[going], times[going], number[node[going]]
        best, each = Best(counts[mixed], class_weights), np.arange(len(node))
        for features in draw_features(rng, len(mixed), bins.shape[1]).T if len(mixed) else ():
            key = node * BINS + bins[each, features[node]]
            if len(mixed) * BINS <= len(node):
                table = np.bincount(key * classes + label, times, len(mixed) * BINS * classes).reshape(-1, classes)
                found = np.flatnonzero(table.any(axis=1))
                table = table[found]
            else:
                found, run = np.unique(key, return_inverse=True)
                table = np.bincount(run * classes + label, times, len(found) * classes).reshape(-1, classes)
            best.try_bins(found, table.astype(np.int64), features)
        split = best.feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        level = Nodes(np.full(width, -1), np.zeros(width, np.int64), np.full(width, -1), np.full(width, -1.0), counts)
        inner = mixed[split]
        level.feature[inner], level.cut[inner], level.gain[inner] = best.feature[split], best.cut[split], best.gain[split]
        level.left[inner] = first + width + child[split]
        levels.append(level)
        going = split[node]
        bins, label, times, node = bins[going], label[going], times[going], node[going]
        node = child[node] + (bins[np.arange(len(node)), best.feature[node]] > best.cut[node])
        first, width = first + width, 2 * int(split.sum())
    return Nodes(*[np.concatenate(parts) for parts in zip(*levels)])


def leaf_of(tree: Nodes, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    node, active = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(active := active[tree.feature[node[active]] >= 0]):
        here = node[active]
        node[active] = tree.left[here] + (bins[active, tree.feature[here]] > tree.cut[here])
    return node


def drawn(block: dict, width: int, tree: int, seed: int) -> np.ndarray:
    """The rows of a block that ``tree`` learns from, with how often each was drawn."""
    rows = np.frombuffer(block["rows"], np.uint8).reshape(-1, width)
    times = np.random.default_rng([seed, tree, block["block"]]).poisson(1.0, len(rows)).astype(np.uint8)
    return np.column_stack([rows, times])[times > 0]


def bin_edges(rows: DataFrame, features: int, bins: int = BINS, unique: bool = True) -> list[np.ndarray]:
    """Quantiles of each feature, without repeats if ``unique``; a value on an edge lies below it."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], shares, 10 * bins).alias(f"q{i}") for i in range(features)]).first()
    return [np.unique(q) if unique else np.array(q) for q in found]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each row's features."""
    return np.column_stack([np.searchsorted(e, values[:, i]).astype(np.uint8) for i, e in enumerate(edges)])


def row_blocks(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Rows as bytes, many to a block: the bin of each feature and the class."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for turn, batch in enumerate(batches):
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            block = np.column_stack([binned(values, edges), batch.column("label").to_numpy()]).astype(np.uint8)
            yield pa.RecordBatch.from_pylist([{"block": (part << 32) + turn, "rows": block.tobytes()}])

    return rows.mapInArrow(pack, "block BIGINT, rows BINARY")


def _split_large(blocks: DataFrame, trees: list[Nodes], large: list[tuple[int, int]], class_weights: np.ndarray, features: int, seed: int) -> list[dict]:
    """The best split of each (tree, node) in ``large``, by counts over all blocks."""
    classes = len(class_weights)
    shared = blocks.sparkSession.sparkContext.broadcast((trees, large))
    choice = lambda tree, node: draw_features(np.random.default_rng([seed, tree, node, 1]), 1, features)[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, large = shared.value
        tables, nodes_of = {}, {}
        for tree, node in large:
            nodes_of.setdefault(tree, []).append(node)
        for batch in batches:
            for block in batch.to_pylist():
                for tree, nodes in nodes_of.items():
                    rows = drawn(block, features + 1, tree, seed)
                    leaf = leaf_of(trees[tree], rows[:, :features])
                    for node in nodes:
                        own = rows[leaf == node]
                        at = own[:, choice(tree, node)].astype(np.int64) * classes + own[:, features, None]
                        table = tables.setdefault((tree, node), np.zeros((at.shape[1], BINS * classes), np.int64))
                        for slot in range(len(table)):
                            table[slot] += np.bincount(at[:, slot], own[:, -1], BINS * classes).astype(np.int64)
        for (tree, node), table in tables.items():
            yield pa.RecordBatch.from_pylist([{"tree": tree, "node": node, "counts": table.tobytes()}], schema=sent)

    def choose(key: tuple, group: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        tables = sum(np.frombuffer(t.as_py(), np.int64) for t in group["counts"]).reshape(-1, BINS, classes)
        best = Best(tables[0].sum(axis=0, keepdims=True), class_weights)
        for feature, table in zip(choice(tree, node), tables):
            found = np.flatnonzero(table.any(axis=1))
            best.try_bins(found, table[found], np.array([feature]))
        slot = list(choice(tree, node)).index(best.feature[0]) if best.feature[0] >= 0 else 0
        low = tables[slot, : best.cut[0] + 1].sum(axis=0)
        row = {"tree": tree, "node": node, "feature": int(best.feature[0]), "cut": int(best.cut[0]), "gain": float(best.gain[0])}
        return pa.Table.from_pylist([row | {"counts": best.counts[0].tolist(), "low": low.tolist()}])

    sent = pa.schema([("tree", pa.int64()), ("node", pa.int64()), ("counts", pa.binary())])
    counted = blocks.mapInArrow(count, "tree BIGINT, node BIGINT, counts BINARY").repartition(min(len(large), 200), "tree", "node")
    result = "tree BIGINT, node BIGINT, feature BIGINT, cut BIGINT, gain DOUBLE, counts ARRAY<BIGINT>, low ARRAY<BIGINT>"
    return counted.groupBy("tree", "node").applyInArrow(choose, result).toArrow().to_pylist()


def _with_splits(tree: Nodes, splits: list[dict]) -> Nodes:
    """``tree`` with some leaves split in two."""
    parts = [list(part) for part in tree]
    for row in sorted(splits, key=lambda r: r["node"]):
        node, counts, low = row["node"], np.array(row["counts"]), np.array(row["low"])
        parts[4][node] = counts
        if row["feature"] >= 0:
            parts[0][node], parts[1][node], parts[2][node], parts[3][node] = row["feature"], row["cut"], len(parts[0]), row["gain"]
            for side in (low, counts - low):
                for part, value in zip(parts, (-1, 0, -1, -1.0, side)):
                    part.append(value)
    return compact(parts)


def _with_subtree(tree: Nodes, node: int, below: Nodes) -> Nodes:
    """``tree`` with ``below`` in place of the leaf ``node``."""
    shift = len(tree.feature) - 1
    below = below._replace(left=np.where(below.left >= 0, below.left + shift, -1).astype(np.int32))
    grown = Nodes(*[np.concatenate([own, new[1:]]) for own, new in zip(tree, below)])
    for own, new in zip(grown, below):
        own[node] = new[0]
    return grown


def grow_forest(
    rows: DataFrame, features: int, class_weights: np.ndarray, total: int, num_trees: int, max_depth: int, seed: int, task_rows: int = TASK_ROWS
) -> tuple[list[Nodes], list[np.ndarray]]:
    """Trees and the edges of their bins, from ``rows`` with the values ``x`` and the class ``label``."""
    edges, classes = bin_edges(rows, features), len(class_weights)
    blocks = row_blocks(rows, edges).persist()
    try:
        leaf = compact([[-1], [0], [-1], [-1.0], np.zeros((1, classes))])
        trees, open_nodes, depth = [leaf] * num_trees, {(t, 0): 0 for t in range(num_trees)}, 0
        large = list(open_nodes) if total > task_rows else []
        while large and depth < max_depth:
            merged = blocks.coalesce(max(1, -(-total // PARTITION_ROWS), blocks.sparkSession.sparkContext.defaultParallelism))
            splits = {}
            for row in _split_large(merged, trees, large, class_weights, features, seed):
                splits.setdefault(row["tree"], []).append(row)
            depth, large = depth + 1, []
            for t, found in splits.items():
                size = len(trees[t].feature)
                trees[t] = _with_splits(trees[t], found)
                for row in found:
                    del open_nodes[t, row["node"]]
                for node in range(size, len(trees[t].feature)):
                    counts = trees[t].counts[node]
                    if (counts > 0).sum() > 1:
                        open_nodes[t, node] = depth
                        large += [(t, node)] if counts.sum() > task_rows else []
        for row in _finish(blocks, trees, open_nodes, class_weights, features, max_depth, seed):
            trees[row["tree"]] = _with_subtree(trees[row["tree"]], row["node"], unpacked(row, classes))
        return trees, edges
    finally:
        blocks.unpersist()


def _finish(
    blocks: DataFrame, trees: list[Nodes], open_nodes: dict[tuple[int, int], int], class_weights: np.ndarray, features: int, max_depth: int, seed: int
) -> list[dict]:
    """The subtree of each open node, grown in the task where its rows meet."""
    if not open_nodes:
        return []
    shared = blocks.sparkSession.sparkContext.broadcast((trees, open_nodes))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, open_nodes = shared.value
        for batch in batches:
            for block in batch.to_pylist():
                for t, tree in enumerate(trees):
                    rows = drawn(block, features + 1, t, seed)
                    leaf = leaf_of(tree, rows[:, :features])
                    parts = [
                        {"tree": t, "node": int(node), "block": block["block"], "rows": rows[leaf == node].tobytes()}
                        for node in np.unique(leaf) if (t, int(node)) in open_nodes
                    ]
                    if parts:
                        yield pa.RecordBatch.from_pylist(parts, schema=sent)

    def finish(key: tuple, group: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        parts = group.sort_by("block")["rows"]
        rows = np.concatenate([np.frombuffer(part.as_buffer(), np.uint8) for part in parts]).reshape(-1, features + 2)
        below = grow(rows, class_weights, max_depth - shared.value[1][tree, node], np.random.default_rng([seed, tree, node, 2]))
        return pa.Table.from_pylist([{"tree": tree, "node": node, **dict(zip(Nodes._fields, packed(below)))}])

    sent = pa.schema([("tree", pa.int64()), ("node", pa.int64()), ("block", pa.int64()), ("rows", pa.binary())])
    dealt = blocks.mapInArrow(deal, "tree BIGINT, node BIGINT, block BIGINT, rows BINARY").repartition(min(len(open_nodes), 2000), "tree", "node")
    return dealt.groupBy("tree", "node").applyInArrow(finish, f"tree BIGINT, node BIGINT, {PACKED}").toArrow().to_pylist()


def saved_tree(
    number: int, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, gain: np.ndarray,
    prediction: np.ndarray, impurity: np.ndarray, stats: np.ndarray, rows: np.ndarray,
) -> pa.Table:
    """A tree in the form in which MLlib saves it; ``threshold`` has the inner nodes only."""
    inner, (size, width) = feature >= 0, stats.shape
    split = pa.StructArray.from_arrays(
        [
            pa.array(feature, pa.int32()), pa.ListArray.from_arrays(np.r_[0, np.cumsum(inner)].astype(np.int32), pa.array(threshold)),
            pa.array(np.full(size, -1), pa.int32()),
        ],
        ["featureIndex", "leftCategoriesOrThreshold", "numCategories"],
    )
    columns = {
        "id": pa.array(np.arange(size), pa.int32()),
        "prediction": pa.array(prediction, pa.float64()),
        "impurity": pa.array(impurity),
        "impurityStats": pa.ListArray.from_arrays(np.arange(0, size * width + 1, width, dtype=np.int32), pa.array(stats.ravel(), pa.float64())),
        "rawCount": pa.array(rows.astype(np.int64)),
        "gain": pa.array(gain, pa.float64()),
        "leftChild": pa.array(left, pa.int32()),
        "rightChild": pa.array(np.where(inner, left + 1, -1), pa.int32()),
        "split": split,
    }
    return pa.table({"treeID": pa.array(np.full(size, number), pa.int32()), "nodeData": pa.StructArray.from_arrays(list(columns.values()), list(columns))})


def _node_table(number: int, tree: Nodes, edges: list[np.ndarray], class_weights: np.ndarray) -> pa.Table:
    stats, inner = tree.counts * class_weights, tree.feature >= 0
    total = np.maximum(stats.sum(axis=1), 1e-300)
    threshold = np.array([edges[f][c] for f, c in zip(tree.feature[inner], tree.cut[inner])], dtype=float)
    impurity = 1 - ((stats / total[:, None]) ** 2).sum(axis=1)
    return saved_tree(number, tree.feature, threshold, tree.left, tree.gain, stats.argmax(axis=1), impurity, stats, tree.counts.sum(axis=1))


@dataclass
class Forest:
    """A fitted random forest over the column ``vector``."""

    nodes: list[Nodes]
    edges: list[np.ndarray]
    class_weights: np.ndarray
    vector: str
    label: str
    max_depth: int

    @cached_property
    def shared(self) -> Broadcast:
        """The forest for tasks."""
        return SparkSession.active().sparkContext.broadcast((self.nodes, self.edges, self.class_weights))

    def probabilities(self, features: Column) -> Column:
        """Array of class probabilities for an array of features."""
        shared = self.shared

        def predict(values: pa.Array) -> pa.Array:
            nodes, edges, class_weights = shared.value
            found = votes(nodes, class_weights, binned(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1), edges))
            return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(class_weights), dtype=np.int32), pa.array(found.ravel()))

        return F.arrow_udf(predict, "array<double>")(features)

    @property
    def featureImportances(self) -> DenseVector:
        """As MLlib has it: gains by the weight of their rows, each tree counting the same."""
        total = np.zeros(len(self.edges))
        for tree in self.nodes:
            inner = tree.feature >= 0
            own = np.bincount(tree.feature[inner], tree.gain[inner] * (tree.counts[inner] @ self.class_weights), len(total))
            total += own / own.sum() if own.sum() else 0
        return Vectors.dense(total / total.sum() if total.sum() else total)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(tree.feature) for tree in self.nodes)

    @property
    def trees(self) -> list:
        """MLlib's trees, for a look at small forests: the driver holds them all."""
        spark = SparkSession.active()
        folder = new_work_dir(spark, "forest")
        self.write().save(folder)
        model = RandomForestClassificationModel.load(folder)
        remove_own_folder(spark, folder)
        return model.trees

    def write(self) -> ForestWriter:
        return ForestWriter(self)


def shares(tree: Nodes, node: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Each class's share of the training rows that reached the nodes."""
    stats = tree.counts[node] * class_weights
    return stats / stats.sum(axis=1, keepdims=True)


def votes(nodes: list[Nodes], class_weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Class probabilities of each row."""
    total = np.zeros((len(bins), len(class_weights)))
    for tree in nodes:
        total += shares(tree, leaf_of(tree, bins), class_weights)
    return total / total.sum(axis=1, keepdims=True)


class ForestWriter(MLWriter):
    """Writes MLlib's model and, in ``nodes`` and ``bins``, the short form that ``load_forest`` reads."""

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        own, spark = self.forest, self.sparkSession
        classes, edges, class_weights = len(own.class_weights), own.edges, own.class_weights
        # MLlib describes the model; trees without a split are then replaced by the grown ones.
        estimator = RandomForestClassifier(
            featuresCol=own.vector, labelCol=own.label, numTrees=len(own.nodes), maxDepth=own.max_depth, maxBins=BINS, featureSubsetStrategy="sqrt", seed=0
        )
        plain = spark.createDataFrame([(Vectors.dense([0.0] * len(edges)), float(c)) for c in range(classes)], [own.vector, own.label])
        estimator.fit(plain).write().save(path)
        settings = [([e.tolist() for e in edges], class_weights.tolist(), own.vector, own.label, own.max_depth)]
        write_parquet(spark.createDataFrame(settings, BIN_COLUMNS).coalesce(1), f"{path}/bins")
        rows = pa.Table.from_pylist([{"tree": i, **dict(zip(Nodes._fields, packed(tree)))} for i, tree in enumerate(own.nodes)])
        write_parquet(spark.createDataFrame(rows), f"{path}/nodes")

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _node_table(row["tree"], unpacked(row, classes), edges, class_weights).to_batches()

        # Tasks describe the nodes, which takes much more room than the short form.
        stored = spark.read.parquet(f"{path}/nodes").repartition(min(len(own.nodes), 32), "tree")
        write_parquet(stored.mapInArrow(describe, SAVED), f"{path}/data")


BIN_COLUMNS = "edges ARRAY<ARRAY<DOUBLE>>, class_weights ARRAY<DOUBLE>, vector STRING, label STRING, max_depth INT"


def load_forest(spark: SparkSession, path: str) -> Forest:
    """A saved forest; the driver holds its short form."""
    bins = spark.read.parquet(f"{path}/bins").first()
    class_weights = np.array(bins["class_weights"])
    rows = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("tree").to_pylist()
    nodes = [unpacked(row, len(class_weights)) for row in rows]
    return Forest(nodes, [np.array(e) for e in bins["edges"]], class_weights, bins["vector"], bins["label"], bins["max_depth"])


def fit_forest(
    train: DataFrame, vector: str, label: str, weight: str | None, num_trees: int, max_depth: int, seed: int, task_rows: int = TASK_ROWS
) -> Forest:
    """A random forest over the assembled column ``vector``; rows of one class share one ``weight``."""
    sizes = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count("*").alias("n"), (F.first(weight) if weight else F.lit(1.0)).alias("weight")).collect()
    class_weights = np.zeros(max(r["label"] for r in sizes) + 1)
    for r in sizes:
        class_weights[r["label"]] = r["weight"]
    features = len(train.select(vector).first()[0])
    rows = train.select(vector_to_array(vector).alias("x"), F.col(label).cast("int").alias("label"))
    trees, edges = grow_forest(rows, features, class_weights, sum(r["n"] for r in sizes), num_trees, max_depth, seed, task_rows)
    return Forest(trees, edges, class_weights, vector, label, max_depth)
