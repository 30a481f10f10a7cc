"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in at most ``radius`` bits have population counts
that differ by no more, in total over the four 16-bit quarters. Distinct
fingerprints are laid in tiles of equal counts, and only pairs of tiles whose
counts are near enough are compared, every fingerprint of one with every one
of the other, by exclusive-or and bit count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.components import connected, local_roots
from smogscope.llm.rows import addressed, stored, without
from smogscope.llm.textbytes import LOWER, NOT_SPACE, Text, chunks, find_words

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Fingerprints in a tile, on average at most.
TILE = 1024
SHINGLE_BLOCK = 50_000


def fingerprints(text: Text, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint of each text: the bits set in over half of its
    shingles' hashes.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    data = LOWER[text.data]
    words = find_words(data, text.offsets, NOT_SPACE)
    count = np.diff(words.before)
    shingles = np.where(count > 0, np.maximum(1, count - shingle_words + 1), 0)
    after = np.cumsum(shingles)
    ones = np.zeros((len(count), 64), dtype=np.int64)
    # Some shingles at a time, so a very long text needs little more room than its bytes.
    for low in range(0, int(shingles.sum()), SHINGLE_BLOCK):
        turn = np.arange(low, min(low + SHINGLE_BLOCK, after[-1]))
        owner = np.searchsorted(after, turn, side="right")
        first = words.before[owner] + turn - (after[owner] - shingles[owner])
        last = np.minimum(first + shingle_words, words.before[owner + 1]) - 1
        hashes = _span_hashes(data, words.start[first], words.end[last])
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        ones[owner[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return np.where(2 * ones > shingles[:, None], weights, np.uint64(0)).sum(axis=1, dtype=np.uint64)


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring runs of words, joined by one space each, whatever stood between them."""
    base = start[0]
    solid = NOT_SPACE[data[base : end[-1]]]
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    joined = np.where(solid, data[base : end[-1]], np.uint8(32))[kept].tobytes()
    place = np.cumsum(kept, dtype=np.int32 if len(kept) < 1 << 31 else np.int64)
    spans = zip((place[start - base] - 1).tolist(), place[end - 1 - base].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(start))


def _fingerprint_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("at"), pa.array(fingerprints(text, shingle_words).view(np.int64))],
                names=["doc_id", "at", "fp"],
            )

    return rows


def near_pairs(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two tiles (or twice in one, if ``b`` is None) of all
    fingerprints within ``radius`` bits of each other."""
    other = a if b is None else b
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ other[None, :]) <= radius)
    if b is None:
        i, j = i[i < j], j[i < j]
    return i, j


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for name in ("left", "right"):
                lists = batch.column(name)
                columns.append((lists.offsets.to_numpy(), lists.values.to_numpy()))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            (lo, lv), (ro, rv) = columns
            for k, same in enumerate(batch.column("same").to_pylist()):
                a, b = lv[lo[k] : lo[k + 1]], rv[ro[k] : ro[k + 1]]
                i, j = near_pairs(a.view(np.uint64), None if same else b.view(np.uint64), radius)
                if len(i):
                    # A tree over what the two tiles connect says as much as all their links.
                    nodes, ends = np.unique(np.concatenate([a[i], a[j] if same else b[j]]), return_inverse=True)
                    root = local_roots(len(nodes), ends[: len(i)], ends[len(i) :])
                    moved = np.flatnonzero(root != np.arange(len(nodes)))
                    found.append((nodes[moved], nodes[root[moved]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return compare


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints ``fp`` within ``radius`` bits."""
    counts = [F.bit_count(F.shiftrightunsigned("fp", 16 * k).bitwiseAND(F.lit(65535))) for k in range(4)]
    cells = distinct.select("fp", *[c.cast("int").alias(f"p{k}") for k, c in enumerate(counts)])
    cell = ["p0", "p1", "p2", "p3"]
    # At most 17 ** 4 rows, whatever the corpus.
    sizes = cells.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = stored(
        cells.join(F.broadcast(sizes), cell)
        .groupBy(*cell, F.pmod(F.xxhash64("fp"), "tiles").alias("tile")).agg(F.collect_list("fp").alias("fps")),
        "tiles",
    )
    reach = range(-radius, radius + 1)
    shifts = [s for s in itertools.product(reach, repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    offered = F.explode(F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(cell, s)]) for s in shifts]))
    left = tiles.select(
        offered.alias("cell"), F.struct(*cell).alias("home"), F.col("tile").alias("left_tile"), F.col("fps").alias("left")
    )
    right = tiles.select(F.struct(*cell).alias("cell"), F.col("tile").alias("right_tile"), F.col("fps").alias("right"))
    own = F.col("cell") == F.col("home")
    return (
        left.join(right, "cell").where(~own | (F.col("left_tile") <= F.col("right_tile")))
        .select("left", "right", (own & (F.col("left_tile") == F.col("right_tile"))).alias("same"))
        .mapInArrow(_compare_tiles(radius), "a BIGINT, b BIGINT")
    )


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its id and address (``at``), its fingerprint
    ``fp``, ``component_id`` (the smallest id among documents connected
    through fingerprints within ``radius`` bits) and ``kept`` (true for one row
    of each component).

    A null text counts as empty; texts without words share fingerprint 0.
    Rows without an id take part; a component of such rows only has a null id.
    """
    prints = stored(
        addressed(docs, "documents")
        .select(F.col("doc.doc_id").cast("long").alias("doc_id"), "at", F.col("doc.text").alias("text"))
        .mapInArrow(_fingerprint_rows(shingle_words), "doc_id BIGINT, at STRUCT<file: BIGINT, row: BIGINT>, fp BIGINT"),
        "fingerprints",
    )
    # The representative is the row of smallest id, then of smallest address.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")).alias("first")
    distinct = stored(prints.groupBy("fp").agg(first), "distinct-fingerprints")
    roots = connected(link_fingerprints(distinct.select("fp"), radius))
    member = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first"
    )
    heads = member.groupBy("root").agg(F.min("first").alias("first"))
    classes = member.select("fp", "root").join(heads, "root").select("fp", "first")
    return prints.join(classes, "fp").select(
        "doc_id", "at", "fp", F.col("first.doc_id").alias("component_id"), (F.col("at") == F.col("first.at")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates."""
    rows = addressed(docs, "documents")
    return without(rows, find_near_copies(rows, shingle_words, radius).where(~F.col("kept")))
