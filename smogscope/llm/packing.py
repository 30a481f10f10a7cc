"""Packing of tokenised documents into sequences of fixed capacity.

The plan follows the linear grouping scheme. Pieces longer than a small
share of the capacity are sorted and cut into groups of equal cardinality, and
each counts as long as the longest of its group; for these few sizes the best
mix of sequence layouts is found by linear programming. The actual pieces then
take the places of their groups, and short pieces go where they fit best.

Pieces of one length are interchangeable, so the plan is made from the number
of pieces of each length alone and its size does not depend on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.rows import stored
from smogscope.llm.tokens import END_OF_TEXT, TextEncoder

CAPACITY = 1024
GROUPS = 128
# Pieces of at most this share of the capacity are left for the gaps.
SMALL_SHARE = 16


class Bins(NamedTuple):
    """Sequences filled alike: their number, free tokens, and (length, first
    rank of that length) of each piece; piece ``i`` of sequence ``b`` has rank
    ``rank + b``."""

    count: int
    free: int
    slots: tuple[tuple[int, int], ...]


def best_layouts(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Layouts (pieces of each size per sequence, one layout per column) and how
    often to use each, minimising sequences: the linear program's optimum by
    column generation."""
    k = len(sizes)
    layouts = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(layouts))
    use = inverse @ demand
    rooms = np.arange(capacity + 1) - sizes[:, None]
    for _ in range(40 * k):
        price = inverse.sum(axis=0)
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        while True:
            # One more piece in every room, where that is worth more.
            value = np.where(rooms >= 0, best[rooms] + price[:, None], 0)
            top = value.argmax(axis=0)
            value = value[top, np.arange(capacity + 1)]
            better = value > best + 1e-12
            if not better.any():
                break
            best, choice = np.where(better, value, best), np.where(better, top, choice)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while choice[room] >= 0:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
        step = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            limit = np.where(step > 1e-9, use / step, np.inf)
        leaving = int(limit.argmin())
        use = np.maximum(use - limit[leaving] * step, 0)
        use[leaving] = limit[leaving]
        layouts[:, leaving] = column
        row = inverse[leaving] / step[leaving]
        inverse = inverse - np.outer(step, row)
        inverse[leaving] = row
    return layouts.astype(int), use


class _Ranks:
    """Pieces in order of length, handed out as (length, first rank, number)."""

    def __init__(self, counts: np.ndarray):
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts

    def runs(self, low: int, high: int) -> Iterator[tuple[int, int, int]]:
        while low < high:
            length = int(np.searchsorted(self.ends, low, side="right"))
            stop = min(high, int(self.ends[length]))
            yield length, low - int(self.starts[length]), stop - low
            low = stop


def _best_fit(bins: list[Bins], length: int, rank: int, count: int, capacity: int) -> list[Bins]:
    """Put ``count`` pieces of one length, ranked from ``rank``, where the least
    room stays free; new sequences take what fits nowhere."""
    bins = sorted(bins, key=lambda b: b.free)
    after: list[Bins] = []
    stop = rank + count
    for k, target in enumerate(bins):
        if rank == stop:
            return after + bins[k:]
        each = target.free // length
        if not each:
            after.append(target)
            continue
        rank = _fill(after, target, length, rank, stop)
    if rank < stop:
        _fill(after, Bins(-(-(stop - rank) // (capacity // length)), capacity, ()), length, rank, stop)
    return after


def _fill(after: list[Bins], target: Bins, length: int, rank: int, stop: int) -> int:
    """Fill sequences of ``target`` one after the other, add all of them to
    ``after`` and return the first rank that found no place."""

    def part(skipped: int, number: int, added: int) -> None:
        if number:
            slots = [(size, first + skipped) for size, first in target.slots]
            slots += [(length, rank + j * number) for j in range(added)]
            after.append(Bins(number, target.free - added * length, tuple(slots)))

    each = target.free // length
    full = min(target.count, (stop - rank) // each)
    part(0, full, each)
    rank += full * each
    rest = min(stop - rank, each) if full < target.count else 0
    part(full, int(rest > 0), rest)
    rank += rest
    done = full + int(rest > 0)
    part(done, target.count - done, 0)
    return rank


def plan_bins(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> list[Bins]:
    """Sequences for ``counts[n]`` pieces of each length n up to the capacity."""
    bins: list[Bins] = []
    small = capacity // SMALL_SHARE
    large = counts.copy()
    large[: small + 1] = 0
    large[capacity] = 0
    total = int(large.sum())
    if total:
        ranks = _Ranks(large)
        # Groups of equal cardinality, each as long as its longest piece; groups of one size are one.
        cuts = np.unique(np.linspace(0, total, min(groups, total) + 1).astype(np.int64))
        tops = np.searchsorted(ranks.ends, cuts[1:] - 1, side="right")
        sizes, owner = np.unique(tops, return_inverse=True)
        demand = np.bincount(owner, weights=np.diff(cuts))
        ends = np.cumsum(demand).astype(np.int64)
        taken = ends - demand.astype(np.int64)
        layouts, use = best_layouts(sizes, demand, capacity)
        for j in np.argsort(-use):
            held = np.flatnonzero(layouts[:, j])
            times = min(int(use[j] + 1e-9), *((ends - taken)[held] // layouts[held, j]).tolist())
            if times:
                places = []
                for size in np.repeat(held, layouts[held, j]):
                    places.append(list(ranks.runs(int(taken[size]), int(taken[size]) + times)))
                    taken[size] += times
                bins += _substitute(places, capacity)
        # Rounding the layouts' numbers down leaves a few pieces of each group over.
        rest = [run for low, high in zip(taken, ends) for run in ranks.runs(int(low), int(high))]
        for length, first, number in sorted(rest, reverse=True):
            bins = _best_fit(bins, length, first, number, capacity)
    for length in range(small, 0, -1):
        if counts[length]:
            bins = _best_fit(bins, length, 0, int(counts[length]), capacity)
    if counts[capacity]:
        bins.append(Bins(int(counts[capacity]), 0, ((capacity, 0),)))
    return bins


def _substitute(places: list[list[tuple[int, int, int]]], capacity: int) -> Iterator[Bins]:
    """Sequences of one layout with the actual pieces of each place, cut into
    runs wherever a place goes on to another length."""
    ends = [np.cumsum([number for *_, number in place]) for place in places]
    borders = np.unique(np.concatenate([[0], *ends])).tolist()
    for low, high in zip(borders[:-1], borders[1:]):
        slots = []
        for place, end in zip(places, ends):
            k = int(np.searchsorted(end, low, side="right"))
            length, first, number = place[k]
            slots.append((length, first + low - int(end[k]) + number))
        yield Bins(high - low, capacity - sum(length for length, _ in slots), tuple(slots))


def _cut(vocabulary: str, capacity: int):
    """Pieces of each document, numbered within the task by length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                ids.append(END_OF_TEXT)
                low, high = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while low < len(ids):
                    rows.append((doc, piece, low, high - low, zlib.crc32(ids[low:high]), task, int(seen[high - low])))
                    seen[high - low] += 1
                    low, high, piece = high, high + capacity, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    return cut


_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32())] + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "task", "turn")]
)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document and place in it, the checksum of its
    ids, and its sequence and offset there.

    Every document ends with one end mark, so a null or empty text is a piece
    of length 1. A longer document than ``capacity`` is cut; only its first
    piece may be shorter. Repeated rows are packed each for itself.
    """
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _cut(vocabulary, capacity),
            "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, task BIGINT, turn BIGINT",
        ),
        "pieces",
    )
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    # At most ``capacity`` rows.
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("turn"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*kept, "rank").mapInArrow(
        _look_up(plan_bins(counts, capacity), capacity),
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, sequence_id BIGINT, offset BIGINT",
    )


def _look_up(bins: list[Bins], capacity: int):
    """Sequence and offset of each piece from its length and rank."""
    slots = []
    sequence = 0
    for b in bins:
        offset = 0
        for length, rank in b.slots:
            slots.append((length, rank, sequence, offset))
            offset += length
        sequence += b.count
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    # Ranks are below 2 ** 48, so length and rank make one sorted key.
    keys = (table[:, 0] << 48) + table[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            _, first, sequence, offset = table[at].T
            out = batch.drop_columns(["rank"])
            out = out.append_column("sequence_id", pa.array(sequence + rank - first))
            yield out.append_column("offset", pa.array(np.ascontiguousarray(offset)))

    return look_up
