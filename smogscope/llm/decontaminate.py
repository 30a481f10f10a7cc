"""Benchmark decontamination with an index of each shard of training text.

A shard is a few megabytes of consecutive documents. Its words are numbered
by the benchmark's vocabulary (all others are breaks) and indexed; every
window of a benchmark item is then looked up in the index, and the places
where windows occur are merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.fmindex import PhraseIndex
from smogscope.llm.rows import addressed, without
from smogscope.llm.textbytes import ALPHANUMERIC, LOWER, Text, chunks, find_words, range_hashes, span_blocks, spread

WINDOW_WORDS = 13
# A document is contaminated when at least one word in so many is a benchmark's.
CLEAN_RATIO = 20
# Benchmark text that one pass over the documents looks up, at most.
BLOCK_BYTES = 4_000_000


class Windows(NamedTuple):
    """Distinct windows of one length, each a line of word numbers. Window ``i``
    stands in the items ``held[first[i]:first[i + 1]]``."""

    lines: np.ndarray
    first: np.ndarray
    held: np.ndarray


class Phrases(NamedTuple):
    """Sorted hashes of the benchmark's words (numbered from 1), the sorted
    names of its items, and its windows by length."""

    vocabulary: np.ndarray
    items: pa.Array
    windows: list[Windows]


def benchmark_phrases(benchmark: pa.Table, window: int = WINDOW_WORDS) -> Phrases:
    """Windows of the items (item_id, text): runs of ``window`` words, or all words of a shorter item."""
    names = pc.unique(benchmark["item_id"]).sort()
    owner = pc.index_in(benchmark["item_id"], names).to_numpy().astype(np.int64)
    vocabulary, windows = np.zeros(0, dtype=np.uint64), []
    for _, text in chunks(benchmark.combine_chunks().to_batches(), "text", 1 << 60):
        data = LOWER[text.data]
        words = find_words(data, text.offsets, ALPHANUMERIC)
        vocabulary, numbers = np.unique(range_hashes(data, words.start, words.end), return_inverse=True)
        count = np.diff(words.before)
        for size in np.unique(np.minimum(window, count[count > 0])).tolist():
            own = np.flatnonzero(np.minimum(window, count) == size)
            item, place = spread(count[own] - size + 1)
            start = words.before[own][item] + place
            # Windows are told apart by their first word, then by the first two, and so on.
            same = np.zeros(len(start), dtype=np.int64)
            for j in range(size):
                _, example, same = np.unique(same * len(vocabulary) + numbers[start + j], return_index=True, return_inverse=True)
            held = np.unique(same * len(names) + owner[own][item])
            lines = numbers[start[example][:, None] + np.arange(size)] + 1
            first = np.searchsorted(held, np.arange(len(example) + 1) * len(names))
            windows.append(Windows(lines.astype(np.int32), first, (held % len(names)).astype(np.int32)))
    return Phrases(vocabulary, names, windows)


class Hits(NamedTuple):
    """Words per text, which of a shard's words are hit, and each text's items:
    sorted numbers of text times number of items plus item."""

    before: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hit: np.ndarray
    items: np.ndarray


def find_phrases(text: Text, phrases: Phrases) -> Hits:
    data = LOWER[text.data]
    words = find_words(data, text.offsets, ALPHANUMERIC)
    n = len(words.start)
    cover = np.zeros(n + 1, dtype=np.int64)
    items = np.zeros(0, dtype=np.int64)
    if n and len(phrases.vocabulary):
        hashes = range_hashes(data, words.start, words.end)
        place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        numbers = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
        # One break stands between texts and for each run of words of no benchmark.
        numbers = np.insert(numbers, words.before[1:], 0)
        origin = np.insert(np.arange(n), words.before[1:], n)
        kept = np.r_[True, (numbers[1:] > 0) | (numbers[:-1] > 0)]
        numbers, origin = numbers[kept], origin[kept]
        index = PhraseIndex(numbers, len(phrases.vocabulary) + 1)
        for lines, holders, held in phrases.windows:
            phrase, at = index.locate(*index.search(lines))
            first = origin[at]
            np.add.at(cover, first, 1)
            np.add.at(cover, first + lines.shape[1], -1)
            owner = np.searchsorted(words.before, first, side="right") - 1
            owner, phrase = np.divmod(np.unique(owner * len(lines) + phrase), len(lines))
            size = holders[phrase + 1] - holders[phrase]
            # Some at a time: a passage may stand in many items and many texts.
            for low, high in span_blocks(size):
                pair, place = spread(size[low:high])
                found = owner[low:high][pair] * len(phrases.items) + held[holders[phrase[low:high]][pair] + place]
                items = np.union1d(items, found)
    return Hits(words.before, words.start, words.end, np.cumsum(cover[:-1]) > 0, items)


_RESULT = (
    "doc_id BIGINT, at STRUCT<file: BIGINT, row: BIGINT>, n_words BIGINT, n_hit BIGINT, items ARRAY<STRING>, "
    "spans ARRAY<STRUCT<word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"
)


_SPAN = pa.struct([(name, pa.int64()) for name in ("word", "end_word", "start", "end")])


def _mark(phrases: Phrases):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in chunks(batches, "text"):
            hits = find_phrases(text, phrases)
            first_item = np.searchsorted(hits.items, np.arange(part.num_rows + 1) * len(phrases.items))
            items = phrases.items.take(pa.array(hits.items % max(1, len(phrases.items))))
            total = np.concatenate([[0], np.cumsum(hits.hit)])
            n_hit = total[hits.before[1:]] - total[hits.before[:-1]]
            spans: list[list[tuple]] = [[] for _ in range(part.num_rows)]
            for doc in np.flatnonzero(n_hit):
                low, high = hits.before[doc], hits.before[doc + 1]
                edge = np.flatnonzero(np.diff(np.r_[False, hits.hit[low:high], False]))
                base = text.offsets[doc]
                spans[doc] = [
                    (int(a), int(b), int(hits.start[low + a] - base), int(hits.end[low + b - 1] - base))
                    for a, b in zip(edge[::2], edge[1::2])
                ]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("at"), pa.array(np.diff(hits.before)), pa.array(n_hit),
                    pa.ListArray.from_arrays(first_item.astype(np.int32), items),
                    pa.array(spans, pa.list_(_SPAN)),
                ],
                names=["doc_id", "at", "n_words", "n_hit", "items", "spans"],
            )

    return mark


def _merge_blocks(parts: list[DataFrame]) -> DataFrame:
    """Results of several benchmark blocks as one row per document."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    merged = rows.groupBy("at").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    covered = F.expr(
        "aggregate(spans, struct(0L AS seen, 0L AS n), (a, s) -> struct("
        "greatest(a.seen, s.end_word) AS seen, "
        "a.n + greatest(0L, s.end_word - greatest(a.seen, s.word)) AS n), a -> a.n)"
    )
    return merged.select("doc_id", "at", "n_words", covered.alias("n_hit"), "items", "spans")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: id and address (``at``), number of words and of
    words inside any occurrence of a benchmark window, the items that occur,
    the spans to remove (word numbers and UTF-8 byte offsets) and whether the
    document is contaminated.

    A null text has no words; items without words match nothing. A benchmark
    larger than ``block_bytes`` is looked up block by block, each in a pass of
    its own, so no task ever holds all of it.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = addressed(docs, "documents").select(
        F.col("doc.doc_id").cast("long").alias("doc_id"), "at", F.col("doc.text").alias("text")
    )
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = []
    for k in range(blocks):
        items = benchmark.where(F.col("text").isNotNull() & (block == k)).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
        phrases = benchmark_phrases(items.toArrow(), window)
        parts.append(rows.mapInArrow(_mark(phrases), _RESULT))
    found = parts[0] if blocks == 1 else _merge_blocks(parts)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (CLEAN_RATIO * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated documents; the others are unchanged."""
    rows = addressed(docs, "documents")
    return without(rows, find_contamination(rows, benchmark, window).where("contaminated"))
