"""Audit of how far the sources of a language differ in their words.

Each source's smoothed share of every common term is compared with that of
every other source and with the whole language. Terms are numbered and cut
into blocks, so the sorted (term, count) lists that meet in one task stay
short however large the vocabulary is. All shares are whole billionths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.rows import stored

# Letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
SCALE = 1_000_000_000

# Most terms of one block as a power of two, and sources of one language that meet in a task.
BLOCK_BITS = 16
TILE = 16
_SLICE_BYTES = 1 << 22
_HELD_TERMS = 500_000

COUNTS = "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT"
PRICES = "lang STRING, one STRING, other STRING, value BIGINT"


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """Terms of one text, slice by slice; slices end between terms."""
    text, low = text.lower(), 0
    while low < len(text):
        gap = NO_TERM.search(text, low + _SLICE_BYTES)
        high = gap.start() if gap else len(text)
        yield TERM.findall(text, low, high)
        low = high


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts per group and term, and one row with the empty term for
    every group, so that groups without terms are known too."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (counts, docs) in groups.items() for term, n in counts.items()]
        groups.clear()
        lang, source, term, n, docs = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()), pa.array(n), pa.array(docs)],
            names=["lang", "source", "term", "n", "docs"],
        )

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            counts, docs = groups.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            held -= len(counts)
            seen = set()
            for terms in term_lists(text.as_py()):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(counts)
            if held > _HELD_TERMS:
                yield flush()
                held = 0
    if groups:
        yield flush()


def gallop(needles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each sorted needle, the place of the first of the sorted ``values``
    not below it. Searches start where the needle would be if both lists were
    spread alike, double their steps until they pass it, then halve them."""
    size = len(values)
    low = np.arange(len(needles)) * size // max(1, len(needles))
    high, step = low.copy(), 1
    while size:
        up = (high < size) & (values[np.minimum(high, size - 1)] < needles)
        down = ~up & (low > 0) & (values[np.maximum(low - 1, 0)] >= needles)
        if not (up.any() or down.any()):
            break
        low, high = (
            np.where(up, high + 1, np.where(down, np.maximum(low - step, 0), low)),
            np.where(up, np.minimum(high + step, size), np.where(down, low - 1, high)),
        )
        step *= 2
    while (searching := low < high).any():
        middle = (low + high) // 2
        below = searching & (values[np.minimum(middle, size - 1)] < needles)
        low, high = np.where(below, middle + 1, low), np.where(searching & ~below, middle, high)
    return low


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one; long division
    keeps every step within 64 bits."""
    left, share = counts + SMOOTHING, np.zeros_like(counts)
    whole = total + SMOOTHING * terms
    for _ in range(3):
        left = left * 1000
        share = share * 1000 + left // whole
        left = left % whole
    return share + 1


def price_pair(one: tuple, other: tuple, terms: int) -> int:
    """Summed difference of two groups' shares over one block of ``terms``
    terms. A group is its sorted term ids, their shares and the share of an
    absent term."""
    if len(one[0]) > len(other[0]):
        one, other = other, one
    (ids, share, absent), (more_ids, more_share, more_absent) = one, other
    place = gallop(ids, more_ids)
    both = place < len(more_ids)
    both[both] = more_ids[place[both]] == ids[both]
    met = place[both]
    alone = np.ones(len(more_ids), dtype=bool)
    alone[met] = False
    return int(
        np.abs(share[both] - more_share[met]).sum()
        + np.abs(share[~both] - more_absent).sum()
        + np.abs(more_share[alone] - absent).sum()
        + (terms - len(ids) - len(more_ids) + len(met)) * abs(absent - more_absent)
    )


def price_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
    """Prices of all pairs between two tiles of sources, over one block."""

    def groups(table: pa.Table) -> list[tuple[str, tuple]]:
        found = []
        for source, total, vocabulary, entries in zip(*(table[c].to_pylist() for c in ("source", "total", "vocabulary")), table["entries"]):
            held = entries.values
            ids, counts = (np.asarray(held.field(i), dtype=np.int64) if held is not None else np.zeros(0, np.int64) for i in (0, 1))
            if vocabulary:
                priced = shares(np.append(counts, 0), total, vocabulary)
                found.append((source, (ids, priced[:-1], int(priced[-1]))))
            else:
                found.append((source, (ids, counts, 0)))
        return found

    rows = []
    if left.num_rows and right.num_rows:
        lang, terms = left["lang"][0].as_py(), left["terms"][0].as_py()
        same = left["tile"][0].as_py() == right["tile"][0].as_py()
        others = groups(right)
        rows = [
            {"lang": lang, "one": a, "other": b, "value": price_pair(one, other, terms)}
            for a, one in groups(left) for b, other in others if a < b or not same
        ]
    return pa.Table.from_pylist(rows, schema=pa.schema([("lang", pa.string()), ("one", pa.string()), ("other", pa.string()), ("value", pa.int64())]))


def _share(count: str, total: str) -> Column:
    """The same share as :func:`shares`, as a column."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10)) * CAST({count} + {SMOOTHING} AS DECIMAL(19))) DIV CAST({total} + {SMOOTHING} * vocabulary AS DECIMAL(19))")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source differs from the others of its language, and in which terms.

    Part ``pair`` has every other source of the language with the summed
    difference of shares; part ``term`` the ``top_terms`` terms that a source
    uses more than its language does. Only terms in at least ``min_documents``
    documents of the language count. Whole texts are read; a null text,
    language or source is empty, repeated rows count each time, an empty table
    gives no row, and a language without common terms has pairs of value 0.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = plain.mapInArrow(count_batches, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row per source and term. A term's number is that of its first row, and
    # is written once, so that every later step sees the same numbers.
    of_term = Window.partitionBy("lang", "term")
    kept = stored(
        counted.withColumn("row", F.monotonically_increasing_id())
        .select("lang", "source", "term", "n", "row", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("docs"), F.min("row").over(of_term).alias("id"))
        .where((F.col("docs") >= min_documents) | (F.col("term") == "")),
        "common-terms",
    )
    rows = kept.where("term != ''")
    first = F.col("row") == F.col("id")
    languages = rows.groupBy("lang").agg(F.count_if(first).alias("vocabulary"), F.sum("n").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    found = kept.where("term = ''").select("lang", "source")
    groups = stored(
        found.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .join(found.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles")), "lang")
        .na.fill(0, ["total", "vocabulary", "lang_total"])
        .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles")),
        "source-groups",
    )

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    priced = rows.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).alias("value")
    )
    terms = priced.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    block = F.shiftright("id", BLOCK_BITS)
    entries = rows.groupBy("lang", "source", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("entries"))
    # One more block without terms keeps the pairs of a language that has no common term.
    blocks = rows.groupBy("lang", block.alias("block")).agg(F.count_if(first).alias("terms")).union(
        groups.select("lang", F.lit(-1).cast("long"), F.lit(0).cast("long")).distinct()
    )
    lists = groups.join(blocks, "lang").join(entries, ["lang", "source", "block"], "left")
    # Every pair of tiles meets once in each block; new names tell the two sides apart.
    tile, last = F.col("tile"), F.col("tiles") - 1
    columns = [F.col(c).alias(c) for c in lists.columns]
    first = lists.select(*columns, tile.alias("one"), F.explode(F.sequence(tile, last)).alias("other"))
    second = lists.select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), tile)).alias("one"), tile.alias("other"))
    first, second = (side.groupBy("lang", "block", "one", "other") for side in (first, second))
    prices = first.cogroup(second).applyInArrow(price_tiles, PRICES).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both_ways = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    pairs = prices.select("lang", "value", F.inline(both_ways)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)
