"""Importance resampling towards a target collection.

Documents are described by hashed word features. A feature that is commoner in
the target than in the corpus speaks for a document, and documents are drawn
with a chance that grows with the mean of their features. The draw adds a
repeatable random term to each weight and keeps the highest sums, which is
sampling without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.rows import stored
from smogscope.llm.textbytes import ALPHANUMERIC, LOWER, chunks, find_words, span_blocks, spread

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Bytes before the end of a span that the position table covers.
NEAR = 64


def _advance(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    """States of the checksum after the zero bytes that ``tables`` stand for."""
    parts = [tables[k][(states >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def _one_byte() -> np.ndarray:
    """What each byte of a state becomes after one zero byte (CRC-32, reflected)."""
    states = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        states = (states >> np.uint32(1)) ^ (states & np.uint32(1)) * np.uint32(0xEDB88320)
    higher = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)]
    return np.stack([states, *higher])


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a byte adds to a checksum by its distance from the end, what each
    length adds, and the tables for ``NEAR`` zero bytes."""
    one = _one_byte()
    position, length = [one[0]], [np.uint32([0xFFFFFFFF])]
    for _ in range(NEAR):
        position.append(_advance(one, position[-1]))
        length.append(_advance(one, length[-1]))
    block = one
    for _ in range(NEAR.bit_length() - 1):
        block = np.stack([_advance(block, row) for row in block])
    return np.stack(position[:NEAR]), ~np.concatenate(length), block


POSITION, LENGTH, BLOCK = _tables()


def _folded(span: np.ndarray) -> int:
    """Checksum of one long span: its blocks' checksums, folded two by two."""
    first = -len(span) % NEAR
    padded = np.zeros(first + len(span), dtype=np.uint8)
    padded[first:] = span
    padded[first : first + 4] ^= 255
    blocks = padded.reshape(-1, NEAR)
    states = np.zeros(len(blocks), dtype=np.uint32)
    for column in range(NEAR):
        states ^= POSITION[NEAR - 1 - column][blocks[:, column]]
    tables = BLOCK
    while len(states) > 1:
        if len(states) % 2:
            states = np.append(np.uint32(0), states)
        states = _advance(tables, states[0::2]) ^ states[1::2]
        tables = np.stack([_advance(tables, row) for row in tables])
    return int(~states[0])


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each non-empty byte range. Every byte adds a value that
    depends on itself and its distance from the end only."""
    size = end - start
    result = np.zeros(len(start), dtype=np.uint32)
    short = np.flatnonzero(size <= NEAR)
    for low, high in span_blocks(size[short]):
        own = short[low:high]
        span, place = spread(size[own])
        added = POSITION[size[own][span] - 1 - place, data[start[own][span] + place]]
        result[own] = np.bitwise_xor.reduceat(added, np.cumsum(size[own]) - size[own]) ^ LENGTH[size[own]]
    for i in np.flatnonzero(size > NEAR):
        result[i] = _folded(data[start[i] : end[i]])
    return result


def features(batches: Iterator[pa.RecordBatch], buckets: int, run_words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with each text's number of words, its number of
    features and the bucket of every feature. Features are runs of up to
    ``run_words`` words joined by one space."""
    for part, text in chunks(batches, "text"):
        data = LOWER[text.data]
        words = find_words(data, text.offsets, ALPHANUMERIC)
        count = np.diff(words.before)
        if run_words == 1:
            yield part, count, count, checksums(data, words.start, words.end) % buckets
            continue
        # The words again, each followed by one space.
        size = words.end - words.start + 1
        word, place = spread(size)
        joined = np.where(place == size[word] - 1, ord(" "), data[np.minimum(words.start[word] + place, len(data) - 1)]).astype(np.uint8)
        end = np.cumsum(size) - 1
        start = end - size + 1
        owner = np.repeat(np.arange(len(count)), count)
        runs, owners = [], []
        for more in range(run_words):
            first = np.arange(max(0, len(start) - more))
            first = first[owner[first] == owner[first + more]]
            runs.append(checksums(joined, start[first], end[first + more]) % buckets)
            owners.append(owner[first])
        order = np.argsort(np.concatenate(owners), kind="stable")
        yield part, count, np.bincount(np.concatenate(owners), minlength=len(count)), np.concatenate(runs)[order]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> np.ndarray:
    """Features per bucket over all texts; the driver sees the buckets only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, _, _, hashed in features(batches, buckets, run_words):
            total += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket INT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, per bucket."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda here, there: float(there + 1) * float(s + buckets) / (float(here + 1) * float(t + buckets))
    return np.array([math.floor(1000 * math.log(ratio(here, there))) for here, there in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    run_words: int = RUN_WORDS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, so
    that those drawn resemble the ``target`` texts.

    One row per document: its number of features, its weight, its score and,
    if drawn, its rank from 1. Whole texts are read. A null text has no words
    and a weight of 0; a null id is drawn like an empty one; rows with the same
    id and text have the same score and take ranks of their own. Empty tables
    give no row, and an empty target favours no document.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, run_words), bucket_counts(target, buckets, run_words))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, count, hashed in features(batches, buckets, run_words):
            total = np.concatenate([[0], np.cumsum(gains[hashed])])
            after = np.cumsum(count)
            weight = (total[after] - total[after - count]) // np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count), pa.array(weight), pa.array(words >= min_words)], names=["doc_id", "n_features", "weight", "fit"]
            )

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id BIGINT, n_features BIGINT, weight BIGINT, fit BOOLEAN")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    # Sorted over all partitions and written; a row's number then tells its
    # partition (upper bits) and its place there.
    order = [F.desc("fit"), F.desc("score"), F.asc("doc_id")]
    placed = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "resampled"
    )
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("fit").alias("fit_rows"))
    # One row per partition.
    before = parts.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
        F.floor(F.sum("fit_rows").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(before), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )
