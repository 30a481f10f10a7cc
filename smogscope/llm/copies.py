"""Exact de-duplication by a tree merge of sorted digest runs.

Each partition sorts its digests into a run with one row per distinct text.
Partitions then exchange parts of their runs in rounds: in each round groups
of partitions that differ in one digit of their number swap rows, so that a
digest moves one digit nearer to its home partition, and every partition
merges the sorted parts it received into a new run. Copies meet level by
level, so a text with very many copies never arrives row by row in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.rows import addressed, stored, without

# Runs merged at once in a round, at most.
FAN_IN = 16
_RUN = "digest BINARY, doc_id BIGINT, at STRUCT<file: BIGINT, row: BIGINT>, copies BIGINT, slot INT, home INT"


def text_digest(text: Column) -> Column:
    """SHA-256 followed by an independent 64-bit hash: two texts count as the
    same only when both agree."""
    second = F.lpad(F.hex(F.xxhash64(text)), 16, "0")
    return F.unhex(F.concat(F.sha2(text, 256), second))


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest from rows sorted by digest: the first row of each,
    with the copies of all. Holds back the last digest until the next batch."""
    held = None
    for batch in batches:
        # Batches from different steps differ in which columns are declared without nulls.
        batch = pa.RecordBatch.from_arrays(batch.columns, names=batch.schema.names)
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        column = batch.column("digest").cast(pa.binary(40))
        words = np.frombuffer(column.buffers()[1], dtype=np.uint64).reshape(-1, 5)[column.offset : column.offset + len(column)]
        first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
        copies = np.add.reduceat(batch.column("copies").to_numpy(), first)
        merged = batch.take(pa.array(first))
        merged = merged.set_column(merged.schema.get_field_index("copies"), "copies", pa.array(copies))
        if len(first) > 1:
            yield merged.slice(0, len(first) - 1)
        held = merged.slice(len(first) - 1)
    if held is not None:
        yield held


def merge_tree(runs: DataFrame, keep_largest: bool, partitions: int) -> DataFrame:
    """One row per digest: the kept document, its address and the number of copies."""
    rounds = 1
    while FAN_IN**rounds < partitions:
        rounds += 1
    fan = next(f for f in range(2, FAN_IN + 1) if f**rounds >= min(partitions, FAN_IN**rounds))
    width = fan**rounds
    wanted = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()

    def level(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("digest", wanted, "at").mapInArrow(merge_sorted, _RUN)

    runs = level(
        runs.select(
            "digest", "doc_id", "at", F.lit(1).cast("long").alias("copies"),
            (F.spark_partition_id() % width).alias("slot"), F.pmod(F.hash("digest"), F.lit(width)).alias("home"),
        )
    )
    for r in range(rounds):
        step = fan**r
        digit = lambda name: (F.floor(F.col(name) / step) % fan).cast("int") * step
        runs = level(runs.withColumn("slot", F.col("slot") - digit("slot") + digit("home")).repartitionById(width, "slot"))
    return runs.select("digest", F.col("doc_id").alias("keep_id"), F.col("at").alias("keep_at"), F.col("copies").alias("group_size"))


def find_copies(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """One row per document: its id and address (``at``), the id of the equal
    text that stays, the number of equal texts, whether this row stays, and
    the text's SHA-256.

    A null text equals an empty one. Exactly one row of each text stays, also
    when a doc_id is repeated; rows with an id are preferred to rows without.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    digests = stored(
        addressed(docs, "documents").select(F.col("doc.doc_id").cast("long").alias("doc_id"), "at", text_digest(text).alias("digest")),
        "digests",
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = merge_tree(digests, keep_largest, partitions)
    return digests.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("at") == F.col("keep_at")).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"), "at",
    )


def drop_copies(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = addressed(docs, "documents")
    return without(rows, find_copies(rows, keep_largest).where(~F.col("kept")))
