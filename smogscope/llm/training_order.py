"""Token shards in training order.

Documents are tokenised and strung together into sequences of fixed length. A
keyed permutation gives every sequence its slot, so the order is random,
repeatable and known without sorting at random. Ranges of slots are written as
shards of fixed-size records, which a reader can enter at any record.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.rows import stored
from smogscope.llm.tokens import END_OF_TEXT, TextEncoder

SEQUENCE_TOKENS = 1024
# Text that one shard holds, about.
SHARD_TEXT_BYTES = 128 << 20
ROUNDS = 6
# Sequences one task may cut, as a power of two.
TASK_BITS = 32


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``values`` in a keyed permutation of range(size).

    A Feistel network permutes the next even power of two; a value that lands
    beyond ``size`` walks on along its cycle until it is inside.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return (left << np.uint64(half)) | right

    out = network(values.astype(np.uint64))
    while (beyond := out >= np.uint64(size)).any():
        out[beyond] = network(out[beyond])
    return out.astype(np.int64)


_SEQUENCE = "slot BIGINT, doc_ids ARRAY<BIGINT>, n_tokens INT, ids BINARY"


def _string_together(vocabulary: str, tokens: int, size: int, key: int, width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        number = TaskContext.get().partitionId() << TASK_BITS
        ids, docs = np.zeros(0, dtype="<u4"), []

        def emit(blocks: list[np.ndarray], owners: list[list[int]]) -> pa.RecordBatch:
            nonlocal number
            slots = permute(np.arange(number, number + len(blocks)), size, key)
            number += len(blocks)
            padded = [np.pad(b, (0, tokens - len(b)), constant_values=END_OF_TEXT).astype(f"<u{width}").tobytes() for b in blocks]
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(owners, pa.list_(pa.int64())), pa.array([len(b) for b in blocks], pa.int32()), pa.array(padded, pa.binary())],
                names=["slot", "doc_ids", "n_tokens", "ids"],
            )

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                blocks, owners = [], []
                for doc, text in zip(batch.column("doc_id")[low : low + 500].to_pylist(), batch.column("text")[low : low + 500]):
                    own = encoder.encode(text.as_py())
                    own.append(END_OF_TEXT)
                    ids = np.concatenate([ids, np.frombuffer(own, dtype=np.uint32)])
                    docs.append(doc)
                    while len(ids) >= tokens:
                        blocks.append(ids[:tokens])
                        owners.append(docs)
                        ids = ids[tokens:]
                        docs = [doc] if len(ids) else []
                if blocks:
                    yield emit(blocks, owners)
        if len(ids):
            yield emit([ids], [docs])

    return cut


def _write_shards(folder: str):
    """Write each task's sequences, which come sorted by slot, as one file;
    return where each went. The file appears under its name only when whole,
    so a task that runs twice leaves the same file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        shard, record, out = None, 0, None
        partial = f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                shard = batch.column("shard")[0].as_py()
                files.create_dir(root)
                out = files.open_output_stream(partial)
            sums = []
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
                sums.append(zlib.crc32(ids.as_buffer()))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), pa.array(np.arange(record, record + n)), batch.column("doc_ids"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["shard", "record", "doc_ids", "n_tokens", "crc32"],
            )
            record += n
        if out is not None:
            out.close()
            files.move(partial, f"{root}/{shard:06d}.bin")

    return write


def write_training_order(
    docs: DataFrame, vocabulary: str, folder: str, key: int, tokens: int = SEQUENCE_TOKENS, shards: int | None = None
) -> DataFrame:
    """Write all documents as shards of token sequences into ``folder`` and
    return one row per sequence: its position in training order, shard file,
    record there, documents, number of tokens and checksum.

    Record ``r`` of a shard begins at byte ``r * tokens * width``, where width
    is 2 bytes a token for vocabularies up to 65,536 ids, else 4. Each document
    ends with one end mark, also an empty or null one; only the last sequence
    of an input partition is padded, with end marks. ``folder`` is a URI or
    absolute path that all executors see.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shards = shards or 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT_BYTES
    size = max(1, texts.rdd.getNumPartitions()) << TASK_BITS
    width = 2 if vocabulary_size(vocabulary) <= 1 << 16 else 4
    ordered = (
        texts.mapInArrow(_string_together(vocabulary, tokens, size, key, width), _SEQUENCE)
        .withColumn("shard", F.floor(F.col("slot") / F.lit(-(-size // shards))).cast("int"))
        .repartitionById(shards, "shard").sortWithinPartitions("slot")
    )
    index = stored(
        ordered.mapInArrow(_write_shards(folder), "shard INT, record BIGINT, doc_ids ARRAY<BIGINT>, n_tokens INT, crc32 BIGINT"),
        "shard-index",
    )
    # One row per shard.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    first = index.groupBy("shard").agg(F.count("*").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("first"))
    return index.join(F.broadcast(first), "shard").select(
        (F.col("first") + F.col("record")).alias("position"), F.format_string("%06d.bin", "shard").alias("file"),
        "record", "doc_ids", "n_tokens", "crc32",
    )


def vocabulary_size(vocabulary: str) -> int:
    return TextEncoder(vocabulary).size


def read_records(path: str, first: int, count: int, tokens: int = SEQUENCE_TOKENS, width: int = 2) -> np.ndarray:
    """``count`` sequences of a shard from record ``first`` on, one per line."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as f:
        f.seek(first * tokens * width)
        return np.frombuffer(f.read(count * tokens * width), dtype=f"<u{width}").reshape(-1, tokens)
