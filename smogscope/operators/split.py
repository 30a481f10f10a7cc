"""Exact stratified train/test split and stratified folds.

Sizes are exact: the test side takes ``ceil(share * n)`` rows, each class the
floor of its share with the leftover rows going to the largest remainders.
Membership is repeatable for a seed and independent of partitioning: rows
are ordered by a seeded hash of their key.

Ranking a whole class with one window would put the class on one task, so
rows are ranked within (class, hash bucket) and the bucket's offset (the
rows of that class in lower buckets, from a small per-bucket count table) is
added. No class, however large, lands on a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets of a class, as a power of two: this many, and more for large inputs.
MIN_BUCKET_BITS = 10
BUCKET_ROWS = 1_000_000


class SplitError(ValueError):
    """The data cannot be split as asked (a one-row class, or a side too small)."""


def holdout_quotas(class_sizes: dict[str, int], share: float) -> dict[str, int]:
    """Test rows per class: floors of the shares, leftovers to the largest remainders."""
    n = sum(class_sizes.values())
    n_test = math.ceil(share * n)
    exact = {c: n_test * k / n for c, k in class_sizes.items()}
    quota = {c: int(math.floor(v)) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in by_remainder[:left]:
        quota[c] += 1
    return quota


def check_splittable(class_sizes: dict[str, int], quota: dict[str, int]) -> None:
    k = len(class_sizes)
    small = [c for c, size in class_sizes.items() if size < 2]
    if small:
        raise SplitError(f"classes with a single row cannot be stratified: {small}")
    n_test = sum(quota.values())
    n_train = sum(class_sizes.values()) - n_test
    if n_test < k or n_train < k:
        raise SplitError(f"test ({n_test}) and train ({n_train}) need at least {k} rows each")


def class_ranks(df: DataFrame, label: str, key: list[str], seed: int, largest: int = 0) -> DataFrame:
    """Add ``_rank``: 1-based position of each row within its class in seeded-hash order.

    ``largest`` is the size of the largest class. Buckets are leading bits of
    the hash, so their number does not change the ranks.
    """
    bits = max(MIN_BUCKET_BITS, (largest // BUCKET_ROWS).bit_length())
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    ranked = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits)
    )
    counts = ranked.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        label, "_bucket",
        (F.sum("_n").over(Window.partitionBy(label).orderBy("_bucket")) - F.col("_n")).alias("_offset"),
    )
    inner = Window.partitionBy(label, "_bucket").orderBy("_h", *key)
    local = ranked.withColumn("_local", F.row_number().over(inner))
    return (
        local.join(offsets, [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_local"))
        .drop("_h", "_bucket", "_local", "_offset")
    )


def stratified_split(
    df: DataFrame, label: str, key: list[str], share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (0..2 over train rows, -1 for test).

    Raises :class:`SplitError` when a class has one row or a side would have
    fewer rows than there are classes.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if None in sizes:
        raise SplitError("rows without a label cannot be split")
    quota = holdout_quotas(sizes, share)
    check_splittable(sizes, quota)
    q = F.create_map(*[x for c, v in quota.items() for x in (F.lit(c), F.lit(v))])
    ranked = class_ranks(df, label, key, seed, max(sizes.values()))
    cut = F.element_at(q, F.col(label))
    is_test = F.col("_rank") <= cut
    return ranked.withColumns(
        {
            "split": F.when(is_test, F.lit("test")).otherwise(F.lit("train")),
            "fold": F.when(is_test, F.lit(-1)).otherwise(F.pmod(F.col("_rank") - cut - 1, F.lit(3))).cast("int"),
        }
    ).drop("_rank")


