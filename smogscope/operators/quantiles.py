"""Exact quantiles of columns with very many distinct values."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.session import new_work_dir

# Rank error of the sketch that brackets each quantile, as one part of so many.
ACCURACY = 10_000


def _brackets(df: DataFrame, cols: list[str], shares: list[float]) -> list[tuple[str, float, int, float, float]]:
    """For each column with values and each share: its number of values and two
    values between which the quantile and both its neighbours lie."""
    value = lambda c: F.col(c).cast("double")
    sizes = df.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    wanted = [(c, share, sizes[c]) for c in cols if sizes[c] for share in shares]
    if not wanted:
        return []

    def edges(c: str, share: float, size: int) -> Column:
        # Twice the sketch's error and two ranks more on either side.
        slack = 2 / ACCURACY + 2 / size
        return F.percentile_approx(value(c), [max(0.0, share - slack), min(1.0, share + slack)], ACCURACY)

    found = df.agg(*[edges(*w).alias(str(i)) for i, w in enumerate(wanted)]).first()
    return [(*w, *found[i]) for i, w in enumerate(wanted)]


def exact_quantiles(df: DataFrame, cols: list[str], shares: list[float], interpolate: bool = True) -> dict[str, list[float | None]]:
    """Quantiles of each column over its non-null values, interpolated between
    the two nearest ranks; null for a column without values. Without
    ``interpolate``, the smallest value that has at least the share at or below it.

    A sketch brackets every quantile first, so that only the few values between
    the brackets are shuffled. Those are counted and sorted over all partitions,
    and each wanted rank is looked up in the one partition that holds it. The
    driver sees the partitions' sizes and the wanted values only.
    """
    spark = df.sparkSession
    brackets = _brackets(df, cols, shares)
    if not brackets:
        return {c: [None] * len(shares) for c in cols}
    value = lambda c: F.col(c).cast("double")
    below = df.agg(*[F.count_if(value(c) < low).alias(str(i)) for i, (c, _, _, low, _) in enumerate(brackets)]).first()
    entries = F.array(
        *[F.when(value(c).between(low, high), F.struct(F.lit(i).alias("bracket"), value(c).alias("value"))) for i, (c, _, _, low, high) in enumerate(brackets)]
    )
    counted = df.select(F.inline(F.array_compact(entries))).groupBy("bracket", "value").agg(F.count("*").alias("n"))
    path = new_work_dir(spark, "value-counts")
    counted.repartitionByRange("bracket", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.schema("bracket INT, value DOUBLE, n BIGINT, part INT").parquet(path)

    parts = defaultdict(list)
    for bracket, part, n in sorted(placed.groupBy("bracket", "part").agg(F.sum("n")).collect()):
        parts[bracket].append((part, n))
    if interpolate:
        places = [share * (size - 1) for _, share, size, _, _ in brackets]
    else:
        # In fractions, as a rounding error could miss the rank by one.
        places = [max(0, math.ceil(Fraction(share).limit_denominator(10**6) * size) - 1) for _, share, size, _, _ in brackets]
    wanted = []
    for bracket, rank in {(i, edge(place)) for i, place in enumerate(places) for edge in (math.floor, math.ceil)}:
        before = below[bracket]
        for part, n in parts[bracket]:
            if rank < before + n:
                wanted.append((bracket, part, rank, rank - before))
                break
            before += n
    ranks = spark.createDataFrame(wanted, "bracket INT, part INT, rank BIGINT, turn BIGINT")
    upto = F.sum("n").over(Window.partitionBy("bracket", "part").orderBy("value"))
    # At most two ranks for each column and share.
    looked_up = placed.join(F.broadcast(ranks.select("bracket", "part").distinct()), ["bracket", "part"]).withColumn("upto", upto)
    hits = looked_up.join(F.broadcast(ranks), ["bracket", "part"]).where("turn < upto AND turn >= upto - n")
    found = {(r["bracket"], r["rank"]): r["value"] for r in hits.select("bracket", "rank", "value").collect()}

    quantiles = {}
    for i, ((c, share, *_), place) in enumerate(zip(brackets, places)):
        low, high = math.floor(place), math.ceil(place)
        a, b = found[i, low], found[i, high]
        quantiles[c, share] = a if a == b else (high - place) * a + (place - low) * b
    return {c: [quantiles.get((c, share)) for share in shares] for c in cols}
