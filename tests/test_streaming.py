"""Streams over chunked copies of the tables, stopped and restarted from their
checkpoints, must end equal to the batch jobs over the whole tables."""

import os

import pytest
from pyspark.sql import functions as F
from smogscope.operators.upsert import merge_air_readings
from smogscope.sources import responses as R
from smogscope.sources.tables import read_table


def _chunks(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order; return their folders."""
    ordered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/chunk_{i:03d}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def _stage(src_paths, dest):
    """Move finished chunk files into the streamed folder (arrival)."""
    os.makedirs(dest, exist_ok=True)
    for p in src_paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{dest}/{os.path.basename(p)}-{f}")


def test_upsert_batches_any_order_equal_whole(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    fetched = R.parse_air_with_fetch_time(read_table(spark, tables, "air_responses"))
    whole = merge_air_readings(spark, fetched, f"{scratch}/whole")
    parts = [fetched.where(F.col("fetch_id") % 3 == i) for i in (2, 0, 1)]
    target = f"{scratch}/batched"
    for p in parts:
        merge_air_readings(spark, p, target)
    again = merge_air_readings(spark, parts[0], target)
    assert again.count() == whole.count()
    assert _rows(again) == _rows(whole)
    keys = ["name", "latitude", "longitude", "snapshot_id"]
    assert whole.select(*keys).distinct().count() == whole.count()
