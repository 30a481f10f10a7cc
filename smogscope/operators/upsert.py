"""Merging new air fetches into a current air table.

The table keeps one row per site and collection run: the fetch with the
latest ``fetched_at``, ties to the larger ``fetch_id``. The table is
partitioned by day of runs. A merge picks the best fetch per key within the
batch, combines it with the stored rows of the days the batch touches, and
replaces only those day partitions. Choosing a maximum is associative and
idempotent, so batches may come in any split and order, and merging a batch
again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.config import POLLUTANTS, SITE_KEY
from smogscope.operators.longform import on_days, run_day
from smogscope.sources.sinks import is_complete, path_exists, remove_own_folder, write_without_rows

KEY = SITE_KEY + ["snapshot_id"]
COLUMNS = KEY + ["fetch_id", "fetched_at", "timestamp"] + POLLUTANTS


def best_per_key(df: DataFrame) -> DataFrame:
    """The latest fetch per key (ties to the larger fetch id), as a partial-then-final max."""
    rank = F.struct("fetched_at", "fetch_id")
    payload = F.struct(*[c for c in COLUMNS if c not in KEY])
    g = df.groupBy(*KEY).agg(F.max_by(payload, rank).alias("_best"))
    return g.select(*KEY, "_best.*").select(*COLUMNS)


def merge_air_readings(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge ``batch`` (parsed fetches with ``fetched_at``) into the table at ``target``."""
    staging = f"{target}/_staging/{uuid.uuid4().hex}"
    best_per_key(batch.select(*COLUMNS)).withColumn("run_day", run_day(F.col("snapshot_id"))).write.parquet(f"{staging}/batch")
    rows = spark.read.parquet(f"{staging}/batch")
    days = [r[0] for r in rows.select("run_day").distinct().collect()]
    begun = is_complete(spark, f"{target}/data")
    if days and begun:
        stored = spark.read.parquet(f"{target}/data").where(on_days(days))
        combined = best_per_key(stored.select(*COLUMNS).unionByName(rows.select(*COLUMNS)))
        # Written apart first: the days it is read from are about to be replaced.
        combined.withColumn("run_day", run_day(F.col("snapshot_id"))).write.parquet(f"{staging}/merged")
        rows = spark.read.parquet(f"{staging}/merged")
    if days:
        # Rebalancing gives few files per day, and splits a day that holds very many rows.
        # Only a write of the whole table marks it as complete.
        (
            rows.hint("rebalance", "run_day").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if begun else "static")
            .partitionBy("run_day").parquet(f"{target}/data")
        )
    elif not path_exists(spark, f"{target}/data"):
        write_without_rows(rows, f"{target}/data", "run_day")
    # The staging folder was made by this merge; the target keeps only data.
    remove_own_folder(spark, staging)
    return current_air(spark, target)


def current_air(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/data").select(*COLUMNS)
