"""Jobs called again after their input has grown return the full new result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from smogscope.models.training import prepare_training
from smogscope.config import FEATURES, TARGET
from smogscope.plans import scenarios
from smogscope.session import stream_dir
from smogscope.sources.sinks import file_signature
from smogscope.sources.tables import read_table


@pytest.fixture()
def growing(spark, data_dir, scratch):
    """A tables folder whose ``name`` table is a folder of files: call with the
    table's name and a condition to add the rows that meet it."""
    for file in os.listdir(f"{data_dir}/sf0.001"):
        os.symlink(f"{data_dir}/sf0.001/{file}", f"{scratch}/{file}")

    def add(name: str, condition: str) -> str:
        table = f"{scratch}/{name}.parquet"
        if os.path.islink(table):
            os.unlink(table)
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where(condition)
        rows.coalesce(1).write.mode("append").parquet(table)
        return scratch

    return add


def test_signature_sees_files_at_any_depth(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/a=1/b=1")
    before = file_signature(spark, f"{scratch}/t")
    spark.range(3).write.parquet(f"{scratch}/t/a=1/b=2")
    assert file_signature(spark, f"{scratch}/t") != before


def test_new_scenarios_are_scored(growing, monkeypatch):
    monkeypatch.setattr(scenarios, "ensure_trained", lambda p: "none")
    monkeypatch.setattr(scenarios, "load_bundle", lambda spark, root: None)
    monkeypatch.setattr(scenarios.S, "score_scenarios", lambda built, bundle: built.select("scenario_id"))
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    tables = growing("scenarios", "scenario_id % 2 = 0")
    first = scenarios.score_scenarios(spark, tables).count()
    growing("scenarios", "scenario_id % 2 = 1")
    wanted = read_table(spark, tables, "scenarios").select("scenario_id").distinct().count()
    assert first < scenarios.score_scenarios(spark, tables).count() == wanted


@pytest.fixture()
def replaced(spark, data_dir, scratch):
    """A tables folder of single files: call with a table's name and a condition
    to replace its file by one with the rows that meet it."""
    for file in os.listdir(f"{data_dir}/sf0.001"):
        os.symlink(f"{data_dir}/sf0.001/{file}", f"{scratch}/{file}")

    def put(name: str, condition: str) -> str:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where(condition)
        pq.write_table(rows.toArrow(), f"{scratch}/new")
        os.replace(f"{scratch}/new", f"{scratch}/{name}.parquet")
        return scratch

    return put


def test_a_rewritten_folder_starts_a_stream_afresh(spark, scratch):
    where = lambda: stream_dir(spark, "rewritten", scratch, [f"{scratch}/t"])
    spark.range(3).write.parquet(f"{scratch}/t")
    first = where()
    spark.range(3).write.mode("append").parquet(f"{scratch}/t")
    assert where() == where() == first
    spark.range(3).write.mode("overwrite").parquet(f"{scratch}/t")
    assert where() == where() != first


def test_training_rows_lie_alike_however_they_arrive(spark):
    rows = spark.range(500).select(
        *[(F.hash("id", F.lit(i)) % 97 / 97).alias(f) for i, f in enumerate(FEATURES)],
        F.when(F.col("id") % 3 == 0, "Industrial").otherwise("Vehicular").alias(TARGET),
    )
    spread = [
        prepare_training(rows.repartition(n), ["Industrial", "Vehicular"]).withColumn("p", F.spark_partition_id()).collect() for n in (2, 7)
    ]
    assert spread[0] == spread[1]
