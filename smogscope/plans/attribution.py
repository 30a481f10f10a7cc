"""The whole batch attribution job, in order, resumable.

Stages: collect (parse responses, count map features), prepare readings,
fit the scaler and scale, label and split, train the ensemble and evaluate
it. Every stage writes its output under the pipeline folder; a stage whose
output is already complete is skipped, so running the job again after a stop
resumes at the first unfinished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.config import TARGET
from smogscope.functions.calendar import day_of_week
from smogscope.functions.rules import label_source
from smogscope.plans import batch as B
from smogscope.plans.modeling import DEFAULT_ROOT, ensure_trained
from smogscope.sources.sinks import write_parquet


def run_batch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage and return one row per stage output: stage, table,
    rows, whether it was reused from an earlier run, and its path."""
    p = B.Pipeline(spark, tables_dir)

    def label_and_split() -> None:
        split = B.split_table(p)
        for side in ("train", "test"):
            if not p.done(side):
                write_parquet(split.where(F.col("split") == side), p.path(side))

    stages = [
        ("collect", ["air_fetched", "weather", "land_use", "collect_report"], lambda: B.collect_observations(p)),
        ("prepare", ["readings"], lambda: B.readings_table(p)),
        ("scale", ["scaler"], lambda: B.scaler_table(p)),
        ("label_and_split", ["labeled", "split", "train", "test"], label_and_split),
        ("train", [f"{DEFAULT_ROOT}/test_predictions"], lambda: ensure_trained(p)),
        ("evaluate", [f"{DEFAULT_ROOT}/evaluation", f"{DEFAULT_ROOT}/confusion", f"{DEFAULT_ROOT}/importance"], lambda: None),
    ]
    report = []
    for stage, outputs, run in stages:
        reused = all(p.done(o) for o in outputs)
        run()
        for o in outputs:
            report.append((stage, o, p.read(o).count(), reused, p.path(o)))
    return spark.createDataFrame(report, "stage STRING, table_name STRING, rows BIGINT, reused BOOLEAN, path STRING")


def local_time_attribution(spark: SparkSession, tables_dir: str, time_zone: str = "Asia/Kolkata") -> DataFrame:
    """Every reading's label by the clock of ``time_zone`` beside its label by UTC."""
    local = F.from_utc_timestamp("timestamp", time_zone)
    rows = B.labeled_table(B.Pipeline(spark, tables_dir)).withColumns(
        {
            "local_date": F.to_date(local), "local_hour": F.hour(local), "local_day_of_week": day_of_week(local),
            "local_month": F.month(local),
        }
    )
    relabelled = rows.withColumn("local_source", label_source("scaled_", hour_col="local_hour", month_col="local_month"))
    return relabelled.select(
        *B.IDENTITY, "local_date", "local_hour", "local_day_of_week", "local_month", F.col(TARGET).alias("utc_source"),
        "local_source", (F.col(TARGET) != F.col("local_source")).alias("changed"),
    )
