"""Live scenario scoring as a stream.

Submissions are de-duplicated on ``scenario_id`` with streaming state (a
resubmission is scored once), completed from the static preset table,
scored with a bundle loaded once when the query starts, and appended with
the file sink (exactly once per micro-batch against the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogscope.models.scoring import ranked_sources, score_scenarios
from smogscope.models.training import Bundle
from smogscope.operators.scenarios import complete_scenarios
from smogscope.session import configure
from smogscope.sources.tables import read_stream, read_table
from smogscope.streaming.ingest import use_rocksdb_state


def scored_stream(spark: SparkSession, tables_dir: str, bundle: Bundle, files_per_batch: int | None = None, source_path: str | None = None) -> DataFrame:
    stream = read_stream(spark, tables_dir, "scenarios", files_per_batch, source_path).dropDuplicates(["scenario_id"])
    built = complete_scenarios(stream, read_table(spark, tables_dir, "scenario_presets"))
    scored = score_scenarios(built, bundle)
    return scored.withColumn("top_3", F.slice(ranked_sources(F.col("probabilities"), bundle.classes), 1, 3))


def start_scenario_scoring(
    spark: SparkSession, tables_dir: str, bundle: Bundle, out_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, source_path: str | None = None,
) -> StreamingQuery:
    configure(spark)
    use_rocksdb_state(spark)
    w = (
        scored_stream(spark, tables_dir, bundle, files_per_batch, source_path)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/scored")
        .queryName("scenario_scoring")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(f"{out_dir}/scored")


def run_scenario_scoring(spark: SparkSession, tables_dir: str, bundle: Bundle, out_dir: str, **kw) -> DataFrame:
    start_scenario_scoring(spark, tables_dir, bundle, out_dir, available_now=True, **kw).awaitTermination()
    return spark.read.parquet(f"{out_dir}/scored")
