"""Name the likely pollution source of readings as their responses arrive.

Air and weather responses of one site and run may come in different batches and
in either order. A reading only depends on the responses of its own run, so a
batch recomputes and scores the days of runs it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogscope.config import FEATURES, POLLUTANTS, WEATHER
from smogscope.functions.aqi import pm25_category
from smogscope.functions.scaling import apply_minmax
from smogscope.models.training import Bundle, predict
from smogscope.operators.longform import run_day
from smogscope.operators.prepare import READING_COLUMNS, clean_readings, join_readings, resolve_time
from smogscope.session import configure
from smogscope.sources import responses as R
from smogscope.sources.tables import read_stream
from smogscope.streaming.days import keep_days_current


def attribute(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Readings with their likely source and its probabilities."""
    held = readings.select(F.struct(*READING_COLUMNS).alias("reading"), *FEATURES)
    scored = predict(apply_minmax(held, bundle.ranges, FEATURES), bundle, ["reading"])
    return scored.select("reading.*", "predicted_source", "probabilities")


def start_attribution(
    spark: SparkSession,
    tables_dir: str,
    bundle: Bundle,
    medians: dict[str, float | None],
    land_use: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    air_path: str | None = None,
    weather_path: str | None = None,
) -> StreamingQuery:
    """Keep the scored readings of each day of runs under ``out_dir``.

    Missing weather measures take ``medians``; ``land_use`` holds the counts
    near each site. Rejected responses are left out.
    """
    configure(spark)
    air = R.classify_air(read_stream(spark, tables_dir, "air_responses", files_per_batch, air_path))
    weather = R.classify_weather(read_stream(spark, tables_dir, "weather_responses", files_per_batch, weather_path))
    feed = (
        air.withColumn("kind", F.lit("air")).unionByName(weather.withColumn("kind", F.lit("weather")), allowMissingColumns=True)
        .where(F.col("reject_reason").isNull()).drop("reject_reason", "fetched_at")
        .withColumn("run_day", run_day(F.col("snapshot_id")))
    )

    def recompute(raw: DataFrame) -> DataFrame:
        # Replayed fetches count once.
        fetched = raw.dropDuplicates(["kind", "fetch_id"])
        joined = join_readings(
            fetched.where("kind = 'air'").drop(*WEATHER), fetched.where("kind = 'weather'").drop(*POLLUTANTS), land_use
        )
        # Equal readings of several runs must meet whatever their day, so that is left to the current table.
        readings = clean_readings(resolve_time(joined), medians)
        return attribute(readings, bundle).withColumn("run_day", run_day(F.col("snapshot_id")))

    return keep_days_current(feed, recompute, out_dir, "scored", "source_attribution", available_now)


def current_sources(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per reading; of equal readings in several runs, the first run's."""
    scored = spark.read.parquet(f"{out_dir}/scored")
    same = [c for c in READING_COLUMNS if c != "snapshot_id"]
    result = F.struct("snapshot_id", "predicted_source", F.map_entries("probabilities").alias("probabilities"))
    first = scored.groupBy(*same).agg(F.min(result).alias("first"))
    return first.select(
        "first.snapshot_id", "name", "latitude", "longitude", "timestamp", "pm2_5", pm25_category(F.col("pm2_5")).alias("aqi_category"),
        "first.predicted_source", F.map_from_entries("first.probabilities").alias("probabilities"),
    )


def run_attribution(spark: SparkSession, *args, out_dir: str, **kw) -> DataFrame:
    start_attribution(spark, *args, out_dir=out_dir, available_now=True, **kw).awaitTermination()
    return current_sources(spark, out_dir)
