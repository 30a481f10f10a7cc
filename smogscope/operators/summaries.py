"""Daily summaries of the readings, from which dashboard figures are merged.

The table holds sums, counts and maxima per day, site name, source and health
category, so any selection of readings by these is a selection of summary rows.
A refresh compares a mark of each day's readings with the one stored at the
last refresh and rewrites only the days that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.functions.aqi import UNHEALTHY_CATEGORIES
from smogscope.sources.sinks import is_complete, write_parquet

GROUP = ["date", "name", "pollution_source", "aqi_category"]
SUMMED = ["pm2_5", "no2", "so2", "o3", "co", "latitude", "longitude"]


def summarise(readings: DataFrame) -> DataFrame:
    """One row per date, name, source and category that occurs; nulls form groups of their own."""
    return readings.groupBy(*GROUP).agg(
        F.count("*").alias("readings"), F.max("timestamp").alias("latest_timestamp"), F.max("pm2_5").alias("max_pm2_5"),
        *[F.sum(c).alias(f"sum_{c}") for c in SUMMED],
    )


def day_marks(readings: DataFrame) -> DataFrame:
    """A mark per date that changes with any reading of the day, in whatever order they lie."""
    row = F.xxhash64(*GROUP, "timestamp", *SUMMED).cast("decimal(38,0)")
    return readings.groupBy("date").agg(F.count("*").alias("readings"), F.sum(row).alias("mark"))


def _on_dates(dates: list) -> Column:
    return F.coalesce(F.col("date").isin([d for d in dates if d is not None]), F.lit(None in dates))


def refresh(spark: SparkSession, readings: DataFrame, target: str) -> list:
    """Bring the summaries at ``target`` up to date with ``readings`` and return
    the dates that were rewritten. A stopped refresh is made good by the next one."""
    marks = day_marks(readings)
    both = marks.withColumn("now", F.lit(True))
    if is_complete(spark, f"{target}/days"):
        both = both.unionByName(spark.read.parquet(f"{target}/days").withColumn("now", F.lit(False)))
    state = lambda now: F.max(F.when(F.col("now") == now, F.struct("readings", "mark")))
    by_day = both.groupBy("date").agg(state(True).alias("new"), state(False).alias("old"))
    # One entry per changed day.
    changed = by_day.where(~F.col("new").eqNullSafe(F.col("old"))).select("date", F.col("new").isNull().alias("gone")).collect()
    if changed or not is_complete(spark, f"{target}/days"):
        fresh = summarise(readings.where(_on_dates([r["date"] for r in changed])))
        # A day without readings any more is replaced by a row that counts none.
        gone = spark.createDataFrame([(r["date"], 0) for r in changed if r["gone"]], "date DATE, readings BIGINT")
        rows = fresh.unionByName(gone, allowMissingColumns=True).withColumn("day", F.col("date"))
        (
            rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(f"{target}/summaries")
        )
        write_parquet(marks.coalesce(1), f"{target}/days")
    return [r["date"] for r in changed]


def read_summaries(spark: SparkSession, readings: DataFrame, target: str) -> DataFrame:
    """The stored summaries, with the columns that those of ``readings`` have."""
    schema = summarise(readings).schema
    return spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, day DATE").parquet(
        f"{target}/summaries"
    ).where("readings > 0").drop("day")


def merged_summary(summaries: DataFrame) -> DataFrame:
    """Headline figures of the readings behind the selected summary rows; no row when there are none."""
    by_source = summaries.groupBy("pollution_source").agg(F.sum("readings").alias("n")).where("pollution_source IS NOT NULL")
    top = by_source.agg(F.min(F.struct((-F.col("n")).alias("fewer"), "pollution_source")).alias("top"))
    total = summaries.agg(
        (F.sum("sum_pm2_5") / F.sum("readings")).alias("mean_pm2_5"), F.max("max_pm2_5").alias("max_pm2_5"), F.sum("readings").alias("readings"),
        F.count_distinct("name").alias("sites"), F.sum(F.when(F.col("aqi_category").isin(UNHEALTHY_CATEGORIES), F.col("readings")).otherwise(0)).alias("unhealthy"),
    )
    # One row on each side.
    return total.join(F.broadcast(top), F.lit(True)).where("readings > 0").select(
        "mean_pm2_5", "max_pm2_5", F.coalesce("top.pollution_source", F.lit("Insufficient Data")).alias("dominant_source"), "readings", "sites",
        (100.0 * F.col("unhealthy") / F.col("readings")).alias("unhealthy_pct"),
    )
