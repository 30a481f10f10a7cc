"""Pollution events: runs of unhealthy readings at one site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.config import SITE_KEY

UNHEALTHY = ["Unhealthy", "Very Unhealthy", "Hazardous"]


def _number_runs(df: DataFrame, keys: list[str], start: str, end: str, gap: int, name: str) -> DataFrame:
    """Number the runs of rows of each key that start at most ``gap`` after the
    end of the row before. Rows of equal start share a number."""
    order = Window.partitionBy(*keys).orderBy(start)
    late = F.coalesce(F.col(start) - F.lag(end).over(order) > gap, F.lit(True)).cast("int")
    return df.withColumn("late", late).withColumn(name, F.sum("late").over(order)).drop("late")


def pollution_events(df: DataFrame, max_gap_hours: float = 24) -> DataFrame:
    """One row per event: unhealthy readings of one site, each at most
    ``max_gap_hours`` after the one before, with their most frequent source.

    Readings are grouped within each site and day first, so a site with very
    many readings is spread over its days; only the groups, a few per day, are
    then put in order per site.
    """
    gap = int(max_gap_hours * 3_600_000_000)
    rows = df.where(F.col("aqi_category").isin(UNHEALTHY)).select(
        *SITE_KEY, F.to_date("timestamp").alias("day"), F.unix_micros("timestamp").alias("at"), "pm2_5", "pollution_source"
    )
    part = [*SITE_KEY, "day", "part"]
    groups = _number_runs(rows, [*SITE_KEY, "day"], "at", "at", gap, "part").groupBy(*part, "pollution_source").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.sum("pm2_5").alias("total"),
        # The earliest of the highest values.
        F.max(F.struct("pm2_5", (-F.col("at")).alias("before"))).alias("peak"),
    )
    whole = Window.partitionBy(*part)
    spans = groups.withColumns({"start": F.min("first").over(whole), "end": F.max("last").over(whole)})
    event = [*SITE_KEY, "event"]
    per_source = _number_runs(spans, SITE_KEY, "start", "end", gap, "event").groupBy(*event, "pollution_source").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    known = F.when(F.col("pollution_source").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "pollution_source"))
    events = per_source.groupBy(*event).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("readings"), F.sum("total").alias("total"),
        F.max("peak").alias("peak"), F.min(known).alias("top"),
    )
    return events.select(
        *SITE_KEY, F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "readings",
        (F.col("total") / F.col("readings")).alias("mean_pm2_5"), F.col("peak.pm2_5").alias("peak_pm2_5"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        F.coalesce("top.pollution_source", F.lit("Unknown")).alias("dominant_source"),
        F.coalesce(-100.0 * F.col("top.fewer") / F.col("readings"), F.lit(0.0)).alias("source_pct"),
    )
