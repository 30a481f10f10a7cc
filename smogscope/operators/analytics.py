"""Dashboard aggregates over labelled readings.

Each function takes the dashboard table (readings with ``pollution_source``,
``date``, ``day_name``, ``weekend``, ``season`` and ``aqi_category``) and
returns a small result. All of them plan as partial plus final aggregation,
so a site or source holding a large share of rows is combined map-side
before the shuffle. Zero-filled matrices use ``pivot`` with the (bounded)
list of sources rather than a cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.config import COUNTS, POLLUTANTS, WEATHER
from smogscope.functions.aqi import UNHEALTHY_CATEGORIES, aqi_band, aqi_index
from smogscope.operators.quantiles import exact_quantiles

DESCRIBED_COLUMNS = POLLUTANTS + WEATHER + COUNTS + ["latitude", "longitude", "hour", "month"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
QUARTILES = [0.25, 0.5, 0.75]


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even on the decimal value of ``c``.

    Going through a decimal keeps a written value such as 0.125 or a decimal
    mean such as 90.765 a true tie, which binary doubles would not.
    """
    return F.bround(c.try_cast("decimal(38,12)"), places).cast("double")


def decimal_mean(c: Column) -> Column:
    """Mean computed in decimal arithmetic (exact for values written with up to
    10 decimals), so rounding sees the decimal value of the mean."""
    return F.avg(c.try_cast("decimal(28,10)"))


def present_sources(df: DataFrame, col: str = "pollution_source") -> list[str]:
    """Distinct non-null sources, sorted. Bounded by the label set."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def filter_readings(
    df: DataFrame,
    site: str | None = None,
    source: str | None = None,
    start=None,
    end=None,
    category: str | None = None,
) -> DataFrame:
    """AND of the given conditions; start and end dates are inclusive."""
    cond = F.lit(True)
    if site is not None:
        cond = cond & (F.col("name") == F.lit(site))
    if source is not None:
        cond = cond & (F.col("pollution_source") == F.lit(source))
    if category is not None:
        cond = cond & (F.col("aqi_category") == F.lit(category))
    # Dates compare on the stored date column (the reading's UTC date), so a
    # table partitioned by date reads only the dates in range; an inclusive
    # end date keeps its whole day.
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(str(end)).cast("date"))
    # A null comparison keeps no row, so a null never matches.
    return df.where(cond)


def latest_date(df: DataFrame):
    return df.agg(F.max("date")).first()[0]


def filter_recent(df: DataFrame, days: int, max_date=None) -> DataFrame:
    """Rows dated from ``max_date - days`` to ``max_date``; ``max_date`` defaults
    to the latest date of the whole table (one scalar aggregate)."""
    if days not in (7, 30, 90):
        raise ValueError("days must be 7, 30 or 90")
    top = max_date if max_date is not None else latest_date(df)
    if top is None:
        return df.limit(0)
    top_c = F.lit(top).cast("date")
    return df.where((F.col("date") >= F.date_sub(top_c, days)) & (F.col("date") <= top_c))


def summary(df: DataFrame) -> DataFrame:
    """Mean and peak PM2.5, dominant source, rows, sites and unhealthy share; no row when empty."""
    out = df.agg(
        F.avg("pm2_5").alias("mean_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
        F.coalesce(F.mode("pollution_source", True), F.lit("Insufficient Data")).alias("dominant_source"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("name").alias("sites"),
        F.count_if(F.col("aqi_category").isin(*UNHEALTHY_CATEGORIES)).alias("_unhealthy"),
    )
    return out.where(F.col("readings") > 0).select(
        "mean_pm2_5", "max_pm2_5", "dominant_source", "readings", "sites",
        (F.lit(100.0) * F.col("_unhealthy") / F.col("readings")).alias("unhealthy_pct"),
    )


def coverage(df: DataFrame) -> DataFrame:
    """First and last date, inclusive day span, rows, latest timestamp, sites; no row when empty."""
    out = df.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("readings"),
        F.max("timestamp").alias("latest_timestamp"),
        F.count_distinct("name").alias("sites"),
    )
    return out.where(F.col("readings") > 0).select(
        "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("day_span"),
        "readings", "latest_timestamp", "sites",
    )


def distinct_values(df: DataFrame) -> DataFrame:
    """Distinct non-null site names and sources, numbered in code-point order per kind.

    The numbering window holds one kind's distinct values (sites or sources),
    a registry-sized list, not the readings.
    """
    sites = df.where(F.col("name").isNotNull()).select(F.lit("site").alias("kind"), F.col("name").alias("value"))
    sources = df.where(F.col("pollution_source").isNotNull()).select(
        F.lit("source").alias("kind"), F.col("pollution_source").alias("value")
    )
    vals = sites.distinct().unionByName(sources.distinct())
    w = Window.partitionBy("kind").orderBy("value")
    return vals.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))


def _ranked(df: DataFrame, key: str) -> DataFrame:
    w = Window.orderBy(F.col("mean_pm2_5").desc_nulls_last(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def site_stats(df: DataFrame) -> DataFrame:
    """Per name: rounded mean and peak PM2.5, non-null count and dominant source, worst first."""
    g = df.where(F.col("name").isNotNull()).groupBy("name").agg(
        round_half_even(decimal_mean(F.col("pm2_5")), 2).alias("mean_pm2_5"),
        round_half_even(F.max("pm2_5"), 2).alias("max_pm2_5"),
        F.count("pm2_5").alias("readings"),
        F.coalesce(F.mode("pollution_source", True), F.lit("Unknown")).alias("dominant_source"),
    )
    return _ranked(g, "name").select("rank", "name", "mean_pm2_5", "max_pm2_5", "readings", "dominant_source")


def source_impact(df: DataFrame) -> DataFrame:
    """Per source: rounded mean and peak PM2.5, count, mean NO2 and SO2, worst first."""
    g = df.where(F.col("pollution_source").isNotNull()).groupBy("pollution_source").agg(
        round_half_even(decimal_mean(F.col("pm2_5")), 2).alias("mean_pm2_5"),
        round_half_even(F.max("pm2_5"), 2).alias("max_pm2_5"),
        F.count("pm2_5").alias("readings"),
        round_half_even(decimal_mean(F.col("no2")), 2).alias("mean_no2"),
        round_half_even(decimal_mean(F.col("so2")), 2).alias("mean_so2"),
    )
    return _ranked(g, "pollution_source").select(
        "rank", "pollution_source", "mean_pm2_5", "max_pm2_5", "readings", "mean_no2", "mean_so2"
    )


def distribution(df: DataFrame, cols: list[str] = ["aqi_category", "pollution_source"]) -> DataFrame:
    """Count, share and rank per value of each column in ``cols``, nulls left out."""
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).count().withColumn("kind", F.lit(c))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = Window.partitionBy("kind")
    order = Window.partitionBy("kind").orderBy(F.col("count").desc(), F.col("value").asc())
    return out.select(
        "kind", "value", "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(total)).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def daily_means(df: DataFrame, pollutants: list[str] = ["pm2_5", "no2", "so2", "o3", "co"]) -> DataFrame:
    """Mean of each pollutant per date, every date of the range present (empty days null)."""
    daily = df.where(F.col("date").isNotNull()).groupBy("date").agg(*[F.avg(p).alias(p) for p in pollutants])
    span = df.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return dates.join(daily, "date", "left").select("date", *pollutants)


def hourly_profile(df: DataFrame) -> DataFrame:
    """Mean PM2.5, NO2 and SO2 for each hour that occurs."""
    return df.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.avg("pm2_5").alias("pm2_5"), F.avg("no2").alias("no2"), F.avg("so2").alias("so2")
    )


def weekday_profile(df: DataFrame) -> DataFrame:
    """Mean PM2.5 per weekday: always seven rows from Monday; a day with no rows is null."""
    spark = df.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAYS)), "day_of_week INT, day_name STRING")
    means = df.groupBy("day_of_week").agg(F.avg("pm2_5").alias("pm2_5"))
    return days.join(means, "day_of_week", "left").select("day_of_week", "day_name", "pm2_5")


def _zero_filled_counts(df: DataFrame, row_key: str, sources: list[str]) -> DataFrame:
    """Counts per (row_key, source) with every present source per key, zero-filled."""
    if not sources:
        return df.sparkSession.createDataFrame([], f"{row_key} {dict(df.dtypes)[row_key]}, pollution_source STRING, readings BIGINT")
    wide = df.groupBy(row_key).pivot("pollution_source", sources).count().fillna(0, subset=sources)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(s).alias("pollution_source"), F.col(f"`{s}`").cast("bigint").alias("readings")) for s in sources])
    )
    return wide.select(row_key, stacked)


def source_trend(df: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Readings per (date, source) over dates that occur and sources present, zero-filled."""
    srcs = present_sources(df) if sources is None else sources
    return _zero_filled_counts(df.where(F.col("date").isNotNull()), "date", srcs)


def source_site_matrix(df: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Readings per (name, source) over non-null names and sources present, zero-filled."""
    srcs = present_sources(df) if sources is None else sources
    return _zero_filled_counts(df.where(F.col("name").isNotNull()), "name", srcs)


def season_source_mix(df: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Readings per (season, source) for the four seasons, with each source's share of the season."""
    srcs = present_sources(df) if sources is None else sources
    counts = _zero_filled_counts(df.where(F.col("season").isNotNull()), "season", srcs)
    spark = df.sparkSession
    grid = spark.createDataFrame([(s, src) for s in SEASONS for src in srcs], "season STRING, pollution_source STRING")
    full = grid.join(counts, ["season", "pollution_source"], "left").withColumn(
        "readings", F.coalesce("readings", F.lit(0)).cast("bigint")
    )
    total = F.sum("readings").over(Window.partitionBy("season"))
    return full.select(
        "season", "pollution_source", "readings",
        F.when(total > 0, F.lit(100.0) * F.col("readings") / total).alias("pct"),
    )


def _describe(df: DataFrame, cols: list[str], quantiles, exact_mean: bool = False) -> DataFrame:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            (decimal_mean(x).cast("double") if exact_mean else F.avg(x)).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            quantiles(c).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.try_element_at(F.col(f"{c}__q"), F.lit(1)).alias("q25"),
                F.try_element_at(F.col(f"{c}__q"), F.lit(2)).alias("q50"),
                F.try_element_at(F.col(f"{c}__q"), F.lit(3)).alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def describe_numeric(df: DataFrame, cols: list[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column, rounded to 3 places.

    Quartiles are exact (linear interpolation at p(n-1)).
    """
    quartiles = exact_quantiles(df, cols, QUARTILES)
    out = _describe(df, cols, lambda c: F.array(*[F.lit(q).cast("double") for q in quartiles[c]]), exact_mean=True)
    stats = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    return out.select("column_name", "count", *[round_half_even(F.col(s), 3).alias(s) for s in stats])


def approx_describe_numeric(df: DataFrame, cols: list[str] = DESCRIBED_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric` with approximate quartiles (rank error within
    ``n / accuracy``), for inputs too large for exact percentiles; unrounded."""
    return _describe(
        df, cols, lambda c: F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy)
    )


def map_center(df: DataFrame) -> DataFrame:
    """Mean latitude and longitude over readings (busier sites pull harder)."""
    return df.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


def heat_grid(df: DataFrame, cell_deg: float = 0.25) -> DataFrame:
    """Count, sum and mean PM2.5 per latitude/longitude grid cell."""
    pts = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("pm2_5").isNotNull())
    return pts.groupBy(
        F.floor(F.col("latitude") / cell_deg).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_deg).cast("bigint").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("pm2_5").alias("sum_pm2_5"),
        F.avg("pm2_5").alias("mean_pm2_5"),
    )


def density_surface(df: DataFrame, cell_deg: float = 0.01, reach: int = 5, width: float = 2.0) -> DataFrame:
    """Smoothed PM2.5: every reading spreads over the square of cells up to
    ``reach`` away, with shares that fall like a bell curve and add up to 1.

    Readings are summed per cell first, then spread along latitude and then
    along longitude, so work grows with the cells in use. Readings without a
    finite place or value are left out.
    """
    finite = lambda c: F.abs(F.col(c)) < float("inf")
    bell = [math.exp(-(i**2) / (2 * width**2)) for i in range(-reach, reach + 1)]
    steps = F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(w / sum(bell)).alias("share")) for i, w in enumerate(bell, -reach)]))
    cell = lambda c, name: F.floor(F.col(c) / cell_deg).cast("bigint").alias(name)
    cells = df.where(finite("latitude") & finite("longitude") & finite("pm2_5")).groupBy(cell("latitude", "cell_lat"), cell("longitude", "cell_lon")).agg(
        F.count("*").cast("double").alias("weight"), F.sum("pm2_5").cast("double").alias("density")
    )
    for axis, other in (("cell_lat", "cell_lon"), ("cell_lon", "cell_lat")):
        cells = cells.select("*", steps).groupBy((F.col(axis) + F.col("step")).alias(axis), other).agg(
            F.sum(F.col("weight") * F.col("share")).alias("weight"), F.sum(F.col("density") * F.col("share")).alias("density")
        )
    return cells.select("cell_lat", "cell_lon", "weight", "density", (F.col("density") / F.col("weight")).alias("smooth_pm2_5"))


def top_events(df: DataFrame, threshold: float = 50.0, n: int = 15) -> DataFrame:
    """The ``n`` highest readings with PM2.5 at or above ``threshold``, worst first.

    Ties break by site and run. Planned as a top-k (``TakeOrderedAndProject``):
    each partition keeps its own best ``n`` before one small merge.
    """
    if not 5 <= n <= 100:
        raise ValueError("n must be between 5 and 100")
    order = [F.col("pm2_5").desc(), F.col("name").asc(), F.col("latitude").asc(), F.col("longitude").asc(), F.col("snapshot_id").asc()]
    top = df.where(F.col("pm2_5") >= threshold).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "timestamp", "name", "latitude", "longitude", "snapshot_id", "pollution_source",
        round_half_even(F.col("pm2_5"), 2).alias("pm2_5"),
        "aqi_category",
        round_half_even(F.col("no2"), 2).alias("no2"),
        round_half_even(F.col("so2"), 2).alias("so2"),
    )


def site_daily_aqi(df: DataFrame) -> DataFrame:
    """Daily mean PM2.5 per site and date, converted to the AQI and its band."""
    g = df.where(F.col("pm2_5").isNotNull()).groupBy("name", "latitude", "longitude", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("pm2_5").alias("mean_pm2_5")
    )
    return g.withColumn("aqi", aqi_index(F.col("mean_pm2_5"))).withColumn("aqi_band", aqi_band(F.col("aqi"), None))


def source_descriptions(df: DataFrame, profiles: DataFrame, fallback: str = "Mixed/Other") -> DataFrame:
    """Profile of each source present; an unknown source takes the fallback profile."""
    fields = ["description", "key_indicators", "chemical_signature", "mitigation"]
    sources = df.where(F.col("pollution_source").isNotNull()).select("pollution_source").distinct()
    own = profiles.select(
        F.col("source").alias("pollution_source"), F.lit(True).alias("_hit"), *[F.col(f).alias(f"own_{f}") for f in fields]
    )
    fb = profiles.where(F.col("source") == fallback).select(
        F.col("source").alias("_fb"), *[F.col(f).alias(f"fb_{f}") for f in fields]
    )
    joined = sources.join(own, "pollution_source", "left").withColumn("_fb", F.lit(fallback))
    joined = joined.join(fb, "_fb", "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "pollution_source",
        *[F.when(matched, F.col(f"own_{f}")).otherwise(F.col(f"fb_{f}")).alias(f) for f in fields],
        (~matched).alias("fallback"),
    )
