"""Matches that equality can't find: by nearest time, and by place and similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.config import EARTH_RADIUS_M, SITE_KEY, WEATHER

MAX_GAP_SECONDS = 3 * 3600
DAY_SECONDS = 86400
MAX_METRES = 1000.0
MAX_EDITS = 2


def nearest_weather(air: DataFrame, weather: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Every air row with the weather measured nearest in time at its site, at
    most ``max_gap`` seconds before or after; ties go to the earlier time, then
    to the smaller fetch id. Without such weather the added columns are null.

    Both feeds are put in order of time per site and day, and each air row takes
    the last weather before it and the first after it. Weather near midnight is
    seen from both days, so a busy site is spread over its days.
    """
    length = max(DAY_SECONDS, max_gap)
    day = lambda seconds: F.floor(seconds / length)
    measured = F.struct(F.col("timestamp").alias("at"), F.col("fetch_id").alias("weather_fetch_id"), *WEATHER)
    # One measurement per site and time: the one of smallest fetch id.
    seen = weather.where("timestamp IS NOT NULL").groupBy(*SITE_KEY, "timestamp").agg(F.min_by(measured, "fetch_id").alias("weather"))
    near = F.sequence(day(F.col("timestamp") - max_gap), day(F.col("timestamp") + max_gap))
    rows = air.withColumn("air", F.struct(*air.columns)).withColumn("day", day(F.col("timestamp"))).select(*SITE_KEY, "timestamp", "day", "air")
    timed = rows.where("timestamp IS NOT NULL").unionByName(
        seen.withColumn("day", F.explode(near)), allowMissingColumns=True
    )
    # At equal times weather comes first, so that it counts as the last before.
    order = Window.partitionBy(*SITE_KEY, "day").orderBy("timestamp", F.col("air").isNotNull())
    before = F.last("weather", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("weather", True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = timed.select("air", "timestamp", before.alias("before"), after.alias("after")).where("air IS NOT NULL")
    gap = lambda side: F.abs(F.col(f"{side}.at") - F.col("timestamp"))
    nearest = F.when(F.col("before").isNull() | (gap("after") < gap("before")), F.col("after")).otherwise(F.col("before"))
    matched = found.withColumn("weather", nearest).select(
        "air", F.when(F.abs(F.col("weather.at") - F.col("timestamp")) <= max_gap, F.col("weather")).alias("weather")
    )
    untimed = rows.where("timestamp IS NULL").select("air")
    return matched.unionByName(untimed, allowMissingColumns=True).select(
        "air.*", "weather.weather_fetch_id", (F.col("weather.at") - F.col("air.timestamp")).alias("gap_seconds"), *[f"weather.{m}" for m in WEATHER]
    )


def _cube(latitude: Column, longitude: Column, side: float) -> list[Column]:
    """Number of the cube of ``side`` metres that holds a place, along each axis
    through the centre of the Earth. Needs no rule for poles or date line."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * (EARTH_RADIUS_M / side)) for axis in axes]


def _metres(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Great-circle distance between two (latitude, longitude) pairs of columns."""
    half = lambda one, other: F.pow(F.sin((F.radians(other) - F.radians(one)) / 2), 2)
    h = half(a[0], b[0]) + F.cos(F.radians(a[0])) * F.cos(F.radians(b[0])) * half(a[1], b[1])
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def match_sites(surveys: DataFrame, sites: DataFrame, max_metres: float = MAX_METRES, max_edits: int = MAX_EDITS) -> DataFrame:
    """``surveys`` (with ``survey_name``, ``survey_latitude`` and
    ``survey_longitude``) with the site each one belongs to, however it is spelt.

    A site qualifies within ``max_metres`` and ``max_edits`` inserted, deleted or
    replaced characters; case and spaces don't matter. The fewest edits win, then
    the shortest distance, then name, latitude and longitude. Only sites in
    neighbouring cubes are compared. Without a match the site is null.
    """
    plain = lambda name: F.lower(F.replace(name, F.lit(" "), F.lit("")))
    axes = ["x", "y", "z"]
    site_cubes = sites.select(*[F.col(c).alias(f"site_{c}") for c in SITE_KEY]).distinct().select(
        "*", plain("site_name").alias("site_plain"),
        *[c.alias(a) for c, a in zip(_cube(F.col("site_latitude"), F.col("site_longitude"), max_metres), axes)],
    )
    survey = ["survey_name", "survey_latitude", "survey_longitude"]
    looked = surveys.select(*survey).distinct().withColumn("survey_plain", plain("survey_name"))
    for cube, axis in zip(_cube(F.col("survey_latitude"), F.col("survey_longitude"), max_metres), axes):
        looked = looked.withColumn(axis, F.explode(F.sequence(cube - 1, cube + 1)))
    edits = F.levenshtein("survey_plain", "site_plain", max_edits)
    near = looked.join(site_cubes, axes).withColumn(
        "metres", _metres(("survey_latitude", "survey_longitude"), ("site_latitude", "site_longitude"))
    ).where(F.col("metres") <= max_metres).withColumn("edits", edits).where("edits >= 0")
    best = near.groupBy(*survey).agg(F.min(F.struct("edits", "metres", "site_name", "site_latitude", "site_longitude")).alias("site"))
    s, b = surveys.alias("s"), best.alias("b")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in survey]
    return s.join(b, same, "left").select("s.*", "b.site.site_name", "b.site.site_latitude", "b.site.site_longitude", "b.site.edits")
