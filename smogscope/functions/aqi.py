"""Air-quality indices and health categories as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Breakpoints (PM2.5 concentration, index value) of the piecewise-linear
# Indian national AQI for PM2.5; beyond the last, the slope 100/130 continues
# without a cap.
AQI_BREAKPOINTS = [(0.0, 0.0), (30.0, 50.0), (60.0, 100.0), (90.0, 200.0), (120.0, 300.0), (250.0, 400.0)]
INDEX_VALUES = [0.0, 50.0, 100.0, 200.0, 300.0, 400.0]
# Daily levels (ug/m3) of each regulated pollutant at which its index takes those values.
POLLUTANT_LEVELS = {
    "co": [0.0, 1000.0, 2000.0, 10000.0, 17000.0, 34000.0],
    "nh3": [0.0, 200.0, 400.0, 800.0, 1200.0, 1800.0],
    "no2": [0.0, 40.0, 80.0, 180.0, 280.0, 400.0],
    "o3": [0.0, 50.0, 100.0, 168.0, 208.0, 748.0],
    "pm10": [0.0, 50.0, 100.0, 250.0, 350.0, 430.0],
    "pm2_5": [0.0, 30.0, 60.0, 90.0, 120.0, 250.0],
    "so2": [0.0, 40.0, 80.0, 380.0, 800.0, 1600.0],
}

# Upper bounds (inclusive) of the AQI bands; above the last is Severe.
AQI_BANDS = [(50.0, "Good"), (100.0, "Satisfactory"), (200.0, "Moderate"), (300.0, "Poor"), (400.0, "Very Poor")]
AQI_TOP_BAND = "Severe"

# Upper bounds (inclusive) of the dashboard's PM2.5 health categories (ug/m3);
# above the last is Hazardous.
PM25_CATEGORIES = [
    (12.0, "Good"),
    (35.4, "Moderate"),
    (55.4, "Unhealthy for Sensitive Groups"),
    (150.4, "Unhealthy"),
    (250.4, "Very Unhealthy"),
]
PM25_TOP_CATEGORY = "Hazardous"
UNHEALTHY_CATEGORIES = ["Unhealthy", "Very Unhealthy", "Hazardous"]


def aqi_index(level: Column, points: list[tuple[float, float]] = AQI_BREAKPOINTS) -> Column:
    """Piecewise-linear index of a pollutant's level, PM2.5 by default; null stays null. Not rounded."""
    x = level
    expr = None
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        seg = F.lit(y0) + (x - F.lit(x0)) * F.lit((y1 - y0) / (x1 - x0))
        expr = F.when(x <= x1, seg) if expr is None else expr.when(x <= x1, seg)
    return expr.when(x.isNotNull(), F.lit(y1) + (x - F.lit(x1)) * F.lit((y1 - y0) / (x1 - x0)))


def aqi_band(aqi: Column, unknown: str | None = "Unknown") -> Column:
    """Band of an AQI value; null gives ``unknown``."""
    expr = F.when(aqi.isNull(), F.lit(unknown))
    for bound, name in AQI_BANDS:
        expr = expr.when(aqi <= bound, F.lit(name))
    return expr.otherwise(F.lit(AQI_TOP_BAND))


def pm25_category(pm2_5: Column) -> Column:
    """The dashboard's PM2.5 health category; a null reading has no category."""
    expr = F.when(pm2_5.isNull(), F.lit(None).cast("string"))
    for bound, name in PM25_CATEGORIES:
        expr = expr.when(pm2_5 <= bound, F.lit(name))
    return expr.otherwise(F.lit(PM25_TOP_CATEGORY))


def road_density(roads_count: Column) -> Column:
    """Roads per square kilometre of a 2 km-radius circle."""
    return roads_count / F.lit(3.141592653589793 * 4.0)
