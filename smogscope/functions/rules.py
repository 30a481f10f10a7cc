"""Rule labels of the likely pollution source.

Pollutants and counts are tested on their scaled (0..1) values; comparisons
are strict and the first matching rule wins. By default hour and month are
the reading's clock and calendar values; ``hour_col``/``month_col`` may point
at the scaled values instead, which reproduces the variant of the rules that
tests scaled hour and month (and so never yields Vehicular or Agricultural
Burning).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours and burning months the rules test (inclusive lists).
RUSH_HOURS = [7, 8, 9, 10, 17, 18, 19, 20]
BURNING_MONTHS = [3, 4, 5, 10, 11]


def _scaled(name: str) -> Column:
    # An absent pollutant counts as 0.
    return F.coalesce(F.col(name), F.lit(0.0))


def label_source(prefix: str = "", hour_col: str = "hour", month_col: str = "month") -> Column:
    """Ordered rules over scaled columns named ``prefix + feature``."""
    so2, no2, pm25 = _scaled(prefix + "so2"), _scaled(prefix + "no2"), _scaled(prefix + "pm2_5")
    hour, month = F.col(hour_col), F.col(month_col)
    ind, roads, agri = F.col(prefix + "industrial_count"), F.col(prefix + "roads_count"), F.col(prefix + "agriculture_count")
    return (
        F.when((so2 > 0.6) & (ind > 0.5), F.lit("Industrial"))
        .when((no2 > 0.6) & hour.isin(*RUSH_HOURS) & (roads > 0.5), F.lit("Vehicular"))
        .when(
            (pm25 > 0.5) & month.isin(*BURNING_MONTHS) & (agri > 0.5),
            F.lit("Agricultural Burning"),
        )
        .when((pm25 < 0.2) & (no2 < 0.2) & (so2 < 0.2), F.lit("Natural/Low"))
        .otherwise(F.lit("Mixed/Other"))
    )
