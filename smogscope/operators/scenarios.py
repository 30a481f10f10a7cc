"""Scenario tables: completion from presets, preset matching, season month,
validation and condition tags.

Scenarios are what-if inputs: 18 feature values and a season. Everything
here is a projection or a join to the preset table (plus one de-duplication by
``scenario_id``), so the same functions serve a batch table and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.config import DEFAULT_SEASON, FEATURE_DEFAULTS, FEATURE_RANGES, FEATURES, SEASON_MONTH, SEASON_MONTHS

SCENARIO_COLUMNS = ["scenario_id", "submitted_at", "preset", "season"] + FEATURES


def _clean(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def complete_scenarios(scenarios: DataFrame, presets: DataFrame) -> DataFrame:
    """Fill each missing (null or NaN) feature from the named preset, else the default.

    The preset name must match exactly. ``season``: the submitted text, else
    the preset's, else Summer. Out-of-range values are kept.
    """
    p = presets.select(
        F.col("preset").alias("_pname"), F.col("season").alias("_pseason"),
        *[F.col(f).alias(f"_p_{f}") for f in FEATURES],
    )
    joined = scenarios.join(p, scenarios["preset"] == p["_pname"], "left")
    return joined.select(
        "scenario_id", "submitted_at", "preset",
        F.coalesce(F.col("season"), F.col("_pseason"), F.lit(DEFAULT_SEASON)).alias("season"),
        *[
            F.coalesce(_clean(F.col(f)), F.col(f"_p_{f}"), F.lit(FEATURE_DEFAULTS[f])).alias(f)
            for f in FEATURES
        ],
    )


def build_scenarios(scenarios: DataFrame, presets: DataFrame) -> DataFrame:
    """One completed row per ``scenario_id`` (resubmitted copies count once)."""
    return complete_scenarios(scenarios.dropDuplicates(["scenario_id"]), presets)


def match_preset(scenarios: DataFrame, presets: DataFrame) -> DataFrame:
    """Name of the alphabetically first preset equal on all 18 features, else 'Custom'."""
    named = presets.groupBy(*FEATURES).agg(F.min("preset").alias("found"))
    return scenarios.join(named, FEATURES, "left").select("scenario_id", F.coalesce("found", F.lit("Custom")).alias("matched_preset"))


def season_month(scenarios: DataFrame) -> DataFrame:
    """Month replaced by the season's representative month (exact season names)."""
    m = F.create_map(*[x for s, v in SEASON_MONTH.items() for x in (F.lit(s), F.lit(float(v)))])
    return scenarios.select(
        "scenario_id", "season", F.col("month").alias("original_month"),
        F.coalesce(F.try_element_at(m, F.col("season")), F.col("month")).alias("month"),
    )


# Checks of scenario inputs: (anomalous feature, warning text, condition).
def _checks() -> list[tuple[str, str, Column]]:
    months = F.create_map(
        *[x for s, ms in SEASON_MONTHS.items() for x in (F.lit(s), F.array(*[F.lit(float(m)) for m in ms]))]
    )
    in_season = F.coalesce(F.array_contains(F.try_element_at(months, F.col("season")), F.col("month")), F.lit(False))
    return [
        ("temperature", "Temperature above 45 C is unusually high", F.col("temperature") > 45),
        ("wind_speed", "Wind above 20 m/s will disperse pollutants strongly", F.col("wind_speed") > 20),
        ("humidity", "Humidity below 10% may be a sensor fault", F.col("humidity") < 10),
        ("no2", "Check the road density: so much NO2 is rarely measured far from traffic", (F.col("no2") > 0.8) & (F.col("roads_count") < 0.2)),
        ("so2", "Check the industrial density: so much SO2 rarely comes from anything else", (F.col("so2") > 0.8) & (F.col("industrial_count") < 0.2)),
        ("month", "Month does not fall in the selected season", ~in_season),
    ]


def validation_columns() -> dict[str, Column]:
    checks = _checks()
    warnings = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(w)) for _, w, c in checks]))
    anomalies = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(a)) for a, _, c in checks]))
    return {
        "warnings": warnings,
        "anomalies": anomalies,
        "quality": F.when(F.size(anomalies) == 0, F.lit("Good")).otherwise(F.lit("With Notes")),
    }


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Warnings, anomalous features and a quality rating per scenario.

    Checks, in order: temperature > 45; wind_speed > 20; humidity < 10;
    no2 > 0.8 with roads_count < 0.2; so2 > 0.8 with industrial_count < 0.2;
    month outside the season's months (an unknown season has none).
    """
    v = validation_columns()
    return scenarios.select("scenario_id", *[c.alias(n) for n, c in v.items()])


def condition_tags(scenarios: DataFrame) -> DataFrame:
    """Words for the time and weather: night / rush hour, freezing / hot, humid / dry, calm / strong."""
    h = F.col("hour")
    return scenarios.select(
        "scenario_id",
        F.when((h <= 6) | (h >= 20), F.lit("night"))
        .when((h >= 7) & (h <= 9), F.lit("morning rush"))
        .when((h >= 17) & (h <= 19), F.lit("evening commute"))
        .alias("hour_tag"),
        F.when(F.col("temperature") < 0, F.lit("freezing")).when(F.col("temperature") > 30, F.lit("hot")).alias("temperature_tag"),
        F.when(F.col("humidity") > 80, F.lit("humid")).when(F.col("humidity") < 20, F.lit("dry")).alias("humidity_tag"),
        F.when(F.col("wind_speed") < 1, F.lit("calm")).when(F.col("wind_speed") > 10, F.lit("strong")).alias("wind_tag"),
    )


def normalised(feature: str) -> Column:
    lo, hi = FEATURE_RANGES[feature]
    return (F.col(feature) - F.lit(lo)) / F.lit(hi - lo)
