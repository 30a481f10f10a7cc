"""Preparation of readings: join, resolve time, impute, fill, drop, deduplicate.

The wide pipeline joins each air row to the weather rows of the same site and
collection run, then to the site's land-use counts; it imputes the weather
medians over all joined rows before any row is dropped, so the medians also
see rows that are dropped later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.config import COUNTS, POLLUTANTS, SITE_KEY, WEATHER
from smogscope.functions.calendar import epoch_to_timestamp, time_features
from smogscope.operators.quantiles import exact_quantiles

READING_COLUMNS = (
    ["snapshot_id"] + SITE_KEY + POLLUTANTS + WEATHER + COUNTS
    + ["timestamp", "hour", "day_of_week", "month"]
)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_readings(air: DataFrame, weather: DataFrame, land_use: DataFrame) -> DataFrame:
    """Air rows joined to same-site, same-run weather rows, then the site's land use.

    Both joins are left joins with null-safe key equality; both epochs are
    kept as ``air_epoch`` and ``weather_epoch``.
    """
    a = air.select("snapshot_id", *SITE_KEY, F.col("timestamp").alias("air_epoch"), *POLLUTANTS).alias("a")
    w = weather.select(
        "snapshot_id", *SITE_KEY, F.col("timestamp").alias("weather_epoch"), *WEATHER
    ).alias("w")
    keys = ["snapshot_id"] + SITE_KEY
    aw = a.join(w, _null_safe_on(a, w, keys), "left").select(
        *[F.col(f"a.{k}") for k in keys],
        "a.air_epoch",
        *[F.col(f"a.{p}") for p in POLLUTANTS],
        "w.weather_epoch",
        *[F.col(f"w.{m}") for m in WEATHER],
    ).alias("aw")
    lu = land_use.select(*SITE_KEY, *COUNTS).alias("lu")
    return aw.join(lu, _null_safe_on(aw, lu, SITE_KEY), "left").select(
        *[F.col(f"aw.{c}") for c in keys + ["air_epoch"] + POLLUTANTS + ["weather_epoch"] + WEATHER],
        *[F.col(f"lu.{c}") for c in COUNTS],
    )


def resolve_time(df: DataFrame, fallback_on_invalid: bool = False) -> DataFrame:
    """``timestamp`` from the air epoch, else the weather epoch; drops both inputs.

    With ``fallback_on_invalid`` an air epoch that is not a valid time also
    falls back to the weather epoch (the long-format rule); otherwise the
    chosen epoch is converted and an invalid one gives null.
    """
    if fallback_on_invalid:
        ts = F.coalesce(epoch_to_timestamp(F.col("air_epoch")), epoch_to_timestamp(F.col("weather_epoch")))
    else:
        ts = epoch_to_timestamp(F.coalesce(F.col("air_epoch"), F.col("weather_epoch")))
    return df.withColumn("timestamp", ts).drop("air_epoch", "weather_epoch")


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (midpoint for even counts) of ``cols`` over non-null values."""
    return {c: median for c, (median,) in exact_quantiles(df, cols, [0.5]).items()}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate medians for very large inputs; each is an input value whose
    rank is within ``n / accuracy`` of the median rank."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with its given value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items()})


def fill_counts(df: DataFrame, cols: list[str] = COUNTS) -> DataFrame:
    """Missing land-use counts become 0."""
    return df.fillna(0, subset=cols)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in ``subset``)."""
    return df.dropna(how="any", subset=subset)


def deduplicate_runs(df: DataFrame, run_col: str = "snapshot_id") -> DataFrame:
    """Keep rows equal in every column but ``run_col`` once, with the smallest run.

    Grouping is a partial-then-final aggregation, so repeated readings collapse
    map-side before the shuffle.
    """
    others = [c for c in df.columns if c != run_col]
    return df.groupBy(*others).agg(F.min(run_col).alias(run_col))


def prepare_readings(air: DataFrame, weather: DataFrame, land_use: DataFrame) -> DataFrame:
    """Join, resolve time, impute weather medians and clean."""
    joined = resolve_time(join_readings(air, weather, land_use))
    return clean_readings(joined, exact_medians(joined, WEATHER))


def clean_readings(joined: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Joined rows imputed with the given weather medians: fill counts, drop
    incomplete rows, deduplicate and add calendar fields."""
    cleaned = drop_incomplete(fill_counts(impute(joined, medians)))
    return time_features(deduplicate_runs(cleaned)).select(*READING_COLUMNS)
