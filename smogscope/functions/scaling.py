"""Min-max scaling of the model features.

The fitted scaler is a tiny table (one row per feature: position, feature,
min_value, max_value). Applying it inlines the values as literals so the
rescale stays inside one whole-stage-codegen projection with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.config import FEATURES

SCALER_SCHEMA = "position INT, feature STRING, min_value DOUBLE, max_value DOUBLE"


def fit_minmax(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Minimum and maximum of each feature over all rows, one row per feature.

    A single aggregation (partial per partition, then final) computes every
    range at once.
    """
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"{f}__min"), F.max(F.col(f).cast("double")).alias(f"{f}__max")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"{f}__min").alias("min_value"),
                F.col(f"{f}__max").alias("max_value"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(rows))


def scaler_ranges(scaler: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The fitted ranges as a dict; the scaler has one row per feature (bounded)."""
    return {r["feature"]: (r["min_value"], r["max_value"]) for r in scaler.collect()}


def scaled_column(name: str, lo: float | None, hi: float | None):
    """``(x - lo) / (hi - lo)``, or 0 for a constant feature; values are not clipped."""
    x = F.col(name).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def apply_minmax(df: DataFrame, ranges: dict[str, tuple], features: list[str] | None = None) -> DataFrame:
    """Rescale ``features`` (default: every feature in ``ranges``) with fitted ranges."""
    cols = features if features is not None else list(ranges)
    return df.withColumns({f: scaled_column(f, *ranges[f]) for f in cols})


def scaler_frame(spark: SparkSession, ranges: dict[str, tuple]) -> DataFrame:
    rows = [(i + 1, f, *ranges[f]) for i, f in enumerate(ranges)]
    return spark.createDataFrame(rows, SCALER_SCHEMA)
