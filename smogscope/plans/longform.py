"""Long-format jobs: wide AQI table, correlations and site ranking.

The wide table is written once per input folder (same stage-reuse rule as
the batch pipeline) and read back by the jobs built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogscope.operators import longform as L
from smogscope.session import configure, stage_root
from smogscope.sources.sinks import file_signature, is_complete, stored_bytes, write_parquet
from smogscope.sources.tables import read_table, table_path

LONG_INPUTS = ["air_long", "weather_obs", "land_use_counts"]
# Stored input for each partition of the daily index, whose sums by hour take many times its room.
INDEX_BYTES = 2 << 20


def _root(spark: SparkSession, tables_dir: str) -> str:
    return stage_root(spark, "longform", [tables_dir] + [file_signature(spark, table_path(tables_dir, t)) for t in LONG_INPUTS])


def long_format_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per observation with pollutant means, AQI, band and road density."""
    configure(spark)
    out = f"{_root(spark, tables_dir)}/wide_aqi"
    if not is_complete(spark, out):
        wide = L.long_format_aqi(
            read_table(spark, tables_dir, "air_long"),
            read_table(spark, tables_dir, "weather_obs"),
            read_table(spark, tables_dir, "land_use_counts"),
        )
        write_parquet(wide, out)
    return spark.read.parquet(out)


def long_format_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.correlations(long_format_aqi(spark, tables_dir))


def site_aqi_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.site_aqi_ranking(long_format_aqi(spark, tables_dir))


def multi_pollutant_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index of every site from all regulated pollutants, written as a table."""
    configure(spark)
    out = f"{_root(spark, tables_dir)}/daily_index"
    if not is_complete(spark, out):
        size = stored_bytes(spark, table_path(tables_dir, "air_long"))
        write_parquet(L.daily_index(read_table(spark, tables_dir, "air_long"), max(8, size // INDEX_BYTES)), out)
    return spark.read.parquet(out)
