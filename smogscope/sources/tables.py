"""Input tables with declared schemas.

Every table is read with its schema stated here rather than inferred, so a
changed or missing column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from smogscope.sources.sinks import CSV_ESCAPES, CSV_FORMAT

_FEATURE_DDL = ", ".join(
    f"{c} DOUBLE"
    for c in [
        "hour", "day_of_week", "month", "temperature", "humidity", "wind_speed",
        "roads_count", "industrial_count", "agriculture_count", "dumps_count",
        "co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2",
    ]
)

_RESPONSE_DDL = (
    "fetch_id BIGINT, snapshot_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "fetched_at TIMESTAMP, http_status INT, body STRING"
)

SCHEMAS = {
    "stations": "name STRING, latitude DOUBLE, longitude DOUBLE, district STRING, added_on DATE",
    "air_responses": _RESPONSE_DDL,
    "weather_responses": _RESPONSE_DDL,
    "map_responses": (
        "response_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, feature_query STRING, "
        "radius_m INT, fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    "air_long": (
        "name STRING, lat DOUBLE, lon DOUBLE, snapshot_id BIGINT, timestamp BIGINT, "
        "parameter STRING, value STRING"
    ),
    "weather_obs": (
        "name STRING, lat DOUBLE, lon DOUBLE, snapshot_id BIGINT, timestamp BIGINT, "
        "temperature DOUBLE, humidity DOUBLE, wind_speed DOUBLE"
    ),
    "land_use_counts": (
        "name STRING, latitude DOUBLE, longitude DOUBLE, roads_count BIGINT, industrial_count BIGINT, "
        "agriculture_count BIGINT, dumps_count BIGINT, surveyed_on DATE"
    ),
    "scenarios": (
        "scenario_id BIGINT, submitted_at TIMESTAMP, preset STRING, season STRING, " + _FEATURE_DDL
    ),
    "scenario_presets": "preset STRING, season STRING, " + _FEATURE_DDL + ", note STRING",
    "source_profiles": (
        "source STRING, description STRING, key_indicators ARRAY<STRING>, "
        "chemical_signature STRING, mitigation STRING"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    A missing table raises (Spark's path-not-found error): an absent input is
    an error, never an empty result.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file
    as a glob matching just that file (the source needs a folder or glob)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None, path: str | None = None
) -> DataFrame:
    """Read one input table as a stream of its files, in file (arrival) order."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path or table_path(tables_dir, name)))


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table, as ``write_csv_table`` writes it, with declared types.

    Columns are found by their header names, in any order; a missing one raises,
    as does a value that is not of its type.
    """
    raw = spark.read.options(**CSV_FORMAT).csv(path)

    def typed(name: str, kind: DataType) -> Column:
        value = F.col(f"`{name}`")
        if isinstance(kind, StringType):
            for held, written in reversed(CSV_ESCAPES):
                value = F.replace(value, F.lit(written), F.lit(held))
        return value.cast(kind).alias(name)

    return raw.select(*[typed(f.name, f.dataType) for f in StructType.fromDDL(schema)])
