"""Collection and preparation jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.config import COUNTS, POLLUTANTS, WEATHER
from smogscope.operators.matching import match_sites, nearest_weather
from smogscope.operators.monitoring import feature_drift as drift
from smogscope.operators.monitoring import refetch_list as missing_fetches
from smogscope.operators.prepare import approx_medians, exact_medians
from smogscope.operators.prepare import prepare_readings as prepare
from smogscope.operators.spatial import FEATURE_COLUMNS
from smogscope.plans import batch as B
from smogscope.session import configure, new_work_dir
from smogscope.sources.tables import read_csv_table


def parse_air_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The air table: one row per successful fetch."""
    return B.air_table(B.Pipeline(spark, tables_dir))


def parse_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather table: one row per successful fetch."""
    return B.weather_table(B.Pipeline(spark, tables_dir))


def parse_map_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct map elements over all good map responses."""
    return B.map_elements_table(B.Pipeline(spark, tables_dir))


def assemble_map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways resolved to vertices and bounds, and tagged nodes."""
    return B.map_features_table(B.Pipeline(spark, tables_dir)).select(*FEATURE_COLUMNS)


def count_nearby_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The land-use table: feature counts in each site's search square."""
    return B.land_use_table(B.Pipeline(spark, tables_dir))


def collect_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run collection and report rows written and rejected per table."""
    return B.collect_observations(B.Pipeline(spark, tables_dir))


def prepare_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.readings_table(B.Pipeline(spark, tables_dir))


def weather_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the weather measures over all successful weather fetches."""
    w = B.weather_table(B.Pipeline(spark, tables_dir))
    m = exact_medians(w, WEATHER)
    return spark.createDataFrame(
        [tuple(m[c] for c in WEATHER)], ", ".join(f"{c}_median DOUBLE" for c in WEATHER)
    )


def approx_weather_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the weather measures, for very large inputs."""
    w = B.weather_table(B.Pipeline(spark, tables_dir))
    m = approx_medians(w, WEATHER)
    return spark.createDataFrame(
        [tuple(m[c] for c in WEATHER)], ", ".join(f"{c}_median DOUBLE" for c in WEATHER)
    )


def fit_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaler table: min and max of each of the 18 features."""
    return B.scaler_table(B.Pipeline(spark, tables_dir))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 features rescaled with the fitted scaler, written as the scaled table."""
    p = B.Pipeline(spark, tables_dir)
    B.scaler_table(p)
    if not p.done("scaled"):
        B.write_parquet(B.scaled_table(p), p.path("scaled"))
    return p.read("scaled")


def label_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = B.Pipeline(spark, tables_dir)
    out = B.split_table(p)
    for side in ("train", "test"):
        if not p.done(side):
            B.write_parquet(out.where(F.col("split") == side), p.path(side))
    return out


def label_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.label_counts(B.Pipeline(spark, tables_dir))


def build_dashboard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dashboard_table(B.Pipeline(spark, tables_dir))


def prepare_csv_readings(spark: SparkSession, air_path: str, weather_path: str, land_use_path: str) -> DataFrame:
    """The preparation stage on collected tables stored as CSV. A missing file
    or column is an error."""
    configure(spark)
    site = "name STRING, latitude DOUBLE, longitude DOUBLE, "
    doubles = lambda names: ", ".join(f"{c} DOUBLE" for c in names)
    air = read_csv_table(spark, air_path, f"snapshot_id BIGINT, {site}timestamp BIGINT, {doubles(POLLUTANTS)}")
    weather = read_csv_table(spark, weather_path, f"snapshot_id BIGINT, {site}timestamp BIGINT, {doubles(WEATHER)}")
    land_use = read_csv_table(spark, land_use_path, site + ", ".join(f"{c} BIGINT" for c in COUNTS))
    return prepare(air, weather, land_use)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses per input table and reason, for monitoring collection."""
    p = B.Pipeline(spark, tables_dir)
    B.collect_observations(p)
    parts = [
        p.read(f"quarantine/{name}").select(F.lit(table).alias("table_name"), "reject_reason")
        for name, table in [("air", "air_responses"), ("weather", "weather_responses"), ("map", "map_responses")]
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name", "reject_reason").agg(F.count(F.lit(1)).alias("responses"))


def match_weather_by_time(spark: SparkSession, tables_dir: str, max_gap_hours: float = 3) -> DataFrame:
    """Air readings with the weather measured nearest in time at their site, written as a table."""
    p = B.Pipeline(spark, tables_dir)
    out = new_work_dir(spark, "weather-by-time")
    B.write_parquet(nearest_weather(B.air_table(p), B.weather_table(p), int(max_gap_hours * 3600)), out)
    return spark.read.parquet(out)


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits whose air or weather fetch has to be repeated."""
    p = B.Pipeline(spark, tables_dir)
    return missing_fetches({"air": (p.table("air_responses"), B.air_table(p)), "weather": (p.table("weather_responses"), B.weather_table(p))})


def feature_drift(spark: SparkSession, tables_dir: str, reference_end: str = "2025-04-01") -> DataFrame:
    """How far each month's readings have moved from those before ``reference_end``."""
    return drift(B.readings_table(B.Pipeline(spark, tables_dir)), reference_end)


def match_survey_sites(spark: SparkSession, surveys: DataFrame, stations: DataFrame, review_dir: str | None = None) -> DataFrame:
    """Surveys with the monitoring site each belongs to; those without one are
    also written to a table for review."""
    out = new_work_dir(spark, "survey-sites")
    B.write_parquet(match_sites(surveys, stations), out)
    matched = spark.read.parquet(out)
    B.write_parquet(matched.where("site_name IS NULL"), review_dir or f"{out}-unmatched")
    return matched
