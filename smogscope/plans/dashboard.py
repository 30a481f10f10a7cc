"""Dashboard jobs: each reads the input folder, runs (or reuses) the batch
stages up to the dashboard table, and returns one aggregate of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogscope.operators import analytics as A
from smogscope.operators.augment import extend_history
from smogscope.operators.events import pollution_events as find_events
from smogscope.operators.summaries import read_summaries, refresh
from smogscope.plans.batch import Pipeline, dashboard_table
from smogscope.session import job_dir, new_work_dir
from smogscope.sources.sinks import write_csv, write_parquet
from smogscope.sources.tables import read_table


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard table: labelled readings with calendar and health category."""
    return dashboard_table(Pipeline(spark, tables_dir))


def filtered_readings(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    source: str | None = "Mixed/Other",
    start: str | None = "2025-03-01",
    end: str | None = "2025-05-31",
    category: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Rows matching the dashboard filters, exported as CSV with a header."""
    kept = A.filter_readings(dashboard(spark, tables_dir), site, source, start, end, category)
    out = export_dir or new_work_dir(spark, "filtered-readings")
    write_csv(kept, out)
    return kept


def recent_readings(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return A.filter_recent(dashboard(spark, tables_dir), days)


def pollution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.summary(dashboard(spark, tables_dir))


def data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coverage(dashboard(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_values(dashboard(spark, tables_dir))


def site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.site_stats(dashboard(spark, tables_dir))


def source_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_impact(dashboard(spark, tables_dir))


def source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distribution(dashboard(spark, tables_dir))


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_means(dashboard(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_profile(dashboard(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_profile(dashboard(spark, tables_dir))


def source_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_trend(dashboard(spark, tables_dir))


def source_site_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_site_matrix(dashboard(spark, tables_dir))


def season_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.season_source_mix(dashboard(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.describe_numeric(dashboard(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_describe_numeric(dashboard(spark, tables_dir))


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.map_center(dashboard(spark, tables_dir))


def heat_grid(spark: SparkSession, tables_dir: str, cell_deg: float = 0.25) -> DataFrame:
    return A.heat_grid(dashboard(spark, tables_dir), cell_deg)


def top_events(spark: SparkSession, tables_dir: str, threshold: float = 50.0, n: int = 15) -> DataFrame:
    return A.top_events(dashboard(spark, tables_dir), threshold, n)


def site_daily_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.site_daily_aqi(dashboard(spark, tables_dir))


def recent_site_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return A.site_stats(A.filter_recent(dashboard(spark, tables_dir), days))


def source_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_descriptions(dashboard(spark, tables_dir), read_table(spark, tables_dir, "source_profiles"))


def extended_history(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """121 dated, perturbed copies of each dashboard row, written as a table."""
    out = out_dir or new_work_dir(spark, "extended-history")
    write_parquet(extend_history(dashboard(spark, tables_dir), seed), out)
    return spark.read.parquet(out)


def pollution_events(spark: SparkSession, tables_dir: str, max_gap_hours: float = 24) -> DataFrame:
    """Each site's periods of unhealthy air and the source most often behind them."""
    return find_events(dashboard(spark, tables_dir), max_gap_hours)


def density_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth PM2.5 surface for the heat map."""
    return A.density_surface(dashboard(spark, tables_dir))


def refresh_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored daily summaries up to date and return them."""
    readings = dashboard(spark, tables_dir)
    target = job_dir(spark, "daily-summaries", tables_dir)
    refresh(spark, readings, target)
    return read_summaries(spark, readings, target)


# The tables behind the dashboard, each made from the selected readings alone.
PUBLISHED = {
    "pollution_summary": A.summary,
    "site_stats": A.site_stats,
    "source_impact": A.source_impact,
    "source_distribution": A.distribution,
    "daily_means": A.daily_means,
    "hourly_profile": A.hourly_profile,
    "weekday_profile": A.weekday_profile,
    "source_trend": A.source_trend,
    "source_site_matrix": A.source_site_matrix,
    "describe_numeric": A.describe_numeric,
    "map_center": A.map_center,
    "heat_grid": A.heat_grid,
    "top_events": A.top_events,
}


def publish_dashboard(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    source: str | None = None,
    start: str | None = "2025-03-01",
    end: str | None = "2025-05-31",
    category: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every dashboard table for one selection of readings and report their sizes.

    A later run into the same folder replaces the tables; a selection without
    readings writes nothing.
    """
    p = Pipeline(spark, tables_dir)
    out = out_dir or p.path("published")
    # Stored once, so that all tables are made from the same rows and none filters again.
    selected = new_work_dir(spark, "selected-readings")
    write_parquet(A.filter_readings(dashboard_table(p), site, source, start, end, category), selected)
    rows = spark.read.parquet(selected)
    sizes = []
    if not rows.isEmpty():
        for name, make in PUBLISHED.items():
            write_parquet(make(rows), f"{out}/{name}")
            sizes.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(sizes, "table_name STRING, rows_written BIGINT")
