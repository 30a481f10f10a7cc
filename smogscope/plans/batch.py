"""The batch attribution job: collect, prepare, scale, label and split.

Stage outputs live under one pipeline folder inside the shared checkpoint
root, named from the input folder and its files' sizes and times. A stage
whose output is complete is not run again, so a stopped job resumes where it
stopped, and jobs that need the same upstream stage share it.
"""

from __future__ import annotations

import functools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.config import FEATURES, RULE_SOURCES, SEED, TARGET, TEST_SHARE, WEATHER
from smogscope.functions.aqi import pm25_category
from smogscope.functions.calendar import calendar_attributes
from smogscope.functions.rules import label_source
from smogscope.functions.scaling import apply_minmax, fit_minmax, scaler_ranges
from smogscope.operators.prepare import READING_COLUMNS, clean_readings, exact_medians, join_readings, resolve_time
from smogscope.operators.spatial import assemble_features_with_vertices, count_nearby
from smogscope.operators.split import stratified_split
from smogscope.session import configure, stage_root
from smogscope.sources import responses as R
from smogscope.sources.sinks import file_signature, is_complete, stored_bytes, write_parquet
from smogscope.sources.tables import read_table, table_path

BATCH_INPUTS = ["air_responses", "weather_responses", "map_responses", "stations"]
# Shuffled rows take about so many times the room of the stored input.
EXPANSION = 4
PARTITION_BYTES = 128 << 20
IDENTITY = ["snapshot_id", "name", "latitude", "longitude", "timestamp"]


_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


class Pipeline:
    """Folder layout of one batch run over one input folder.

    Stages of one pipeline folder run one at a time within a process (a
    re-entrant lock per folder), so jobs started concurrently on the same
    input share a stage instead of writing it twice.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        configure(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        if root is None:
            parts = [tables_dir] + [file_signature(spark, table_path(tables_dir, t)) for t in BATCH_INPUTS]
            root = stage_root(spark, "attribution", parts)
        self.root = root.rstrip("/")
        # Adaptive execution merges small shuffle partitions but never adds any.
        size = sum(stored_bytes(spark, table_path(tables_dir, t)) for t in BATCH_INPUTS)
        least = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, size * EXPANSION // PARTITION_BYTES)
        )

    @property
    def lock(self) -> threading.RLock:
        with _LOCKS_GUARD:
            return _LOCKS.setdefault(self.root, threading.RLock())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)


def staged(fn):
    """Run a stage function holding its pipeline's lock."""

    @functools.wraps(fn)
    def run(p: Pipeline, *args, **kwargs):
        with p.lock:
            return fn(p, *args, **kwargs)

    return run


def _parse_stage(p: Pipeline, classified: DataFrame, name: str, keep_fetch_time: bool) -> DataFrame:
    """Write parsed responses once (every fetch with its reject reason), then
    derive the quarantine and the de-duplicated table from that, so bodies are
    parsed a single time."""
    parsed = f"parsed/{name}"
    if not p.done(parsed):
        write_parquet(classified, p.path(parsed))
    rows = p.read(parsed)
    write_parquet(R.rejected(rows), p.path(f"quarantine/{name}"))
    good = rows.where(F.col("reject_reason").isNull()).drop("reject_reason")
    if not keep_fetch_time:
        good = good.drop("fetched_at")
    return good.dropDuplicates(["fetch_id"])


@staged
def air_stage(p: Pipeline) -> None:
    """Parse air responses: the air table and the quarantine of rejected fetches."""
    if not p.done("air_fetched"):
        good = _parse_stage(p, R.classify_air(p.table("air_responses")), "air", keep_fetch_time=True)
        write_parquet(good, p.path("air_fetched"))


@staged
def weather_stage(p: Pipeline) -> None:
    """Parse weather responses: the weather table and its quarantine."""
    if not p.done("weather"):
        good = _parse_stage(p, R.classify_weather(p.table("weather_responses")), "weather", keep_fetch_time=False)
        write_parquet(good, p.path("weather"))


@staged
def map_stage(p: Pipeline) -> None:
    """Parse map responses, assemble features and count them near each site."""
    if not p.done("land_use"):
        responses = p.table("map_responses")
        write_parquet(R.rejected(R.classify_map(responses), "response_id"), p.path("quarantine/map"))
        write_parquet(R.parse_map_elements(responses), p.path("map_elements"))
        write_parquet(assemble_features_with_vertices(p.read("map_elements")), p.path("map_features"))
        write_parquet(count_nearby(p.table("stations"), p.read("map_features")), p.path("land_use"))


@staged
def collect_observations(p: Pipeline) -> DataFrame:
    """Parse stored air, weather and map responses into the air, weather and
    land-use tables; quarantine rejected responses with a reason; report rows
    written and rejected per table."""
    if not p.done("collect_report"):
        air_stage(p)
        weather_stage(p)
        map_stage(p)
        counts = [
            ("air", p.read("air_fetched").count(), p.read("quarantine/air").count()),
            ("weather", p.read("weather").count(), p.read("quarantine/weather").count()),
            ("land_use", p.read("land_use").count(), p.read("quarantine/map").count()),
        ]
        report = p.spark.createDataFrame(counts, "table_name STRING, rows_written BIGINT, rows_rejected BIGINT")
        write_parquet(report.coalesce(1), p.path("collect_report"))
    return p.read("collect_report")


def air_table(p: Pipeline) -> DataFrame:
    air_stage(p)
    return p.read("air_fetched").drop("fetched_at")


def weather_table(p: Pipeline) -> DataFrame:
    weather_stage(p)
    return p.read("weather")


def land_use_table(p: Pipeline) -> DataFrame:
    map_stage(p)
    return p.read("land_use")


def map_elements_table(p: Pipeline) -> DataFrame:
    map_stage(p)
    return p.read("map_elements")


def map_features_table(p: Pipeline) -> DataFrame:
    map_stage(p)
    return p.read("map_features")


@staged
def joined_table(p: Pipeline) -> DataFrame:
    """Air rows with their weather and land use, stored because both the
    medians and the readings are taken from them."""
    if not p.done("joined"):
        write_parquet(resolve_time(join_readings(air_table(p), weather_table(p), land_use_table(p))), p.path("joined"))
    return p.read("joined")


@staged
def weather_fill(p: Pipeline) -> dict[str, float | None]:
    """The weather medians that stand in for missing measures."""
    if not p.done("weather_fill"):
        medians = exact_medians(joined_table(p), WEATHER)
        row = p.spark.createDataFrame([tuple(medians[m] for m in WEATHER)], ", ".join(f"{m} DOUBLE" for m in WEATHER))
        write_parquet(row.coalesce(1), p.path("weather_fill"))
    return p.read("weather_fill").first().asDict()


@staged
def readings_table(p: Pipeline) -> DataFrame:
    """Preparation stage output: one clean reading per site, run and time."""
    if not p.done("readings"):
        write_parquet(clean_readings(joined_table(p), weather_fill(p)), p.path("readings"))
    return p.read("readings")


@staged
def scaler_table(p: Pipeline) -> DataFrame:
    """The fitted scaler: min and max of each of the 18 features over all readings."""
    if not p.done("scaler"):
        write_parquet(fit_minmax(readings_table(p)).coalesce(1), p.path("scaler"))
    return p.read("scaler")


@staged
def labeled_table(p: Pipeline) -> DataFrame:
    """Readings with raw and scaled features side by side and the rule label.

    Keeping both forms on one row lets the dashboard take labels without
    joining back to the readings.
    """
    if not p.done("labeled"):
        readings = readings_table(p)
        ranges = scaler_ranges(scaler_table(p))
        scaled = readings.select(
            *readings.columns, *[F.col(f).alias(f"scaled_{f}") for f in FEATURES]
        )
        scaled = apply_minmax(scaled, {f"scaled_{f}": ranges[f] for f in FEATURES})
        # The rules test scaled pollutants and counts; hour and month are the
        # reading's clock and calendar values.
        labeled = scaled.withColumn(TARGET, label_source(prefix="scaled_", hour_col="hour", month_col="month"))
        write_parquet(labeled, p.path("labeled"))
    return p.read("labeled")


@staged
def split_rows(p: Pipeline) -> DataFrame:
    """Labelled readings with their train/test split and the fold of each
    train row; raises when the classes cannot be split."""
    if not p.done("split"):
        split = stratified_split(labeled_table(p), TARGET, IDENTITY + FEATURES, TEST_SHARE, SEED)
        write_parquet(split, p.path("split"))
    return p.read("split")


def scaled_table(p: Pipeline) -> DataFrame:
    """Identity columns and the 18 features rescaled to 0..1."""
    lab = labeled_table(p)
    return lab.select(*IDENTITY, *[F.col(f"scaled_{f}").alias(f) for f in FEATURES])


def split_table(p: Pipeline) -> DataFrame:
    """Scaled rows with their rule label and split."""
    lab = split_rows(p)
    return lab.select(*IDENTITY, *[F.col(f"scaled_{f}").alias(f) for f in FEATURES], TARGET, "split")


def training_frame(p: Pipeline) -> DataFrame:
    """Scaled features, label, split and fold, for model fitting."""
    lab = split_rows(p)
    return lab.select(*IDENTITY, *[F.col(f"scaled_{f}").alias(f) for f in FEATURES], TARGET, "split", "fold")


DASHBOARD_COLUMNS = READING_COLUMNS + [TARGET, "date", "day_name", "weekend", "season", "aqi_category"]


@staged
def dashboard_table(p: Pipeline) -> DataFrame:
    """Readings with their rule label, calendar attributes and PM2.5 category.

    Stored partitioned by date (few files per date), so the dashboard's date
    filters read only the dates they keep.
    """
    if not p.done("dashboard"):
        lab = labeled_table(p)
        dash = calendar_attributes(lab.select(*READING_COLUMNS, TARGET)).withColumn(
            "aqi_category", pm25_category(F.col("pm2_5"))
        )
        write_parquet(dash.hint("rebalance", "date"), p.path("dashboard"), partition_by=["date"])
    stored = p.read("dashboard")
    return stored.select(*[F.col(c).cast("date") if c == "date" else F.col(c) for c in DASHBOARD_COLUMNS])


def label_counts(p: Pipeline) -> DataFrame:
    """Rows per label under raw-calendar and scaled-calendar rules, zeros included."""
    by_scaled = label_source(prefix="scaled_", hour_col="scaled_hour", month_col="scaled_month")
    pairs = labeled_table(p).groupBy(F.col(TARGET).alias("raw"), by_scaled.alias("scaled")).count()
    # One row per pair of labels: summing them again for each label costs nothing.
    labels = p.spark.createDataFrame([(s,) for s in RULE_SOURCES], f"{TARGET} STRING")
    for side in ("raw", "scaled"):
        sizes = pairs.groupBy(F.col(side).alias(TARGET)).agg(F.sum("count").alias(f"{side}_calendar_count"))
        labels = labels.join(sizes, TARGET, "left")
    return labels.fillna(0)
