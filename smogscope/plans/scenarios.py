"""Scenario jobs: completion, matching, validation, tags and live scoring.

Scenario tables are read from the input folder; scoring uses the default
bundle trained by the batch job over the same folder.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from smogscope.models import scoring as S
from smogscope.models.bundle import load_bundle
from smogscope.operators import scenarios as O
from smogscope.plans import batch as B
from smogscope.plans.modeling import DEFAULT_ROOT, ensure_trained
from smogscope.session import configure, new_work_dir
from smogscope.sources.sinks import file_signature, write_json_lines, write_parquet
from smogscope.sources.tables import read_table, table_path


def _built(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return O.build_scenarios(read_table(spark, tables_dir, "scenarios"), read_table(spark, tables_dir, "scenario_presets"))


def build_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built(spark, tables_dir)


def match_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.match_preset(_built(spark, tables_dir), read_table(spark, tables_dir, "scenario_presets"))


def season_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.season_month(_built(spark, tables_dir))


def validate_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.validate_scenarios(_built(spark, tables_dir))


def condition_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.condition_tags(_built(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str) -> tuple[B.Pipeline, DataFrame]:
    """Score the scenario table once per pipeline and state of the scenario and
    preset files, and keep the result."""
    p = B.Pipeline(spark, tables_dir)
    root = ensure_trained(p)
    files = [file_signature(spark, table_path(tables_dir, t)) for t in ("scenarios", "scenario_presets")]
    name = f"scenarios/scored-{hashlib.sha1('|'.join(files).encode()).hexdigest()[:16]}"
    with p.lock:
        if not p.done(name):
            bundle = load_bundle(spark, root)
            write_parquet(S.score_scenarios(_built(spark, tables_dir), bundle), p.path(name))
    return p, p.read(name)


def score_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)[1]


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, scored = _scored(spark, tables_dir)
    classes = load_bundle(spark, p.path(DEFAULT_ROOT)).classes
    return S.top_sources(scored, classes)


def decision_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = B.Pipeline(spark, tables_dir)
    ensure_trained(p)
    imp = {r["feature"]: r["importance"] for r in p.read(f"{DEFAULT_ROOT}/importance").collect()}
    return S.decision_factors(_built(spark, tables_dir), imp)


def scenario_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, scored = _scored(spark, tables_dir)
    bundle = load_bundle(spark, p.path(DEFAULT_ROOT))
    return S.sensitivity(_built(spark, tables_dir), bundle, scored)


def scenario_reports(spark: SparkSession, tables_dir: str, as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Nested JSON report per scenario, also written as JSON lines."""
    p, scored = _scored(spark, tables_dir)
    bundle = load_bundle(spark, p.path(DEFAULT_ROOT))
    stamp = as_of or datetime.now(timezone.utc).replace(microsecond=0).isoformat()
    rep = S.reports(scored, _built(spark, tables_dir), bundle, stamp)
    out = out_dir or new_work_dir(spark, "scenario-reports")
    write_parquet(rep, out)
    write_json_lines(spark.read.parquet(out), out + "-jsonl", "report")
    return spark.read.parquet(out)


