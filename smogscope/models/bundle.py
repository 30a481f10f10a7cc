"""Saving and loading model bundles.

A bundle folder holds the model (MLlib persistence), the class list and the
scaler as small Parquet tables, and a one-row description. Everything is
written by Spark, so the folder can live on the shared file system.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from smogscope.functions.scaling import scaler_frame, scaler_ranges
from smogscope.models.forest import load_forest
from smogscope.models.training import Boosted, Bundle, Ensemble
from smogscope.sources.sinks import is_complete, path_exists

# Bundle kinds tried when loading, best first.
LOAD_ORDER = ["enhanced", "ensemble", "standard"]


class BundleError(RuntimeError):
    """A bundle is missing a required part (class list or scaler)."""


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    m = bundle.model
    if isinstance(m, Ensemble):
        m.forest.write().overwrite().save(f"{path}/forest")
        parts = m.boosted.members
        for i, g in enumerate(parts):
            g.write().overwrite().save(f"{path}/boosted/{i}")
    elif isinstance(m, Boosted):
        for i, g in enumerate(m.members):
            g.write().overwrite().save(f"{path}/boosted/{i}")
    else:
        m.write().overwrite().save(f"{path}/forest")
    spark.createDataFrame(list(enumerate(bundle.classes)), "class_index INT, source STRING").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/classes")
    scaler_frame(spark, bundle.ranges).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    spark.createDataFrame(
        [(bundle.kind, len(bundle.classes), ",".join(bundle.features))], "kind STRING, n_classes INT, features STRING"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def _load_model(spark: SparkSession, kind: str, path: str, n_classes: int):
    if kind in ("ensemble", "boosted"):
        members = [GBTClassificationModel.load(f"{path}/boosted/{i}") for i in range(n_classes)]
        boosted = Boosted(members)
        if kind == "boosted":
            return boosted
        return Ensemble(load_forest(spark, f"{path}/forest"), boosted)
    return load_forest(spark, f"{path}/forest")


def load_bundle_at(spark: SparkSession, path: str) -> Bundle:
    """Load one bundle folder; a missing class list or scaler is an error."""
    if not is_complete(spark, f"{path}/classes"):
        raise BundleError(f"bundle at {path} has no class list")
    if not is_complete(spark, f"{path}/scaler"):
        raise BundleError(f"bundle at {path} has no scaler")
    meta = spark.read.parquet(f"{path}/meta").first()
    classes = [r["source"] for r in spark.read.parquet(f"{path}/classes").orderBy("class_index").collect()]
    ranges = scaler_ranges(spark.read.parquet(f"{path}/scaler").orderBy(F.col("position")))
    model = _load_model(spark, meta["kind"], path, len(classes))
    return Bundle(meta["kind"], model, classes, ranges, meta["features"].split(","))


def load_bundle(spark: SparkSession, root: str) -> Bundle:
    """The first usable bundle under ``root`` in the order enhanced, ensemble, standard."""
    for name in LOAD_ORDER:
        path = f"{root}/{name}"
        if is_complete(spark, f"{path}/meta"):
            return load_bundle_at(spark, path)
        if path_exists(spark, path):
            # A bundle folder without its description cannot be used; it must
            # still not hide a missing class list or scaler.
            if not is_complete(spark, f"{path}/classes") or not is_complete(spark, f"{path}/scaler"):
                raise BundleError(f"bundle at {path} is missing its class list or scaler")
    raise BundleError(f"no usable model bundle under {root}")
