"""Session settings and the shared work folder.

Stage outputs, model bundles and streaming checkpoints live under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). Jobs read that setting from the session and never fall back to a
machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from smogscope.sources.sinks import data_files, path_exists

# Optional session setting mixed into stage-output folder names; a new value
# makes jobs recompute every stage instead of reusing earlier outputs.
RUN_TAG_KEY = "smogscope.run.tag"

# Settings every job relies on: UTC calendar fields, adaptive re-planning of
# joins and skewed partitions, and partition coalescing after shuffles.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after coalescing, and of scan splits:
    # both sized to sit comfortably in an executor task's memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: writing stage outputs to a folder only
    one machine sees would lose them when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for stage outputs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, label: str, tables_dir: str) -> str:
    """The folder of a resumable job over one input folder: the same on every
    call, so a stream finds its checkpoint and a merge its table again. A new
    run tag starts afresh."""
    tag = spark.conf.get(RUN_TAG_KEY, "") or ""
    name = hashlib.sha1(f"{tables_dir.rstrip('/')}\n{tag}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{label}-{name}"


def stream_dir(spark: SparkSession, label: str, source: str, feeds: list[str]) -> str:
    """The folder of a stream that goes on where its last call stopped.

    A file source knows files by path and never reads one again. So the folder
    stays the same only while every file taken from ``feeds`` is still there
    unchanged; once one was replaced or removed, the stream starts afresh in a
    new folder. ``source`` describes all else that the results depend on.
    """
    base = job_dir(spark, label, source)
    files = set().union(*(data_files(spark, path) for path in feeds))
    turn, taken = 0, set()
    while path_exists(spark, f"{base}/{turn}/_inputs"):
        # One line per input file; the file source keeps the same list on the driver.
        taken = {r[0] for r in spark.read.text(f"{base}/{turn}/_inputs").collect()}
        if taken <= files:
            break
        turn, taken = turn + 1, set()
    # Noted before the stream starts, so that a stopped run leaves no file unnoted.
    if files - taken:
        new = spark.createDataFrame([(f,) for f in sorted(files - taken)], "value STRING")
        new.coalesce(1).write.mode("append").text(f"{base}/{turn}/_inputs")
    return f"{base}/{turn}"


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of the package's source, so stage outputs written by another
    version of the code are never reused. The corpus jobs share no stage."""
    h = hashlib.sha1()
    root = Path(__file__).parent
    for f in sorted(root.rglob("*")):
        if f.suffix == ".py" and f.is_file() and "llm" not in f.relative_to(root).parts:
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()[:12]


def stage_root(spark: SparkSession, label: str, parts: list[str]) -> str:
    """Folder for the stage outputs of one job over one input: named from the
    inputs' description, the code version and the optional run tag."""
    tag = spark.conf.get(RUN_TAG_KEY, "") or ""
    sig = "\n".join(parts + [code_fingerprint(), tag])
    return f"{checkpoint_root(spark)}/{label}-{hashlib.sha1(sig.encode()).hexdigest()[:16]}"
