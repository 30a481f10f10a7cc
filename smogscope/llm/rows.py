"""Stored intermediate tables and stable row addresses.

A table that two later steps must agree on is written under the shared
checkpoint folder first, so a lost executor cannot make them see other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.session import new_work_dir
from smogscope.sources.sinks import remove_own_folder

# Folders written inside the innermost ``passing_tables`` block, if any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint root and read back."""
    path = new_work_dir(df.sparkSession, label)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that :func:`stored` wrote inside the
    block. Results built from them must be written before."""
    written: list[str] = []
    outer = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in written:
            remove_own_folder(spark, path)


def hashed_sample(df: DataFrame, columns: list[str], size: int) -> DataFrame:
    """At most ``size`` rows, those whose hash of ``columns`` is smallest. Most
    others are left out before the sort, so few rows meet in its last task."""
    total = df.count()
    turn = F.xxhash64(*columns)
    if total > 2 * size:
        df = df.where(F.pmod(turn, F.lit(total)) < 2 * size)
    return df.orderBy(F.pmod(turn, F.lit(max(1, total))), turn, *columns).limit(size)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of addressed ``rows`` but those at the addresses ``dropped``."""
    return rows.join(dropped.select("at"), "at", "left_anti").select("doc.*")


def _one_row_each(docs: DataFrame) -> bool:
    """Whether each row is one row of a file: then only columns were chosen
    and rows filtered since the scan. An explode or union repeats addresses."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def addressed(docs: DataFrame, label: str) -> DataFrame:
    """Columns ``doc`` (all columns of ``docs`` as a struct, so no name can
    clash) and ``at`` (the row's file and position in it).

    A DataFrame whose rows are not those of files is stored first: they have
    no address of their own. Rows already addressed stay as they are.
    """
    if docs.columns == ["doc", "at"]:
        return docs
    at = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    rows = docs if _one_row_each(docs) else stored(docs, label)
    return rows.select(F.struct(*docs.columns).alias("doc"), at.alias("at"))
