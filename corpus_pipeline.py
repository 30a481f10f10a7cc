"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all the documents its
predecessor kept and, but for the last, returns documents with the same
columns. Nulls, empty texts and repeated rows are treated as the operator of
each stage states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogscope.llm.copies import drop_copies
from smogscope.llm.decontaminate import drop_contaminated
from smogscope.llm.jobs import default_vocabulary, quality_model
from smogscope.llm.packing import pack_documents
from smogscope.llm.quality import keep_good
from smogscope.llm.rows import passing_tables, read_corpus
from smogscope.llm.simhash import drop_near_copies
from smogscope.session import new_work_dir
from smogscope.sources.sinks import remove_own_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, quality_model(spark, docs, tables_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by a benchmark."""
    return drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored
    under the shared checkpoint folder before the next one reads it, and deleted
    once the next one is complete; the last one stays."""
    docs = read_corpus(spark, tables_dir, "documents")
    folder, before = new_work_dir(spark, "corpus"), None
    for name, stage in STAGES:
        with passing_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_own_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
