"""Corpus jobs: each takes (spark, tables_dir), works on a whole table and
returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.llm.copies import find_copies
from smogscope.llm.decontaminate import find_contamination
from smogscope.llm.divergence import audit_sources
from smogscope.llm.language import identify_language, train_language
from smogscope.llm.licenses import scan_licenses
from smogscope.llm.packing import pack_documents
from smogscope.llm.pages import extract_main_text, train_extractor
from smogscope.llm.quality import QualityModel, score_quality, train_quality
from smogscope.llm.resampling import resample
from smogscope.llm.rows import read_corpus
from smogscope.llm.secrets import BASE_RULES, MORE_RULES, find_secrets
from smogscope.llm.simhash import find_near_copies
from smogscope.llm.tokens import read_vocabulary
from smogscope.llm.training_order import write_training_order
from smogscope.llm.urls import judge_urls, train_urls
from smogscope.session import new_work_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
ORDER_KEY = 20


def default_vocabulary() -> str:
    """The vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def fold(parts: int) -> Column:
    """A fixed share of documents by id, to hold out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """Learn quality from two thirds of the labelled documents."""
    labels = read_corpus(spark, tables_dir, "labels").where(fold(3) != 1)
    return train_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those never learned from."""
    docs = read_corpus(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays: the one of largest id."""
    return find_copies(read_corpus(spark, tables_dir, "documents"), keep_largest=True).drop("at")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"), default_vocabulary())


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return find_near_copies(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_corpus(spark, tables_dir, "pages"), train_extractor()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as spans of characters."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents"), BASE_RULES + MORE_RULES)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in a random but repeatable order."""
    return write_training_order(
        read_corpus(spark, tables_dir, "documents"), default_vocabulary(), new_work_dir(spark, "token-shards"), ORDER_KEY
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; ``held_out`` marks those never learned from."""
    docs = read_corpus(spark, tables_dir, "documents")
    named = identify_language(docs, train_language(docs, fold(4) != 2))
    return named.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return audit_sources(read_corpus(spark, tables_dir, "documents"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that they resemble the benchmark's texts."""
    return resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their addresses alone."""
    return judge_urls(read_corpus(spark, tables_dir, "pages"), train_urls())
