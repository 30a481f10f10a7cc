"""Corpus jobs and the pipeline over small tables made up for the tests."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import pytest

import corpus_pipeline
from smogscope.llm import jobs
from smogscope.session import checkpoint_root

ITEM = "what is the tallest of all the old stone towers in the northern valley near the river"


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    """Documents with noisy ones, a benchmark passage and invented credentials."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = {i: (i, text, lang, source, n) for i, text, lang, source, n in rows if i is not None}
    for i in range(200, 260):
        documents[i] = (i, re.sub(" ", "!! ", documents[i - 200][1] or ""), "xx", "b", 1)
    documents[4000] = (4000, f"He asked {ITEM.upper()} again", "en", "a", 1)
    documents[4001] = (4001, f"é password = hunter2hunter2, AKIA{'Q7' * 8} {'0a' * 16}", "en", "a", 1)
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame(list(documents.values()), schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 200 <= i < 260), 0) for i in documents]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q2", ITEM), ("q1", ITEM), ("q3", None)], "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: row[1] or "" for i, row in documents.items()}


def by_id(df):
    found = df.collect()
    result = {r.doc_id: r for r in found}
    assert len(result) == len(found)
    return result


def held_out(doc_id, parts, rest):
    return zlib.crc32(str(doc_id).encode()) % parts == rest


def test_quality_and_language(spark, tables):
    folder, texts = tables
    quality, language = by_id(jobs.document_quality(spark, folder)), by_id(jobs.document_languages(spark, folder))
    assert set(quality) == set(language) == set(texts)
    for i, r in quality.items():
        assert (r.held_out, r.predicted) == (held_out(i, 3, 1), int(r.score >= 0.5))
        assert language[i].held_out == held_out(i, 4, 2)
    assert sum(quality[i].predicted == 0 for i in range(200, 260)) > 50


def test_copies_by_digest(spark, tables):
    folder, texts = tables
    largest = {text: max(i for i, t in texts.items() if t == text) for text in texts.values()}
    found = by_id(jobs.exact_copies(spark, folder))
    assert set(found) == set(texts)
    for i, r in found.items():
        assert (r.keep_id, r.kept, r.text_sha256) == (largest[texts[i]], largest[texts[i]] == i, hashlib.sha256(texts[i].encode()).hexdigest())
    near = by_id(jobs.near_copies(spark, folder))
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in near.values())
    assert near[3000].fingerprint == "0" * 16 and near[3000].component_id == min(i for i, t in texts.items() if not t.strip())


def test_contamination_and_secrets(spark, tables):
    folder, texts = tables
    found = by_id(jobs.benchmark_contamination(spark, folder))
    assert [i for i, r in found.items() if r.contaminated] == [4000]
    r = found[4000]
    assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (20, 17, 2, hashlib.sha256(b"q1,q2").hexdigest())
    assert found[3000].items_sha256 == hashlib.sha256(b"").hexdigest()
    secrets = by_id(jobs.document_secrets(spark, folder))
    text, r = texts[4001], secrets[4001]
    spans = [("assign", "password = hunter2hunter2"), ("access", "AKIA" + "Q7" * 8), ("hex", "0a" * 16)]
    base = ",".join(f"{kind}:{text.index(own)}:{text.index(own) + len(own)}" for kind, own in spans)
    assert (r.n_assign, r.n_access, r.n_hex) == (1, 1, 1) and r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert set(base.split(",")) <= set(r.spans.split(","))


def test_pipeline_keeps_clean_documents_once(spark, tables):
    folder, texts = tables
    shared = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    packed = corpus_pipeline.run(spark, folder)
    # Only the last stage's table is left of all that the run wrote.
    (written,) = set(os.listdir(shared)) - before
    assert os.listdir(f"{shared}/{written}") == ["pack"]
    left = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert 4000 not in left and sum(i in left for i in range(200, 260)) < 10
    kept = [texts[i] for i in left]
    assert len(kept) == len(set(kept))
    prints = [int(r.fingerprint, 16) for i, r in by_id(jobs.near_copies(spark, folder)).items() if i in left]
    assert min((a ^ b).bit_count() for a, b in combinations(prints, 2)) > 2
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
