"""Single documents and pages that are extreme, all made up for the tests."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from smogscope.llm import simhash, textbytes
from smogscope.llm.copies import drop_copies
from smogscope.llm.pages import extract_main_text, leaf_blocks, train_extractor
from smogscope.llm.secrets import BASE_RULES, find_secrets
from smogscope.llm.simhash import drop_near_copies
from smogscope.llm.textbytes import ALPHANUMERIC, Text, find_words
from smogscope.llm.tokens import TextEncoder
from tests.llm.test_tokens import tokenizer


@pytest.mark.parametrize("odd", ["<![foo bar]>", "<![endif-x]>", "<![ x ]>", "<![if x]>", "<![CDATA[ x ]]>", "<!x>"])
def test_unknown_sections_of_markup_are_skipped(odd):
    assert [b.text for b in leaf_blocks(f"<p>before {odd} after<p>next")] == ["before after", "next"]


def test_deeply_nested_pages_take_linear_time(spark):
    model = train_extractor()
    page = "<article>" + "<div><p>Some words here.</span>" * 100_000
    start = time.monotonic()
    found = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id BIGINT, url STRING, html STRING"), model).first()
    assert found.text.count("Some words here.") in (0, 100_000)
    assert time.monotonic() - start < 60


def test_long_white_space_has_the_ids_of_the_tokenizers_library(tokenizer, vocabulary):
    encoder = TextEncoder(vocabulary)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "a" + " " * 1_000_000 + "b.\t" + "\t  " * 400_000 + "\x1c7" + " " * 99_999 + "c"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode("x" * 1_000_000 + "." * 1_000_000 + "4" * 1_000_000))


def test_many_secrets_in_one_text(spark):
    text = " ".join(f"{i:032x}" for i in range(20_000)) + " token=abcdef"
    start = time.monotonic()
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING"), BASE_RULES).first()
    assert [(s.start, s.end) for s in found.spans[:-1]] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert found.spans[-1].kind == "assign"
    assert time.monotonic() - start < 30


def test_rows_made_from_one_file_row_are_told_apart(spark, scratch):
    spark.createDataFrame([(1, "x y"), (2, "x z"), (3, "y")], "doc_id BIGINT, text STRING").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    words = docs.select("doc_id", F.explode(F.split("text", " ")).alias("text"))
    for drop in (drop_copies, drop_near_copies):
        assert sorted(r.text for r in drop(words).collect()) == ["x", "y", "z"]
        assert drop(docs.union(docs)).count() == drop(docs.where("doc_id > 0").select("text", "doc_id")).count() == 3


def test_slices_of_long_texts_change_nothing(monkeypatch):
    rng = np.random.default_rng(4)
    data = rng.choice(np.frombuffer(b"abcdefghij  ", dtype=np.uint8), 40_000)
    data[5000:9000] = ord("x")
    text = Text(data, np.array([0, len(data)]))
    words = find_words(data, text.offsets, ALPHANUMERIC)
    start, end = words.start[:-2], words.end[2:]

    def views():
        grams = next(textbytes.GramPresence((2, 3), 12)(text))
        return [textbytes.range_hashes(data, *spans).tolist() for spans in ((words.start, words.end), (start, end))], sorted(grams.tolist())

    whole = views()
    monkeypatch.setattr(textbytes, "CHUNK_BYTES", 700)
    monkeypatch.setattr(textbytes.span_blocks, "__defaults__", (700,))
    assert views() == whole


def test_fingerprints_do_not_depend_on_blocks(rows, monkeypatch):
    """Shingles are hashed some at a time; plain counting over all of them gives the same bits."""
    texts = [text or "" for _, text, *_ in rows]

    def plain(text):
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text).split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    (_, text), = textbytes.chunks(iter([pa.RecordBatch.from_pydict({"text": texts})]), "text")
    expected = [plain(t) for t in texts]
    assert simhash.fingerprints(text).tolist() == expected
    monkeypatch.setattr(simhash, "SHINGLE_BLOCK", 7)
    assert simhash.fingerprints(text).tolist() == expected
