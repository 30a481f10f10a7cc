"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of every document is joined to the places
where license texts hold the same pair. Pairs of one copied notice lie on one
diagonal (document position minus notice position), or on neighbouring ones
where words were added or left out; each hit is a vote for its diagonal. Where
enough different pairs of a notice were hit, its words are then compared with the
document's in order, and only a notice that holds up counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.license_texts import NAMES, PASSAGES
from smogscope.llm.textbytes import ALPHANUMERIC, LOWER, chunks, find_words, range_hashes

# Phrases that count at every place where their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices that may be copied with small changes, but for the words in capitals.
NOTICES = PASSAGES | {
    "permission is hereby granted free of charge to any person obtaining a copy of THIS software": "mit",
    "released under the MIT license": "mit",
    "licensed under the APACHE license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the MOZILLA public license": "mpl",
    "licensed under cc by NC 4 0": "cc-by-nc",
    "licensed under cc by SA 4 0": "cc-by-sa",
}
GRAM_WORDS = 2
# Words added to or missing from a notice between two parts on neighbouring diagonals.
SHIFT = 3
# Share of a notice's word pairs that a span must hold.
MIN_SHARE = 0.7
# Stands for the document itself, so that documents without any hit are kept.
_DOCUMENT = -1


def word_grams(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per slice: hashes of its word pairs, and the words before each text. A
    text's last word has no pair; its entry is to be skipped."""
    for part, text in chunks(iter([batch]), column):
        data = LOWER[text.data]
        words = find_words(data, text.offsets, ALPHANUMERIC)
        hashes = range_hashes(data, words.start, words.end)
        pairs = hashes * np.uint64(0x9E3779B97F4A7C15) + np.r_[hashes[1:], np.zeros(min(1, len(hashes)), np.uint64)]
        yield part, pairs.view(np.int64), words.before


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, grams, before in word_grams(batch):
            # The document's own mark goes first, in place of the pair that ends its last word.
            count = np.diff(before)
            size = np.maximum(count, 1)
            offsets = np.concatenate([[0], np.cumsum(size)])
            values = np.empty(offsets[-1], dtype=np.int64)
            inner = np.ones(len(values), dtype=bool)
            inner[offsets[:-1]] = False
            paired = np.ones(len(grams), dtype=bool)
            paired[before[1:][count > 0] - 1] = False
            values[inner] = grams[paired]
            values[~inner] = _DOCUMENT
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(count), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                names=["row", "doc_id", "n_words", "grams"],
            )


def compare(hits: list[tuple[int, int]], pairs: int, needed: list[int]) -> list[tuple[int, int, float]]:
    """Spans (first word, end, share of word pairs held) where a document holds a
    notice of ``pairs`` word pairs, given every (word, place) with an equal pair.

    Pairs count in the notice's order and once each. A span is at most twice
    ``SHIFT`` words longer than the notice, and holds its words ``needed``.
    """
    longest = pairs + 1 + 2 * SHIFT
    hits = sorted(hits)
    # For every hit, the most pairs in order up to it, the first word (the later the better) and the places held.
    chains: list[tuple[int, int, tuple[int, ...]]] = []
    for i, (word, place) in enumerate(hits):
        best = (1, word, (place,))
        for j in range(i - 1, -1, -1):
            step, ahead = word - hits[j][0], place - hits[j][1]
            if step + GRAM_WORDS > longest:
                break
            held, start, places = chains[j]
            # Neighbouring pairs share a word; others share none, as each word stands for one place only.
            follows = step == ahead == 1 or min(step, ahead) >= GRAM_WORDS and abs(step - ahead) <= SHIFT
            if follows and word + GRAM_WORDS - start <= longest and (held + 1, start) > best[:2]:
                best = (held + 1, start, (*places, place))
        chains.append(best)
    whole = [
        (-held, start, word + GRAM_WORDS) for (word, _), (held, start, places) in zip(hits, chains)
        if held >= MIN_SHARE * pairs and all(at in places or at - 1 in places for at in needed)
    ]
    spans: list[tuple[int, int, float]] = []
    for held, start, end in sorted(whole):
        if all(end <= low or start >= high for low, high, _ in spans):
            spans.append((start, end, -held / pairs))
    return sorted(spans)


def _compared(diagonals, pairs, needed):
    if diagonals is None:
        return []
    return compare([(word, word - d.diagonal) for d in diagonals for word in d.words], pairs, needed)


def template_table(docs: DataFrame, phrases: dict[str, str], names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(gram, template, place, label, word pairs, phrase, exact, needed words) of every template."""
    rows = [(_DOCUMENT, *[None] * 7)]
    # A text in two lists stands in both.
    texts = [*phrases.items(), *names.items(), *notices.items()]
    ((_, grams, before),) = word_grams(pa.RecordBatch.from_pydict({"text": [text for text, _ in texts]}))
    for i, (text, label) in enumerate(texts):
        own = grams[before[i] : before[i + 1] - 1].tolist()
        needed = [at for at, word in enumerate(text.split()) if word.isupper()]
        rows += [(g, i, at, label, len(own), i < len(phrases), i < len(phrases) + len(names), needed) for at, g in enumerate(own)]
    return docs.sparkSession.createDataFrame(
        rows, "gram BIGINT, template INT, place INT, label STRING, pairs INT, phrase BOOLEAN, exact BOOLEAN, needed ARRAY<INT>"
    )


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """One row per document: its words, the places of the phrases (number,
    first and last), labels of phrases and of all finds, the spans found
    (first word, end, label, share) and the best share of a notice held.

    Names match whole, as phrases do, but only add labels and spans. All
    templates have two words at least. A null text has no words.
    Repeated rows and null ids are scanned like any other row.
    """
    grams = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _document_grams, "row BIGINT, doc_id BIGINT, n_words BIGINT, grams ARRAY<BIGINT>"
    )
    # The templates are fixed: some thousand rows.
    hits = grams.select("row", "doc_id", "n_words", F.posexplode("grams").alias("pos", "gram")).join(
        F.broadcast(template_table(docs, phrases, names, notices)), "gram"
    )
    key, template = ["row", "doc_id", "n_words"], ["template", "label", "pairs", "phrase", "exact", "needed"]
    word = F.col("pos") - 1
    diagonals = hits.groupBy(*key, *template, (word - F.col("place")).alias("diagonal")).agg(F.collect_list(word).alias("words"))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    fresh = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SHIFT)
    places = F.flatten(F.collect_list(F.transform("words", lambda w: w - F.col("diagonal"))))
    merged = (
        diagonals.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("fresh").over(in_order))
        .groupBy(*key, *template, "part")
        .agg(
            F.size(F.array_distinct(places)).alias("votes"), F.min(F.array_min("words")).alias("low"),
            F.collect_list(F.struct("diagonal", "words")).alias("diagonals"),
        )
    )
    # A phrase is whole: all its pairs lie on one diagonal. A notice is compared where enough of its places have a vote.
    whole = F.col("exact") & (F.col("votes") == F.col("pairs"))
    likely = ~F.col("exact") & (F.col("votes") >= MIN_SHARE * F.col("pairs"))
    span = F.struct(F.col("low").alias("low"), (F.col("low") + F.col("pairs") + 1).alias("end"), F.lit(1.0).alias("share"))
    spans_of = F.udf(_compared, "ARRAY<STRUCT<low: INT, end: INT, share: DOUBLE>>", useArrow=True)
    # All else goes before the comparison, but for the row that stands for the document.
    compared = merged.where(F.col("template").isNull() | whole | likely).withColumn("notices", spans_of(F.when(likely, F.col("diagonals")), "pairs", "needed")).withColumn(
        "found", F.when(whole, F.array(span)).otherwise(F.col("notices"))
    )
    found = F.size("found") > 0
    base = found & F.col("phrase")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    spans = F.transform("found", lambda s: F.struct(s["low"].alias("low"), s["end"].alias("end"), F.col("label"), s["share"].alias("share")))
    return compared.groupBy(*key).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("low"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("low"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.array_max(F.transform("found", lambda s: s["share"]))), F.lit(0.0)).alias("score"),
        F.array_sort(F.flatten(F.collect_list(spans))).alias("spans"),
    ).drop("row")
