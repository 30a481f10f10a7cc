"""URL filter: rules first, then a judgement by the words of the address.

Site names run words together ("freebets"). They are split into the likeliest
words with a unigram model, and naive Bayes scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.url_examples import UNWANTED, WANTED

# Letters and everything beyond ASCII, in lower case.
NAME = r"[^\x00-\x60\x7B-\x7F]+"
# The longest part of a host name, and the longest word looked for in one.
LONGEST_NAME = 63
LONGEST_WORD = 20
# Log chance of an unknown word: one factor for the word, one for each letter.
UNKNOWN_WORD = math.log(1e-3)
UNKNOWN_LETTER = math.log(1 / 27)


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


class UrlModel(NamedTuple):
    """Log odds for an unwanted site: of each known word and before any word;
    and how often each word occurs in the examples."""

    weights: dict[str, float]
    prior: float
    words: Counter


def train_urls(unwanted: str = UNWANTED, wanted: str = WANTED) -> UrlModel:
    """Multinomial naive Bayes with add-one smoothing on names given one per line."""
    bad, good = (Counter(text.split()) for text in (unwanted, wanted))
    words = bad + good
    share = lambda counts, word: (counts[word] + 1) / (counts.total() + len(words))
    weights = {word: math.log(share(bad, word) / share(good, word)) for word in words}
    names = lambda text: len(text.strip().splitlines()) + 1
    return UrlModel(weights, math.log(names(unwanted) / names(wanted)), words)


def split_name(name: str, known: dict[tuple[int, int], float]) -> list[str]:
    """The likeliest words of a run of letters. ``known`` has the log chance of
    each known word by its start and length; ties go to fewer, longer words."""
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(end):
            size = end - start
            chance = best[start][0] + known.get((start, size), UNKNOWN_WORD + size * UNKNOWN_LETTER)
            if chance > best[end][0]:
                best[end] = (chance, start)
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; empty where there is no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = F.translate(part("://([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, part("://[^/?#]*([^?#]*)")


def matching_rule(rules: list[Rule]) -> Column:
    """The longest of a short list of rules that fits ``host`` and ``path``."""
    fits = lambda rule: F.concat(F.lit("."), "host").endswith("." + rule.host) & F.startswith("path", F.lit(rule.path))
    longest = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    none = F.lit(None).cast("struct<name:string,verdict:string>")
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in longest], none)


def name_scores(names: DataFrame, urls: DataFrame, model: UrlModel) -> DataFrame:
    """Words and score of each distinct ``name``. Words that the paths of
    ``urls`` keep apart teach, with the examples, which words names are made of."""
    seen = urls.select(F.explode(F.regexp_extract_all(F.lower("path"), F.lit(NAME), F.lit(0))).alias("word")).where(F.length("word") <= LONGEST_WORD)
    counted = seen.groupBy("word").agg(F.count("*").alias("n"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    examples = names.sparkSession.createDataFrame([(w, n / model.words.total()) for w, n in sorted(model.words.items())], "word STRING, share DOUBLE")
    # Paths and examples weigh the same, however many paths there are.
    known = counted.select("word", (F.col("n") / max(1, total)).alias("share")).union(examples).groupBy("word").agg((F.sum("share") / 2).alias("share"))
    start = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size")
    pieces = names.where(F.length("name") <= LONGEST_NAME).select("name", start).select("name", "start", size)
    found = pieces.withColumn("word", F.substring("name", F.col("start"), F.col("size"))).join(known, "word")
    parts = found.groupBy("name").agg(F.collect_list(F.struct("start", "size", "share")).alias("parts"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for name, parts in zip(batch.column("name").to_pylist(), batch.column("parts").to_pylist()):
                known = {(p["start"] - 1, p["size"]): math.log(p["share"]) for p in parts or ()}
                words.append(split_name(name, known) if known else [name])
            scores = [sum(model.weights.get(w, 0.0) for w in own) for own in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), pa.array(words, pa.list_(pa.string())), pa.array(scores, pa.float64())], names=["name", "words", "score"]
            )

    return names.join(parts, "name", "left").mapInArrow(split, "name STRING, words ARRAY<STRING>, score DOUBLE")


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[Rule] = RULES) -> DataFrame:
    """Every page's host, path, rule and verdict (``allow`` or ``block``), with
    the words of its host and the score behind the verdict.

    The longest rule that fits decides; without one, a positive score blocks. A
    url that is null or has no ``://`` has an empty host and path and is judged
    like an unknown name. Parts of a host over 63 characters are no names and
    stay whole. Rows with equal urls get equal verdicts; an empty table gives no row.
    """
    host, path = address(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Distinct first: a site with many pages is split once.
    hosts = urls.select("host").distinct().select("host", F.posexplode(F.regexp_extract_all("host", F.lit(NAME), F.lit(0))).alias("turn", "name"))
    scored = name_scores(hosts.select("name").distinct(), urls, model)
    by_host = hosts.join(scored, "name").groupBy("host").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("turn", "words"))), lambda s: s["words"])).alias("words"),
        F.sum("score").alias("host_score"),
    )
    weights = F.create_map(*[F.lit(x) for item in sorted(model.weights.items()) for x in item])
    path_words = F.regexp_extract_all(F.lower("path"), F.lit(NAME), F.lit(0))
    path_score = F.aggregate(path_words, F.lit(0.0), lambda total, w: total + F.coalesce(F.try_element_at(weights, w), F.lit(0.0)))
    score = F.lit(model.prior) + F.coalesce("host_score", F.lit(0.0)) + path_score
    judged = urls.join(by_host, "host", "left").withColumn("found", matching_rule(rules)).withColumn("score", score)
    return judged.select(
        "page_id", "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "words", "score",
    )
