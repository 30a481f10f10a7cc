"""Secrets in documents, found with a trigram index.

From each rule's pattern follow the trigrams that any match must contain. An
inverted index lists the documents of each such trigram; the postings are
intersected per rule, and only documents left over are searched with the
pattern itself. A rule whose pattern demands no trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from re import _constants as op
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.rows import addressed

# Ways to spell a pattern's fixed parts that are followed, at most.
MAX_SPELLINGS = 64
# Matches that one fold follows; each step of a fold copies what it has found.
FOLD = 256


class Rule(NamedTuple):
    """A pattern, the group that holds the secret and the characters it must
    have. ``screen`` is a quicker pattern that every text with such a secret
    matches."""

    kind: str
    pattern: str
    group: int
    min_length: int
    screen: str | None = None


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24, screen=r"[0-9a-f]{24}"),
]
MORE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; any match of ``pattern`` holds all of at
    least one set. Empty when some match needs no trigram."""
    # Each spelling: trigrams of the parts that ended, and the part being spelled.
    spellings = _spell(regex_parser.parse(pattern), {(frozenset(), "")})
    sets = {done | _trigrams(part) for done, part in spellings}
    least = {s for s in sets if not any(t < s for t in sets)}
    return [] if frozenset() in least else sorted(least, key=sorted)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _spell(tree, spellings: set) -> set:
    for kind, value in tree:
        options = None
        if kind is op.LITERAL:
            options = [chr(value)]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = [chr(v) for _, v in value]
        if options is not None and len(options) * len(spellings) <= MAX_SPELLINGS:
            spellings = {(done, part + c.lower()) for done, part in spellings for c in options}
            continue
        if kind is op.SUBPATTERN:
            spellings = _spell(value[3], spellings)
            continue
        branches = None
        if kind is op.BRANCH:
            branches = [_spell(branch, spellings) for branch in value[1]]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            branches = [spellings, _spell(value[2], spellings)]
        if branches is not None and sum(map(len, branches)) <= MAX_SPELLINGS:
            spellings = set().union(*branches)
        else:
            # Anything may stand here: the part before it ends.
            spellings = {(done | _trigrams(part), "") for done, part in spellings}
    return spellings


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, at) for each of the trigrams a document's text holds in any case."""
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("at", F.lower("doc.text").alias("low")).select("at", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(at, kinds): the rules whose trigram query each document satisfies."""
    terms = [
        (t, rule.kind, f"{rule.kind}{i}", len(terms))
        for rule in rules for i, terms in enumerate(trigram_query(rule.pattern)) for t in terms
    ]
    table = index.sparkSession.createDataFrame(terms, "trigram STRING, kind STRING, spelling STRING, terms INT")
    whole = (
        index.join(F.broadcast(table), "trigram").groupBy("at", "kind", "spelling", "terms").agg(F.count("*").alias("n"))
        .where("n = terms")
    )
    return whole.groupBy("at").agg(F.collect_set("kind").alias("kinds"))


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """(start, order, kind, end) of the rule's matches, in characters.

    Matches are leftmost and do not overlap; those with too short a secret
    are dropped afterwards, so they still use up their text.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def follow(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        enough = F.coalesce(F.length(x["secret"]) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(enough, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def fold(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), follow, lambda seen: seen["spans"])

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, x: total + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0)))

    def in_blocks(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(FOLD)), lambda first: F.slice(parts, first, FOLD))
        starts = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda seen, b: F.concat(F.array(seen[0] + length(b)), seen))
        place = lambda blocks: F.flatten(F.zip_with(blocks, F.reverse(F.slice(starts(blocks), 2, F.size(blocks))), fold))
        return once(blocks, place)

    return once(parts, in_blocks)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_secrets(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its id, address (``at``) and the spans of all
    rules' matches by start, then in the order of ``rules``.

    A null text is empty. Repeated rows and null ids are kept.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    rows = addressed(docs, "documents")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    unindexed = [
        F.when(text.rlike(rule.screen or rule.pattern), match_spans(text, rule, i)).otherwise(none)
        for i, rule in enumerate(rules) if not queries[rule.kind]
    ]
    indexed = [
        F.when(F.array_contains("kinds", rule.kind), match_spans(text, rule, i)).otherwise(none)
        for i, rule in enumerate(rules) if queries[rule.kind]
    ]
    everywhere = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "at", F.concat(none, *unindexed).alias("full"))
    if not indexed:
        return everywhere.select("doc_id", "at", F.array_sort("full").alias("spans"))
    trigrams = sorted({t for sets in queries.values() for s in sets for t in s})
    chosen = candidates(postings(rows, trigrams), rules)
    verified = rows.join(chosen, "at").select("at", F.concat(none, *indexed).alias("found"))
    return everywhere.join(verified, "at", "left").select(
        "doc_id", "at", F.array_sort(F.concat("full", F.coalesce("found", none))).alias("spans")
    )
