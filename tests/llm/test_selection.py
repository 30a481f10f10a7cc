"""Source audit, importance resampling and URL filter against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from smogscope.llm.divergence import audit_sources, gallop
from smogscope.llm.resampling import checksums, resample
from smogscope.llm.urls import Rule, judge_urls, split_name, train_urls

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_audit(rows, min_documents, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = TERMS.findall(lower(text))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = set()
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {source: own for (name, source), own in counts.items() if name == lang}
        whole = sum(groups.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(own) for s, own in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            result |= {(lang, s, "pair", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)}
            result |= {(lang, s, "term", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(terms)[:top_terms], 1)}
    return result


def test_source_audit(spark, docs, rows, nothing):
    found = [tuple(r) for r in audit_sources(docs, min_documents=12, top_terms=20).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 12, 20)
    assert {r.value for r in audit_sources(docs, min_documents=10_000).collect()} == {0}
    assert audit_sources(nothing).count() == 0


def test_source_audit_of_many_sources(spark, rows):
    """More sources than meet in one task, with terms of their own."""
    spread = [(i, f"{text or ''} {'qx' * (i % 5 + 1)}", lang, f"s{i % 41}", 0) for i, (_, text, lang, _, _) in enumerate(rows)]
    found = {tuple(r) for r in audit_sources(spark.createDataFrame(spread, "doc_id BIGINT, text STRING, lang STRING, source STRING, n INT"), 5, 9).collect()}
    assert found == plain_audit(spread, 5, 9)


def test_galloping_search():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 50, 700):
        for _ in range(40):
            values = np.unique(rng.integers(0, 900, size))
            needles = np.unique(rng.integers(0, 1000, rng.integers(0, 60)))
            assert gallop(needles, values).tolist() == np.searchsorted(values, needles).tolist()


def test_checksums_equal_zlib():
    data = np.random.default_rng(5).integers(0, 256, 300_000, dtype=np.uint8)
    sizes = np.array([1, 3, 4, 5, 63, 64, 65, 67, 68, 127, 128, 129, 1000, 4097, 100_001])
    end = np.cumsum(sizes)
    expected = [zlib.crc32(data[e - s : e].tobytes()) for s, e in zip(sizes, end)]
    assert checksums(data, end - sizes, end).tolist() == expected


def plain_resample(rows, target, percent, buckets, run_words):
    def hashed(text):
        words = WORDS.findall(lower(text))
        runs = [" ".join(words[i : i + k]) for k in range(1, run_words + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus = Counter(b for row in rows for b in hashed(row[1])[1])
    wanted = Counter(b for row in target for b in hashed(row[1])[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    scored = []
    for doc_id, text, *_ in rows:
        words, own = hashed(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = order[: percent * len(order) // 100]
    return Counter([(*r[:4], i) for i, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in scored if r not in drawn])


def test_resampling(spark, docs, rows, nothing):
    target = rows[10:14]
    wanted = spark.createDataFrame([(r[0], r[1]) for r in target], "item_id BIGINT, text STRING")
    for run_words in (1, 3):
        found = Counter(tuple(r) for r in resample(docs, wanted, percent=30, buckets=500, run_words=run_words).collect())
        assert found == plain_resample(rows, target, 30, 500, run_words)
    assert {r.weight for r in resample(docs, wanted.where("text IS NULL"), buckets=1).collect()} == {0}
    assert resample(nothing, wanted).count() == 0


def test_urls(spark):
    urls = [
        "https://www.Example.org/es/12?x=/en/", "https://example.org/en/17", "http://example.org/en/27", "http://org/", "http://badexample.org/es/",
        "https://a.example.com/fr/1", "https://a.example.com/de/1#x", "https://example.com", "http://freebets.example.net/en/3", "http://cityoflibrary.net/",
        "http://m.casino-win.example.net", "https://x.net/online-casino/bonus", None, "", "no address", "://", "https://" + "win" * 40 + ".net/", "HTTP://Ünï.net/Ä?",
    ]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id INT, url STRING, score INT")
    found = {r.page_id: r for r in judge_urls(pages, train_urls()).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", "org/", "org/", "com/fr/", "com/de/", None]
    assert [found[i].verdict for i in range(18)] == [
        "block", "block", "allow", "allow", "allow", "allow", "block", "allow", "block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "allow",
    ]
    assert (found[0].host, found[0].path) == ("www.example.org", "/es/12")
    assert (found[17].host, found[17].path) == ("Ünï.net", "/Ä")
    assert {(found[i].host, found[i].path) for i in (12, 13, 14, 15)} == {("", "")}
    assert found[8].words[:2] == ["free", "bets"]
    assert judge_urls(pages.limit(0), train_urls()).count() == 0
    assert judge_urls(pages, train_urls(), [Rule("net", "/", "allow")]).where("rule = 'net/' AND verdict = 'allow'").count() == 5


def test_name_split_is_the_likeliest():
    """Every way to cut a short name is tried."""
    rng = np.random.default_rng(8)
    for _ in range(60):
        name = "abcdefgh"[: rng.integers(1, 9)]
        known = {(int(s), int(n)): -float(rng.random() * 9) for s, n in rng.integers(0, 6, (7, 2)) if n and s + n <= len(name)}

        def chance(words):
            at, total = 0, 0.0
            for w in words:
                total += known.get((at, len(w)), math.log(1e-3) - len(w) * math.log(27))
                at += len(w)
            return total

        cuts = lambda text: [[text]] + [[text[:i], *rest] for i in range(1, len(text)) for rest in cuts(text[i:])]
        assert math.isclose(chance(split_name(name, known)), max(map(chance, cuts(name))))
