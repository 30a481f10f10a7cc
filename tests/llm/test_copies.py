import hashlib
from collections import defaultdict

import pytest
import xxhash

from smogscope.llm.copies import drop_copies, find_copies
from smogscope.llm.simhash import drop_near_copies, find_near_copies


def largest(ids):
    return max((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_exact_copies_match_grouping_by_text(spark, docs, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = find_copies(docs).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc)
    assert len(found) == len(rows)
    for r in found:
        assert (r.keep_id, r.group_size) == (largest(groups[r.text_sha256]), len(groups[r.text_sha256]))
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(docs, rows, nothing):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({text or "" for _, text, *_ in rows})
    assert drop_copies(nothing).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs, rows):
    prints = {fp for fp in (plain_fingerprint(text) for _, text, *_ in rows)}
    component = {fp: {fp} for fp in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2 and component[a] is not component[b]:
                component[a] |= component[b]
                for member in component[b]:
                    component[member] = component[a]
    ids = defaultdict(set)
    for doc, text, *_ in rows:
        if doc is not None:
            ids[id(component[plain_fingerprint(text)])].add(doc)
    found = find_near_copies(docs).collect()
    assert len(found) == len(rows)
    wanted = defaultdict(list)
    for doc, text, *_ in rows:
        fp = plain_fingerprint(text)
        wanted[doc].append((fp, min(ids[id(component[fp])], default=None)))
    got = defaultdict(list)
    for r in found:
        got[r.doc_id].append((r.fp % (1 << 64), r.component_id))
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in wanted.items()}
    assert sum(r.kept for r in found) == len({id(c) for c in component.values()})


def test_near_copies_are_dropped_and_an_empty_table_stays_empty(docs, nothing):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id BETWEEN 1000 AND 1999").count() < 10
    assert drop_near_copies(nothing).count() == 0
