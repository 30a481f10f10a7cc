import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from smogscope.llm.language import fit_language, identify_language, normalised, train_language
from smogscope.llm.page_examples import MAIN, labelled_pages
from smogscope.llm.pages import Block, Extractor, extract_main_text, leaf_blocks, main_blocks, train_extractor
from smogscope.llm.quality import fit_svm, keep_good, score_quality, train_quality


def invented(count, seed):
    """Readable and noisy texts in two invented languages."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        letters = "aeiklmn" if i % 2 else "oöüstrz"
        words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        good = int(i % 3 > 0)
        rows.append((i, " ".join(words if good else [w + "!!" for w in words]), "ae" if i % 2 else "ou", good))
    return rows


def test_quality_of_held_out_documents(spark, nothing):
    df = spark.createDataFrame(invented(300, 1), "doc_id BIGINT, text STRING, lang STRING, label INT")
    model = train_quality(df.drop("label"), df.where("doc_id < 200").select("doc_id", "label"))
    test = df.where("doc_id >= 200").union(spark.createDataFrame([(999, None, None, 0), (998, "", None, 0)], df.schema))
    scored = {r.doc_id: r.score for r in score_quality(test, model).collect()}
    assert len(scored) == 102 and all(0 <= s <= 1 for s in scored.values()) and scored[999] == scored[998]
    right = [(scored[r.doc_id] >= 0.5) == (r.label == 1) for r in test.where("doc_id < 900").collect()]
    assert np.mean(right) > 0.97
    kept = keep_good(test, model)
    assert kept.columns == test.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scored.items() if s >= 0.5}
    assert score_quality(nothing, model).count() == 0 and keep_good(nothing, model).count() == 0


def test_quality_without_labels_of_both_classes(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id BIGINT, label INT")
    assert {r.score > 0.5 for r in score_quality(docs, train_quality(docs, labels)).collect()} == {True}


def test_language_of_held_out_documents(spark, nothing):
    df = spark.createDataFrame(invented(300, 2), "doc_id BIGINT, text STRING, lang STRING, label INT")
    model = train_language(df, F.col("doc_id") < 150)
    odd = spark.createDataFrame([(999, None, "ae", 0), (998, "12 !?", "ae", 0), (None, "aeaea", None, 0)], df.schema)
    found = {r.doc_id: r for r in identify_language(df.where("doc_id >= 150").union(odd), model).collect()}
    assert np.mean([found[i].lang_pred == ("ae" if i % 2 else "ou") for i in range(150, 300)]) > 0.97
    assert found[999].lang_pred == found[998].lang_pred == "und" and found[None].lang_pred == "ae"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert train_language(nothing, F.lit(True)) is None
    assert {r.lang_pred for r in identify_language(df, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rare = [(5000 + i, " ".join("wyxqj"[(i + k) % 5] + "yw" * (k % 3) + "xq" for k in range(30)), "wy", 0) for i in range(12)]
    df = spark.createDataFrame(invented(3000, 5) + rare, "doc_id BIGINT, text STRING, lang STRING, label INT")
    model = train_language(df, F.col("doc_id") < 5006, max_rows=60)
    assert model.languages == ["ae", "ou", "wy"]
    held_out = identify_language(df.where("doc_id >= 5006"), model).collect()
    assert [r.lang_pred for r in held_out] == ["wy"] * 6


def test_main_text_of_unseen_pages(spark):
    model = train_extractor()
    right = []
    for page in labelled_pages(100, seed=77):
        blocks = leaf_blocks(page)
        right.append(main_blocks(blocks, model) == [b.text for b in blocks if MAIN in b.text.lower()])
    assert np.mean(right) > 0.97
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A &amp; B</h1><p><b>First\n  line.<br><p>Second <i>li</i>ne &lt;3.</p></article><footer>&copy; someone</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "<<<>&#xZ; </p")], "page_id BIGINT, url STRING, html STRING")
    texts = {r.page_id: r.text for r in extract_main_text(pages, model).collect()}
    assert texts[1] == "A & B First line. Second line <3."
    assert texts[2] == texts[None] == ""
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_quality_fit_matches_projected_gradient():
    rng = np.random.default_rng(3)
    present = rng.random((40, 12)) < 0.4
    present[:, 0] = True
    labels = (present[:, 1] | (rng.random(40) < 0.2)).astype(int)
    model = fit_svm([np.flatnonzero(row) for row in present], labels, 12, rounds=3000)

    good, bad = (present[labels == k].sum(axis=0) + 1 for k in (1, 0))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    scaled = present * ratio
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    signed = np.column_stack([scaled, np.ones(40)]) * np.where(labels == 1, 1, -1)[:, None]
    products = signed @ signed.T
    limit = 0.5 / np.bincount(labels)[labels] * 40
    dual, step = np.zeros(40), 1 / np.linalg.eigvalsh(products)[-1]
    for _ in range(50_000):
        dual = np.clip(dual - step * (products @ dual - 1), 0, limit)
    weights = dual @ signed
    assert np.allclose(model.weights[0], weights[:-1] * ratio, atol=1e-3) and abs(model.bias - weights[-1]) < 1e-3


def test_language_with_all_texts_as_landmarks_is_the_full_kernel():
    rng = np.random.default_rng(4)
    rows = [np.unique(rng.integers(0, 1 << 14, rng.integers(3, 200))) for _ in range(60)]
    labels = ["ae" if i % 3 else "ou" for i in range(40)]
    model = fit_language(rows[:40], labels, landmarks=40, ridge=0.01)
    known, new = (np.concatenate([m.copy() for m in normalised(iter(part))]).astype(float) for part in (rows[:40], rows[40:]))
    target = np.array([[label == "ae", label == "ou"] for label in labels], dtype=float)
    full = new @ known.T @ np.linalg.solve(known @ known.T + 0.01 * 40 * np.eye(40), target)
    assert np.allclose(new @ model.landmarks.T @ model.weights, full, atol=1e-4)


def test_article_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for _ in range(30):
        model = Extractor({f: rng.normal(size=2) for f in "abcdef"}, rng.normal(size=(2, 2)))
        blocks = [Block(str(i), frozenset(f for f in "abcdefg" if rng.random() < 0.5)) for i in range(rng.integers(1, 8))]
        scores = model.scores(blocks)
        value = lambda labels: sum(scores[range(len(labels)), labels]) + sum(model.follow[a, b] for a, b in zip(labels, labels[1:]))
        best = max(product((0, 1), repeat=len(blocks)), key=value)
        assert main_blocks(blocks, model) == [b.text for b, label in zip(blocks, best) if label]
