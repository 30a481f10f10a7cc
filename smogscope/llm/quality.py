"""Text quality classifier: naive Bayes features under a linear support vector machine.

A document is the set of its byte n-grams. Each n-gram's indicator is scaled
by the log ratio of its smoothed document counts in the two classes, and a
linear model with hinge loss is fitted to the scaled indicators by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.rows import hashed_sample
from smogscope.llm.textbytes import GramPresence, Text, chunks, find_words, range_hashes

GRAM_SIZES = (3, 4)
GRAM_BITS = 18
# Labelled rows the classifier is fitted on, at most.
TRAINING_ROWS = 6000
TRAINING_ROUNDS = 12
# Buckets after those of the n-grams: how often a word repeats the one before it.
REPEAT_LEVELS = 8


class QualityModel(NamedTuple):
    """Weight of each n-gram bucket, and the weight every document starts from."""

    weights: np.ndarray
    bias: float


class _Features:
    """Buckets present in each text: n-grams, and the share of immediate word repeats."""

    def __init__(self):
        self._grams = GramPresence(GRAM_SIZES, GRAM_BITS)

    def __call__(self, text: Text) -> Iterator[np.ndarray]:
        solid = np.ones(256, dtype=bool)
        solid[[9, 10, 11, 12, 13, 32]] = False
        words = find_words(text.data, text.offsets, solid)
        hashes = range_hashes(text.data, words.start, words.end)
        same = np.zeros(len(hashes) + 1, dtype=np.int64)
        same[2:] = np.cumsum(hashes[1:] == hashes[:-1])
        for i, grams in enumerate(self._grams(text)):
            low, high = words.before[i], words.before[i + 1]
            share = (same[high] - same[min(low + 1, high)]) / max(1, high - low)
            level = min(REPEAT_LEVELS - 1, int(share * 2 * REPEAT_LEVELS))
            yield np.append(grams, (1 << GRAM_BITS) + level)


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = _Features()
    for part, text in chunks(batches, "text"):
        rows = [f.astype(np.int32) for f in features(text)]
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array(rows, pa.list_(pa.int32()))], names=["label", "grams"]
        )


def fit_svm(rows: list[np.ndarray], labels: np.ndarray, size: int, cost: float = 1.0, rounds: int = TRAINING_ROUNDS, seed: int = 5) -> QualityModel:
    """Fit the model to bucket sets and their labels (0 or 1).

    Each coordinate step solves one document's dual variable exactly; rows are
    visited in a new random order every round. The rarer class costs more, in
    proportion.
    """
    counts = np.ones((2, size))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.bincount(labels, minlength=2) / len(labels)
    limit = cost * 0.5 / share[labels]
    values = []
    for row in rows:
        scaled = ratio[row]
        values.append(scaled / max(1e-9, np.sqrt(scaled @ scaled)))
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            row, x = rows[i], values[i]
            gradient = sign[i] * (weights[row] @ x + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[row] += step * x
                bias += step
                dual[i] = new
    return QualityModel(np.stack([weights * ratio, ratio * ratio]), bias)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` rows of ``labels`` (doc_id, label 0 or 1).

    The rows are those whose hashed ids are smallest, so the same ones every
    time. Rows without id or label are left out; an id labelled twice takes
    its larger label. Without labels of both classes the model knows only the
    share of label 1.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = hashed_sample(known, ["doc_id"], max_rows)
    found = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
        .mapInArrow(_training_features, "label INT, grams ARRAY<INT>").toArrow()
    )
    size = (1 << GRAM_BITS) + REPEAT_LEVELS
    target = found["label"].to_numpy()
    if len(set(target)) < 2:
        share = (target.sum() + 1) / (len(target) + 2)
        return QualityModel(np.zeros((2, size)), float(np.log(share / (1 - share))))
    grams = found["grams"].combine_chunks()
    offsets = grams.offsets.to_numpy()
    flat = grams.values.to_numpy()
    return fit_svm([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], target, size)


def margins(model: QualityModel, text: Text, features) -> np.ndarray:
    """Signed distance of each text from the class border."""
    out = []
    for row in features(text):
        total, norm = model.weights[:, row].sum(axis=1)
        out.append(total / max(1e-9, np.sqrt(norm)) + model.bias)
    return np.array(out)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each document's id and quality score from 0 to 1, by its whole text.

    A null text is scored as an empty one; repeated rows and null ids are kept.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features()
        for part, text in chunks(batches, "text"):
            scores = 1 / (1 + np.exp(-np.clip(4 * margins(model, text, features), -500, 500)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id BIGINT, score DOUBLE")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without those that score below one half."""

    @F.arrow_udf("boolean")
    def good(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = _Features()
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            yield pa.array(np.concatenate([[], *[margins(model, text, features) for _, text in chunks(iter([batch]), "text")]]) >= 0)

    return docs.where(good("text"))
