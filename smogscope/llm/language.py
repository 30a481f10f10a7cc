"""Language identification with a string kernel.

Two texts are as alike as the cosine of their sets of byte n-grams of several
sizes (the blended presence spectrum). Nyström features compare a text with a
few landmark texts only, and a kernel ridge regression on them gives one score
per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.llm.textbytes import LOWER, GramPresence, Text, chunks

GRAM_SIZES = (1, 2, 3)
GRAM_BITS = 14
# Labelled rows the model is fitted on, at most, and how many of them are landmarks.
TRAINING_ROWS = 2000
LANDMARKS = 200
RIDGE = 1e-5
UNDETERMINED = "und"
_BATCH = 256


class LanguageModel(NamedTuple):
    """Languages in order, the landmarks' normalised n-gram indicators
    (landmark x bucket) and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def normalised(present: Iterator[np.ndarray], bits: int = GRAM_BITS) -> Iterator[np.ndarray]:
    """Matrices of length-normalised n-gram indicators, some rows at a time."""
    rows = np.zeros((_BATCH, 1 << bits), dtype=np.float32)
    filled = 0
    for buckets in present:
        rows[filled, buckets] = 1 / np.sqrt(max(1, len(buckets)))
        filled += 1
        if filled == _BATCH:
            yield rows
            rows[:] = 0
            filled = 0
    if filled:
        yield rows[:filled]


def _present(text: Text, grams: GramPresence) -> Iterator[np.ndarray]:
    return grams(Text(LOWER[text.data], text.offsets))


def _training_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = GramPresence(GRAM_SIZES, GRAM_BITS)
    for part, text in chunks(batches, "text"):
        rows = [buckets.astype(np.int32) for buckets in _present(text, grams)]
        yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), pa.array(rows, pa.list_(pa.int32()))], names=["lang", "place", "grams"])


def fit_language(rows: list[np.ndarray], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on the n-gram buckets of
    labelled texts. The first texts are the landmarks, so they should hold every language."""
    languages = sorted(set(labels))
    x = np.concatenate([m.copy() for m in normalised(iter(rows))])
    chosen = x[: max(landmarks, len(languages))]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (x @ chosen.T) @ whiten
    target = np.array([[1.0 if label == language else 0.0 for language in languages] for label in labels])
    gram = features.T @ features + ridge * len(x) * np.eye(features.shape[1])
    return LanguageModel(languages, chosen, (whiten @ np.linalg.solve(gram, features.T @ target)).astype(np.float32))


def even_shares(counts: dict[str, int], size: int) -> dict[str, int]:
    """How many of ``size`` rows each language gives: equally many, but all of a
    language with fewer, and one at least."""
    shares, left = {}, size
    for done, (language, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        shares[language] = min(count, max(1, left // (len(counts) - done)))
        left -= shares[language]
    return shares


def train_language(docs: DataFrame, may_learn: Column, max_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about ``max_rows`` documents, evenly from every language, however
    rare it is. Texts that are null or without a letter teach nothing; None
    when no row is left."""
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = docs.sparkSession.createDataFrame(
        [(language, counts[language], share) for language, share in even_shares(counts, max_rows).items()], "lang STRING, total BIGINT, share INT"
    )
    # Most rows are left out before they are ranked, so few of a language meet in one task.
    turn = F.xxhash64("doc_id", "text")
    drawn = known.select("text", "lang", turn.alias("turn")).join(F.broadcast(shares), "lang").where(F.pmod("turn", "total") < 2 * F.col("share") + 20)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("turn", "total"), "turn"))
    # Only the n-grams' buckets reach the driver, not the texts.
    rows = drawn.withColumn("place", place).where(F.col("place") <= F.col("share")).select("text", "lang", "place").mapInArrow(
        _training_grams, "lang STRING, place INT, grams ARRAY<INT>"
    ).toArrow()
    # The first of every language, then the second, and so on.
    rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
    return fit_language([buckets.values.to_numpy() for buckets in rows["grams"]], rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Each document's id, most likely language and its score from 0 to 1.

    The whole text counts. A text that is null or has no letter is ``und``
    with score 0, as is every text when there was nothing to learn from.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = GramPresence(GRAM_SIZES, GRAM_BITS)
        for part, text in chunks(batches, "text"):
            if model is None:
                names, best = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
            else:
                scores = np.concatenate([(m @ model.landmarks.T) @ model.weights for m in normalised(_present(text, grams))])
                best = np.clip(scores.max(axis=1), 0, 1).astype(np.float64)
                lettered = part.column("lettered").to_pylist()
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(scores.argmax(axis=1), lettered)]
                best[[not ok for ok in lettered]] = 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(best)], names=["doc_id", "lang_pred", "score"]
            )

    return docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    ).mapInArrow(identify, "doc_id BIGINT, lang_pred STRING, score DOUBLE")
