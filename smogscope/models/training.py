"""Training of the source classifiers with MLlib.

Classes are the training labels in alphabetical order. Three models:

* a random forest (100 trees, seed 42, sqrt features per split, depth 30),
  optionally class-balanced with row weights ``n / (k * class size)``;
* multiclass boosted trees: MLlib's ``GBTClassificationModel`` is binary, so
  one model per class tells "this class or not" and the positive
  probabilities are normalised to sum to 1 (the models of all classes are
  grown by the same Spark jobs);
* the ensemble: a hard vote of the two (with two members any disagreement is
  a tie, won by the lower class index), reporting the mean of the members'
  probabilities.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.config import FEATURES, SEED, TARGET
from smogscope.models.boosting import fit_boosted_trees
from smogscope.models.forest import Forest
from smogscope.models.forest import fit_forest as grow_forest_model

LABEL_IDX = "_label_idx"
VECTOR = "_features"


class UnseenLabelError(ValueError):
    """A row carries a label the model was not trained on."""


@dataclass
class Boosted:
    """One binary boosted-tree model per class, in class order."""

    members: list[GBTClassificationModel]


@dataclass
class Ensemble:
    forest: Forest
    boosted: Boosted


@dataclass
class Bundle:
    """A fitted model with its class list and the scaler it expects."""

    kind: str  # "ensemble", "forest" or "boosted"
    model: object
    classes: list[str]
    ranges: dict[str, tuple]
    features: list[str] = field(default_factory=lambda: list(FEATURES))


def fit_classes(train: DataFrame, label: str = TARGET) -> list[str]:
    """Alphabetical list of the training labels (a handful; collected)."""
    return sorted(r[0] for r in train.select(label).distinct().collect() if r[0] is not None)


def encode(df: DataFrame, classes: list[str], label: str = TARGET, strict: bool = True) -> DataFrame:
    """Add the class index of ``label``; with ``strict`` an unseen label raises."""
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    out = df.withColumn(LABEL_IDX, idx.cast("double"))
    if strict:
        bad = out.where(F.col(LABEL_IDX) < 0).select(label).distinct().limit(5).collect()
        if bad:
            raise UnseenLabelError(f"labels not seen in training: {[r[0] for r in bad]}")
    return out


def assemble(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=VECTOR, handleInvalid="error").transform(df)


def forest_partitions(n_rows: int, rows_per_partition: int = 50_000) -> int:
    """Partitions for forest training. Rows are sampled per partition, so the
    number depends on the rows alone and the trees are the same on any cluster."""
    return max(8, math.ceil(n_rows / rows_per_partition))


def prepare_training(train: DataFrame, classes: list[str], weights: bool = False) -> DataFrame:
    """Encoded, assembled and persisted training rows."""
    df = assemble(encode(train, classes))
    if weights:
        n = df.count()
        k = len(classes)
        sizes = {r[0]: r[1] for r in df.groupBy(LABEL_IDX).count().collect()}
        w = F.create_map(*[x for c, s in sizes.items() for x in (F.lit(c), F.lit(n / (k * s)))])
        df = df.withColumn("_weight", F.element_at(w, F.col(LABEL_IDX)))
    n_rows = df.count()
    place = F.xxhash64(LABEL_IDX, *FEATURES)
    rows = df.withColumn("_place", place).repartition(forest_partitions(n_rows), "_place")
    return rows.sortWithinPartitions("_place", *FEATURES).select(VECTOR, LABEL_IDX, *(["_weight"] if weights else [])).persist()


def fit_forest(train_vec: DataFrame, weighted: bool = False, num_trees: int = 100, max_depth: int = 30, seed: int = SEED):
    return grow_forest_model(train_vec, VECTOR, LABEL_IDX, "_weight" if weighted else None, num_trees, max_depth, seed)


def fit_boosted(train_vec: DataFrame, n_classes: int, rounds: int = 100, depth: int = 6, step: float = 0.3) -> Boosted:
    """One binary boosted-tree model per class, all grown together."""
    return Boosted(fit_boosted_trees(train_vec, VECTOR, LABEL_IDX, n_classes, rounds, depth, step))


def fit_ensemble(
    train_vec: DataFrame, n_classes: int, rounds: int = 100, depth: int = 6, step: float = 0.3, boosted: Boosted | None = None
) -> Ensemble:
    """Fit the forest and the per-class boosted models concurrently (boosting
    leaves cores idle, which the forest's work fills). ``boosted`` is taken as it
    is if it was fitted to the same rows before."""
    if boosted:
        return Ensemble(fit_forest(train_vec), boosted)
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest = pool.submit(fit_forest, train_vec)
        boosted = pool.submit(fit_boosted, train_vec, n_classes, rounds, depth, step)
        return Ensemble(forest.result(), boosted.result())


def _argmax(probs: Column) -> Column:
    """Index of the largest probability; ties go to the lower index."""
    best = F.array_max(probs)
    return (F.array_position(probs, best) - 1).cast("int")


def _boosted_probs(df: DataFrame, boosted: Boosted, prefix: str) -> tuple[DataFrame, Column]:
    cols = []
    for i, m in enumerate(boosted.members):
        m = m.copy()
        m.setFeaturesCol(VECTOR)
        m.setProbabilityCol(f"{prefix}p{i}").setRawPredictionCol(f"{prefix}r{i}").setPredictionCol(f"{prefix}y{i}")
        df = m.transform(df)
        cols.append(vector_to_array(F.col(f"{prefix}p{i}"))[1])
    raw = F.array(*cols)
    total = F.aggregate(raw, F.lit(0.0), lambda a, b: a + b)
    probs = F.transform(raw, lambda p: F.when(total > 0, p / total).otherwise(F.lit(1.0 / len(cols))))
    return df, probs


def _cleanup(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def predict_indices(df: DataFrame, model) -> DataFrame:
    """Add ``_pred`` (class index) and ``_probs`` (array over classes) for an
    assembled DataFrame (``_features``)."""
    if isinstance(model, Boosted):
        df, probs = _boosted_probs(df, model, "_b_")
        df = df.withColumn("_probs", probs)
        df = df.withColumn("_pred", _argmax(F.col("_probs")))
        return _cleanup(df, "_b_")
    if isinstance(model, Forest):
        df = df.withColumn("_probs", model.probabilities(vector_to_array(VECTOR)))
        return df.withColumn("_pred", _argmax(F.col("_probs")))
    if isinstance(model, Ensemble):
        df = df.withColumn("_rf", model.forest.probabilities(vector_to_array(VECTOR)))
        df, gb_probs = _boosted_probs(df, model.boosted, "_b_")
        df = df.withColumn("_gb", gb_probs)
        df = df.withColumns(
            {
                # Hard vote of two members: agreement wins, a tie goes to the lower index.
                "_pred": F.least(_argmax(F.col("_rf")), _argmax(F.col("_gb"))),
                "_probs": F.zip_with("_rf", "_gb", lambda a, b: (a + b) / 2),
            }
        )
        return _cleanup(df.drop("_rf", "_gb"), "_b_")
    raise TypeError(f"unknown model {type(model)}")


def predict(df: DataFrame, bundle: Bundle, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted_source`` and ``probabilities`` (class -> probability).

    ``df`` must already hold the model's scaled features.
    """
    classes = F.array(*[F.lit(c) for c in bundle.classes])
    scored = predict_indices(assemble(df, bundle.features), bundle.model)
    return scored.select(
        *keep,
        F.element_at(classes, F.col("_pred") + 1).alias("predicted_source"),
        F.map_from_arrays(classes, F.col("_probs")).alias("probabilities"),
    )


def importances(model, n_features: int) -> list[float]:
    """Normalised impurity importances; averaged over members (and per-class models)."""

    def norm(v) -> list[float] | None:
        arr = [float(x) for x in v.toArray()] if v is not None else []
        if len(arr) < n_features:
            arr += [0.0] * (n_features - len(arr))
        s = sum(arr)
        return [x / s for x in arr] if s > 0 else None

    def mean(vectors: list[list[float] | None]) -> list[float] | None:
        good = [v for v in vectors if v is not None]
        if not good:
            return None
        return [sum(v[i] for v in good) / len(good) for i in range(n_features)]

    if isinstance(model, Boosted):
        out = mean([norm(m.featureImportances) for m in model.members])
    elif isinstance(model, Ensemble):
        out = mean([norm(model.forest.featureImportances), importances(model.boosted, n_features)])
    else:
        out = norm(model.featureImportances)
    return out if out is not None else [1.0 / n_features] * n_features
