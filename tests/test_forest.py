import random

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from smogscope.models import training as T
from smogscope.models.forest import fit_forest, load_forest


@pytest.fixture(scope="module")
def rows(spark):
    """Three classes by the limits of two of four features; invented for the test."""
    rng = random.Random(5)
    points = [[rng.random() for _ in range(4)] for _ in range(6000)]
    label = lambda p: 0.0 if p[0] <= 0.2317 else 1.0 if p[1] <= 0.6083 else 2.0
    data = [(Vectors.dense(p), label(p)) for p in points]
    return spark.createDataFrame(data, [T.VECTOR, T.LABEL_IDX]).repartition(4, T.LABEL_IDX, F.col(T.VECTOR).cast("string")).persist()


def accuracy(rows, model):
    right = (F.col("_pred") == F.col(T.LABEL_IDX)).cast("int")
    return T.predict_indices(rows, model).agg(F.avg(right)).first()[0]


def test_trees_follow_limits_and_do_not_grow_with_the_rows(rows):
    model = T.fit_forest(rows, num_trees=10)
    assert accuracy(rows, model) > 0.99
    # Coarse bins leave rows on both sides of a limit in one bin, and trees need many more nodes to tell them apart.
    assert model.totalNumNodes < 10 * 60


def test_nodes_too_large_for_a_task_are_split_by_counts(rows):
    whole = fit_forest(rows, T.VECTOR, T.LABEL_IDX, None, 8, 12, 7)
    parts = fit_forest(rows, T.VECTOR, T.LABEL_IDX, None, 8, 12, 7, task_rows=500)
    assert parts.totalNumNodes > 8 and max(tree.depth for tree in parts.trees) <= 12
    assert accuracy(rows, parts) == pytest.approx(accuracy(rows, whole), abs=0.01)
    # Both start from the same drawn rows, so the roots count the same.
    first = lambda model: [tree._call_java("rootNode").impurityStats().count() for tree in model.trees]
    assert first(parts) == first(whole)


def test_driver_holds_a_short_form_of_what_mllib_loads(spark, rows, scratch):
    model = T.fit_forest(rows, num_trees=10)
    assert sum(part.nbytes for tree in model.nodes for part in tree) <= 40 * model.totalNumNodes
    model.write().save(f"{scratch}/forest")
    mllib = RandomForestClassificationModel.load(f"{scratch}/forest").setFeaturesCol(T.VECTOR)
    assert mllib.totalNumNodes == model.totalNumNodes
    assert mllib.featureImportances.toArray() == pytest.approx(model.featureImportances.toArray())
    plain = vector_to_array(F.col("probability"))
    found = mllib.transform(T.predict_indices(rows, load_forest(spark, f"{scratch}/forest")))
    assert found.select(F.max(F.array_max(F.zip_with(plain, "_probs", lambda a, b: F.abs(a - b))))).first()[0] < 1e-12
