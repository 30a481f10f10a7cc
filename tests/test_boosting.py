import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from smogscope.models import boosting
from smogscope.models import training as T
from smogscope.models.search import BINS, fit_trees


@pytest.fixture(scope="module")
def points():
    """Four features and three classes by limits on two of them, some labels wrong; invented for the test."""
    rng = np.random.default_rng(3)
    values = rng.random((2000, 4))
    label = np.where(values[:, 0] <= 0.23, 0, np.where(values[:, 1] <= 0.61, 1, 2))
    return values, np.where(rng.random(2000) < 0.05, rng.integers(0, 3, 2000), label)


@pytest.fixture(scope="module")
def rows(spark, points):
    data = [(Vectors.dense(v), float(c)) for v, c in zip(*points)]
    return spark.createDataFrame(data, [T.VECTOR, T.LABEL_IDX]).persist()


def test_one_job_splits_a_level_of_all_classes(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    T.fit_boosted(rows, 3, rounds=4, depth=3)
    few = jobs()
    T.fit_boosted(rows, 3, rounds=12, depth=3)
    assert (jobs() - few) - (few - before) <= 8 * 3 + 3


def test_trees_equal_those_of_one_task(spark, points):
    values, label = points
    bins = (values * BINS).astype(np.uint8)
    blocks = [boosting.Block(bins[i::5].T.copy(), label[i::5], np.zeros((3, 400), np.float32)) for i in range(5)]
    trees, _ = boosting.grow_boosted(spark.sparkContext.parallelize(blocks, 3).persist(), 3, 4, 4, 3, 0.3)
    for c, own in enumerate(trees):
        plain = fit_trees(bins.astype(np.int64), label == c, 4, 3, 0.3)
        assert (own.features == plain.features).all() and (own.cuts == plain.cuts).all()
        assert own.leaves == pytest.approx(plain.leaves, abs=1e-4)


def test_model_gives_the_sums_of_its_leaves_on_any_partitions(rows, points, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 0)
    monkeypatch.setattr(boosting, "PARTITION_ROWS", (200, 1_000_000))
    monkeypatch.setattr(boosting, "ROUNDS_KEPT", 3)
    scored = []
    for number in (1, 7):
        model = T.fit_boosted(rows.repartition(number), 3, rounds=8, depth=3)
        found = T.predict_indices(rows, model).orderBy(F.col(T.VECTOR).cast("string")).select("_probs", "_pred", T.LABEL_IDX).collect()
        scored.append(np.array([r["_probs"] for r in found]))
        assert np.mean([r["_pred"] == r[T.LABEL_IDX] for r in found]) > 0.93
        assert all(len(m.treeWeights) == 8 and m.treeWeights[:2] == [1.0, 0.3] for m in model.members)
    assert scored[0] == pytest.approx(scored[1], abs=1e-9)
    importances = T.importances(model, 4)
    assert importances[0] + importances[1] > 0.7 and sum(importances) == pytest.approx(1)


def test_few_rows_take_no_job_per_round(spark, rows):
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    T.fit_boosted(rows, 3, rounds=2, depth=2)
    few = jobs()
    T.fit_boosted(rows, 3, rounds=12, depth=2)
    assert jobs() - few == few - before


def test_tasks_grow_the_trees_that_sums_over_partitions_give(rows, monkeypatch):
    def known(task_rows):
        monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
        return [m.toDebugString.split("\n", 1)[1] for m in T.fit_boosted(rows.repartition(5), 3, rounds=6, depth=3).members]

    assert known(2000) == known(1999)
