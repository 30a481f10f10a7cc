"""Pollution events, published tables, local-time labels, CSV input and model comparison."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogscope.models import training as T
from smogscope.models.bundle import load_bundle_at
from smogscope.models.evaluation import mean_auc
from smogscope.models.search import fit_trees, fold_accuracies
from smogscope.operators.events import pollution_events
from smogscope.plans import attribution, batch, collection, dashboard, modeling
from smogscope.sources.sinks import write_csv_table
from smogscope.sources.tables import read_csv_table

START = datetime(2025, 3, 1, 20)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_events_of_known_readings(spark):
    def reading(name, hours, pm, source, category="Unhealthy"):
        return (name, 1.0, 2.0, START + hours * HOUR, pm, source, category)

    rows = [
        reading("a", 0, 60.0, "Industrial"), reading("a", 10, 90.0, "Vehicular"), reading("a", 10, 90.0, "Vehicular"),
        reading("a", 12, 10.0, "Natural/Low", "Good"), reading("a", 34, 90.0, "Industrial"),
        reading("a", 59, 70.0, None, "Hazardous"), reading("b", 1, 80.0, "Vehicular"), reading("b", 30, 5.0, "Vehicular", "Good"),
    ]
    df = spark.createDataFrame(
        rows, "name STRING, latitude DOUBLE, longitude DOUBLE, timestamp TIMESTAMP, pm2_5 DOUBLE, pollution_source STRING, aqi_category STRING"
    )
    got = [tuple(r)[0:1] + tuple(r)[3:] for r in pollution_events(df).orderBy("name", "started_at").collect()]
    assert got == [
        ("a", START, START + 34 * HOUR, 4, 82.5, 90.0, START + 10 * HOUR, "Industrial", 50.0),
        ("a", START + 59 * HOUR, START + 59 * HOUR, 1, 70.0, 70.0, START + 59 * HOUR, "Unknown", 0.0),
        ("b", START + HOUR, START + HOUR, 1, 80.0, 80.0, START + HOUR, "Vehicular", 100.0),
    ]
    assert pollution_events(df, max_gap_hours=5).count() == 5
    assert pollution_events(df.limit(0)).count() == 0


def test_mean_auc_equals_all_pairs(spark):
    rows = [("x", 0.9), ("x", 0.5), ("y", 0.5), ("y", 0.5001), ("y", 0.1), ("x", 0.1)]
    df = spark.createDataFrame(
        [(t, {"x": p, "y": 1 - p, "z": 0.0}) for t, p in rows], "pollution_source STRING, probabilities MAP<STRING, DOUBLE>"
    )
    xs, ys = ([p for t, p in rows if t == name] for name in "xy")
    pairs = [(a > b) + (a == b) / 2 for a in xs for b in ys]
    assert mean_auc(df) == pytest.approx(sum(pairs) / len(pairs))
    assert mean_auc(df.where("pollution_source = 'x'")) is None


def test_csv_keeps_every_value(spark, scratch):
    names = [' two  spaces ', 'a,"b"', "back\\slash\\n", "line\nbreak\r\n", "", None, "\\N", "Zürich", '"', "\\"]
    df = spark.createDataFrame([(n, 0.1 + i, 2**40 + i) for i, n in enumerate(names)] + [("x", None, None)], "name STRING, v DOUBLE, n BIGINT")
    write_csv_table(df.select("n", "name", "v"), f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t", "name STRING, v DOUBLE, n BIGINT")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception, match="missing"):
        read_csv_table(spark, f"{scratch}/t", "name STRING, missing DOUBLE").collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_table(spark, f"{scratch}/absent", "name STRING").collect()


def test_preparation_from_csv_equals_preparation(spark, tables, scratch):
    p = batch.Pipeline(spark, tables)
    for name, table in [("air", batch.air_table(p)), ("weather", batch.weather_table(p)), ("land", batch.land_use_table(p))]:
        write_csv_table(table, f"{scratch}/{name}")
    got = collection.prepare_csv_readings(spark, f"{scratch}/air", f"{scratch}/weather", f"{scratch}/land")
    want = batch.readings_table(p)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_local_time_changes_only_time_rules(spark, tables):
    assert attribution.local_time_attribution(spark, tables, "UTC").where("changed").isEmpty()
    rows = attribution.local_time_attribution(spark, tables)
    assert rows.count() == collection.prepare_readings(spark, tables).count()
    timed = ["Vehicular", "Agricultural Burning"]
    assert rows.where(F.col("changed") & ~F.col("utc_source").isin(timed) & ~F.col("local_source").isin(timed)).isEmpty()
    shift = F.unix_seconds(F.col("timestamp")) + 19800
    assert rows.where(F.col("local_hour") != F.floor(shift % 86400 / 3600)).isEmpty()


def test_published_tables_hold_the_selection(spark, tables, scratch):
    out = f"{scratch}/published"
    sizes = {r.table_name: r.rows_written for r in dashboard.publish_dashboard(spark, tables, out_dir=out).collect()}
    assert set(sizes) == set(dashboard.PUBLISHED) and sizes["weekday_profile"] == 7
    days = spark.read.parquet(f"{out}/daily_means").agg(F.min("date"), F.max("date")).first()
    assert str(days[0]) >= "2025-03-01" and str(days[1]) <= "2025-05-31"
    assert dashboard.publish_dashboard(spark, tables, site="nowhere", out_dir=f"{scratch}/none").count() == 0
    again = {r.table_name: r.rows_written for r in dashboard.publish_dashboard(spark, tables, out_dir=out).collect()}
    assert again == sizes


def test_searched_settings_score_like_plain_fits(spark, tables):
    """One setting of the search against a fit and a count per fold."""
    train = batch.training_frame(batch.Pipeline(spark, tables)).where("split = 'train'")
    classes = T.fit_classes(train)
    rows = T.encode(train, classes)
    found = fold_accuracies(rows, T.LABEL_IDX, len(classes), [2, 8], [2, 3], [0.1])
    assert set(found) == {(n, d, 0.1) for n in (2, 8) for d in (2, 3)}
    shares = []
    for fold in range(3):
        model = T.fit_boosted(T.assemble(rows.where(F.col("fold") != fold)), len(classes), 8, 3, 0.1)
        right = F.avg((F.col("_pred") == F.col(T.LABEL_IDX)).cast("double"))
        shares.append(T.predict_indices(T.assemble(rows.where(F.col("fold") == fold)), model).agg(right).first()[0])
    assert found[8, 3, 0.1] == pytest.approx(sum(shares) / 3, abs=0.04)


def test_first_tree_splits_where_the_error_falls_most():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 32, (50, 3))
    positive = (bins[:, 1] > 12) ^ (rng.random(50) < 0.1)
    label = np.where(positive, 1.0, -1.0)
    trees = fit_trees(bins, positive, 1, 1, 0.1)

    def error(feature, cut):
        sides = [label[bins[:, feature] <= cut], label[bins[:, feature] > cut]]
        return sum(((side - side.mean()) ** 2).sum() for side in sides if len(side))

    assert error(trees.features[0, 0], trees.cuts[0, 0]) == pytest.approx(min(error(f, c) for f in range(3) for c in range(32)))


def test_spatial_validation_counts_every_reading(spark, tables):
    quick = lambda vec, n: T.fit_forest(vec, num_trees=3, max_depth=4)
    rows = modeling.spatial_validation(spark, tables, block_degrees=0.5, parallelism=2, fit=quick).collect()
    assert sum(r.readings for r in rows) == batch.training_frame(batch.Pipeline(spark, tables)).count()
    assert {r.fold for r in rows} == set(range(1, min(5, len(rows)) + 1))
    assert all(0 <= r.correct <= r.readings and r.accuracy == r.correct / r.readings for r in rows)
    assert modeling.spatial_validation(spark, tables, block_degrees=1000.0).count() == 0


def test_selected_model_is_the_most_accurate(spark, tables):
    rows = {r.model: r for r in modeling.select_model(spark, tables).collect()}
    (best,) = [r for r in rows.values() if r.chosen]
    assert set(rows) == {"boosted", "ensemble", "weighted_forest"} and best.accuracy == max(r.accuracy for r in rows.values())
    p = batch.Pipeline(spark, tables)
    bundle = load_bundle_at(spark, p.path("models/production/standard"))
    test = batch.training_frame(p).where("split = 'test'")
    right = F.avg((F.col("predicted_source") == F.col("pollution_source")).cast("double"))
    assert T.predict(test, bundle, ["pollution_source"]).agg(right).first()[0] == pytest.approx(best.accuracy)


def test_ensemble_takes_boosted_trees_fitted_before(spark, tables, tmp_path, monkeypatch):
    done = batch.Pipeline(spark, tables)
    batch.split_rows(done)
    p = batch.Pipeline(spark, tables, str(tmp_path))
    for stage in ("split", "scaler"):
        done.read(stage).write.parquet(p.path(stage))
    quick = lambda vec, k: T.fit_boosted(vec, k, rounds=3, depth=2)
    modeling._train_and_save(p, modeling.BOOSTED_ROOT, "boosted", quick)
    monkeypatch.setattr(T, "fit_boosted", None)
    monkeypatch.setattr(T, "fit_forest", lambda vec, fit=T.fit_forest: fit(vec, num_trees=3, max_depth=4))
    modeling.ensure_trained(p)
    own, shared = (load_bundle_at(spark, p.path(path)).model for path in ("models/default/ensemble", f"{modeling.BOOSTED_ROOT}/standard"))
    trees = lambda boosted: [m.toDebugString.split("\n", 1)[1] for m in boosted.members]
    assert trees(own.boosted) == trees(shared)


def test_performance_falls_back_to_defaults(spark, tables):
    rows = {r.metric: r for r in modeling.model_performance(spark, tables, {"accuracy": 0.5, "Accuracy": 0.25}).collect()}
    assert rows["accuracy"].origin == "model" and rows["Accuracy"] == ("Accuracy", 0.25, "default")
    assert 0 <= rows["auc_roc"].value <= 1 and rows["training_samples"].value > 0
