import pytest

from smogscope.config import FEATURES
from smogscope.functions.scaling import fit_minmax, scaler_ranges
from smogscope.models import training as T
from smogscope.models.bundle import BundleError, load_bundle, load_bundle_at, save_bundle
from smogscope.models.evaluation import classification_report, confusion_matrix
from smogscope.operators import scenarios as O

SCEN = "scenario_id BIGINT, submitted_at TIMESTAMP, preset STRING, season STRING, " + ", ".join(f"{f} DOUBLE" for f in FEATURES)
PRESET = "preset STRING, season STRING, " + ", ".join(f"{f} DOUBLE" for f in FEATURES) + ", note STRING"


def _presets(spark):
    base = [8.0, 0.0, 1.0, 14.0, 72.0, 1.2] + [0.5] * 12
    other = [22.0, 2.0, 10.0, 24.0, 66.0, 1.5] + [0.25] * 12
    # Invented presets for the test.
    return spark.createDataFrame(
        [("Rush", "Winter", *base, "made up"), ("Night", "Fall", *other, "made up"), ("Alias", "Spring", *base, "made up")],
        PRESET,
    )


def test_build_and_match(spark):
    nan = float("nan")
    rows = [
        (1, None, "Rush", None, *([None] * 18)),
        (1, None, "Rush", None, *([None] * 18)),  # resubmitted
        (2, None, "rush", "monsoon", 5.0, *([None] * 17)),  # preset name must match exactly
        (3, None, None, None, nan, *([99.0] * 17)),
    ]
    built = O.build_scenarios(spark.createDataFrame(rows, SCEN), _presets(spark))
    got = {r.scenario_id: r for r in built.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].season == "Winter" and got[1].hour == 8.0 and got[1].pm2_5 == 0.5
    assert got[2].season == "monsoon" and got[2].hour == 5.0 and got[2].day_of_week == 3.0 and got[2].so2 == 0.3
    assert got[3].hour == 12.0 and got[3].temperature == 99.0 and got[3].season == "Summer"
    assert all(v is not None for r in got.values() for v in r.asDict().values() if v is not r.submitted_at and v is not r.preset)
    matched = {r.scenario_id: r.matched_preset for r in O.match_preset(built, _presets(spark)).collect()}
    assert matched == {1: "Alias", 2: "Custom", 3: "Custom"}
    months = {r.scenario_id: r.month for r in O.season_month(built).collect()}
    assert months == {1: 1.0, 2: 6.0, 3: 7.0}


def test_validation_and_tags(spark):
    vals = dict(zip(FEATURES, [6.5, 3.0, 7.0, 46.0, 5.0, 25.0, 0.1, 0.1, 0.3, 0.3, 0.3, 0.3, 0.3, 0.9, 0.3, 0.3, 0.3, 0.9]))
    df = spark.createDataFrame([(1, None, None, "Winter", *[vals[f] for f in FEATURES])], SCEN)
    v = O.validate_scenarios(df).first()
    assert v.anomalies == ["temperature", "wind_speed", "humidity", "no2", "so2", "month"]
    assert v.quality == "With Notes" and len(v.warnings) == 6
    t = O.condition_tags(df).first()
    assert (t.hour_tag, t.temperature_tag, t.humidity_tag, t.wind_tag) == (None, "hot", "dry", "strong")


def test_report_known_answer(spark):
    scored = spark.createDataFrame([("Mixed/Other", "Natural/Low"), ("Natural/Low", "Natural/Low")], "pollution_source STRING, predicted_source STRING")
    rep = {r.label: r for r in classification_report(scored, ["Mixed/Other", "Natural/Low", "Industrial"]).collect()}
    assert rep["Mixed/Other"].f1 == 0.0 and rep["Natural/Low"].f1 == pytest.approx(2 / 3)
    assert rep["Industrial"].support == 0 and rep["Industrial"].precision == 0.0
    assert rep["accuracy"].f1 == 0.5 and rep["accuracy"].precision is None and rep["accuracy"].support == 2
    assert rep["weighted avg"].f1 == pytest.approx(1 / 3)
    cm = confusion_matrix(scored, ["Mixed/Other", "Natural/Low", "Industrial"]).collect()
    assert len(cm) == 9 and sum(r.readings for r in cm) == 2


def _training_rows(spark, n=240):
    import random

    rng = random.Random(3)
    rows = []
    labels = ["Industrial", "Mixed/Other", "Natural/Low"]
    for i in range(n):
        c = i % 3
        feats = [rng.random() for _ in FEATURES]
        feats[FEATURES.index("so2")] = 0.8 + 0.2 * rng.random() if c == 0 else 0.3 * rng.random()
        feats[FEATURES.index("pm2_5")] = 0.1 * rng.random() if c == 2 else 0.5 + 0.5 * rng.random()
        rows.append((i, labels[c], *feats))
    return spark.createDataFrame(rows, "id BIGINT, pollution_source STRING, " + ", ".join(f"{f} DOUBLE" for f in FEATURES))


def test_models_score_save_and_reload(spark, scratch):
    df = _training_rows(spark)
    train, test = df.where("id % 4 <> 0"), df.where("id % 4 = 0")
    classes = T.fit_classes(train)
    vec = T.prepare_training(train, classes)
    model = T.Ensemble(T.fit_forest(vec, num_trees=10, max_depth=5), T.fit_boosted(vec, len(classes), rounds=5, depth=3))
    bundle = T.Bundle("ensemble", model, classes, scaler_ranges(fit_minmax(train)))
    preds = T.predict(test, bundle, ["id", "pollution_source"])
    rows = preds.collect()
    assert all(abs(sum(r.probabilities.values()) - 1) < 1e-9 and set(r.probabilities) == set(classes) for r in rows)
    acc = sum(r.predicted_source == r.pollution_source for r in rows) / len(rows)
    assert acc >= 0.5
    save_bundle(spark, bundle, f"{scratch}/models/ensemble")
    again = T.predict(test, load_bundle(spark, f"{scratch}/models"), ["id", "pollution_source"]).collect()
    before = {r.id: (r.predicted_source, r.probabilities) for r in rows}
    for r in again:
        assert r.predicted_source == before[r.id][0]
        assert all(abs(r.probabilities[k] - before[r.id][1][k]) < 1e-12 for k in classes)
    imp = T.importances(model, len(FEATURES))
    assert abs(sum(imp) - 1) < 1e-9 and min(imp) >= 0
    # A bundle without its scaler is an error, not a silent default.
    import shutil

    shutil.rmtree(f"{scratch}/models/ensemble/scaler")
    with pytest.raises(BundleError):
        load_bundle_at(spark, f"{scratch}/models/ensemble")
    with pytest.raises(BundleError):
        load_bundle(spark, f"{scratch}/models")


def test_unseen_label_is_an_error(spark):
    df = spark.createDataFrame([("A",), ("Z",)], "pollution_source STRING")
    with pytest.raises(T.UnseenLabelError):
        T.encode(df, ["A", "B"])


def test_condition_tag_boundaries(spark):
    hours = [0.0, 6.0, 6.5, 7.0, 9.0, 9.5, 17.0, 19.0, 19.5, 20.0, 12.0]
    rows = []
    for i, h in enumerate(hours):
        vals = dict(zip(FEATURES, [h, 3.0, 6.0, 0.0, 80.0, 1.0] + [0.3] * 12))
        rows.append((i, None, None, "Summer", *[vals[f] for f in FEATURES]))
    tags = {r.scenario_id: r for r in O.condition_tags(spark.createDataFrame(rows, SCEN)).collect()}
    assert [tags[i].hour_tag for i in range(len(hours))] == [
        "night", "night", None, "morning rush", "morning rush", None, "evening commute", "evening commute", None,
        "night", None,
    ]
    # Thresholds are strict: 0 C, 80 % and 1 m/s get no tag.
    assert (tags[0].temperature_tag, tags[0].humidity_tag, tags[0].wind_tag) == (None, None, None)
