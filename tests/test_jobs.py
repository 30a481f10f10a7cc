"""End-to-end jobs on the smallest tables: model quality floors, reload
equality, stream-versus-batch scoring and resumption of the batch job."""

import pytest


from smogscope.models.bundle import load_bundle
from smogscope.plans import attribution, batch, modeling
from smogscope.streaming.attribution import run_attribution


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_ensemble_quality_and_reload(spark, tables):
    preds = modeling.train_ensemble(spark, tables).collect()
    assert preds
    classes = set(preds[0].probabilities)
    for r in preds:
        assert set(r.probabilities) == classes
        assert abs(sum(r.probabilities.values()) - 1) < 1e-9 and min(r.probabilities.values()) >= 0
    acc = sum(r.predicted_source == r.pollution_source for r in preds) / len(preds)
    counts = {}
    for r in preds:
        counts[r.pollution_source] = counts.get(r.pollution_source, 0) + 1
    assert acc >= max(counts.values()) / len(preds)
    again = modeling.reload_model_bundle(spark, tables).collect()
    def key(r):
        return (r.snapshot_id, r.name, r.latitude, r.longitude, r.timestamp)

    before = {key(r): r for r in preds}
    assert len(again) == len(preds)
    for r in again:
        b = before[key(r)]
        assert r.predicted_source == b.predicted_source
        assert all(abs(r.probabilities[c] - b.probabilities[c]) < 1e-12 for c in classes)
    report = {r.label: r for r in modeling.evaluate_classifier(spark, tables).collect()}
    assert report["accuracy"].f1 == pytest.approx(acc)
    assert report["accuracy"].support == len(preds)
    cm = modeling.confusion(spark, tables).collect()
    assert len(cm) == len(classes) ** 2 and sum(r.readings for r in cm) == len(preds)
    imp = modeling.feature_importance(spark, tables).collect()
    assert len(imp) == 18 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert [r.rank for r in imp] == list(range(1, 19))


def test_batch_job_resumes(spark, tables):
    first = attribution.run_batch_attribution(spark, tables).collect()
    second = attribution.run_batch_attribution(spark, tables).collect()
    assert all(r.reused for r in second)
    assert [(r.table_name, r.rows) for r in first] == [(r.table_name, r.rows) for r in second]



def test_grid_search_mechanics(spark, tables):
    # A small grid exercises folds, selection and refit; the default grid is larger.
    rows = modeling.grid_search_boosted(spark, tables, rounds=[3, 2], depths=[2], steps=[0.1, 0.3]).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(r.mean_accuracy for r in rows)
    chosen = [r for r in rows if r.chosen][0]
    tied = sorted((r.rounds, r.depth, r.step) for r in rows if r.mean_accuracy == best)
    assert (chosen.rounds, chosen.depth, chosen.step) == tied[0]
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)


def test_live_attribution_equals_batch_in_any_arrival_order(spark, tables, scratch):
    p = batch.Pipeline(spark, tables)
    bundle = load_bundle(spark, modeling.ensure_trained(p))
    air, weather = p.table("air_responses"), p.table("weather_responses")
    feeds = {"air_path": f"{scratch}/air", "weather_path": f"{scratch}/weather"}

    def arrive(air_part, weather_part):
        for rows, path in ((air_part, feeds["air_path"]), (weather_part, feeds["weather_path"])):
            rows.coalesce(1).write.mode("append").parquet(path)

    def run():
        return run_attribution(
            spark, tables, bundle, batch.weather_fill(p), batch.land_use_table(p), out_dir=f"{scratch}/out", files_per_batch=1, **feeds
        )

    arrive(air.where("fetch_id % 2 = 0"), weather.where("fetch_id % 3 = 0"))
    early = run().count()
    # The rest comes with a replay of some fetches.
    arrive(air.where("fetch_id % 2 = 1 OR fetch_id % 10 = 0"), weather.where("fetch_id % 3 > 0"))
    live = run()
    key = ["snapshot_id", "name", "latitude", "longitude", "timestamp"]
    expected = modeling.score_new_readings(spark, tables)
    assert early < live.count() == expected.count() == batch.readings_table(p).count()

    def rows(df):
        return sorted((*[r[k] for k in key], r.predicted_source, *[round(v, 9) for _, v in sorted(r.probabilities.items())]) for r in df.collect())

    assert rows(live) == rows(expected)
