"""Daily summaries, smooth surface, drift, fetches to repeat and the daily index
against plain computations over the smallest tables and made-up rows."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogscope.config import SITE_KEY
from smogscope.operators import analytics as A
from smogscope.operators.monitoring import DRIFT_FEATURES, feature_drift, refetch_list
from smogscope.operators.summaries import merged_summary, read_summaries, refresh, summarise
from smogscope.plans import batch


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return batch.Pipeline(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def readings(spark, pipeline):
    return batch.dashboard_table(pipeline)


def _close(a, b):
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b)
    )


def test_refreshed_summaries_equal_those_made_at_once(spark, readings, scratch):
    early = readings.where("snapshot_id <= 6000")
    first = refresh(spark, early, scratch)
    assert set(first) == {r[0] for r in early.select("date").distinct().collect()}
    second = refresh(spark, readings, scratch)
    assert second and refresh(spark, readings, scratch) == []
    changed = readings.where("snapshot_id > 6000").select("date").distinct().collect()
    assert set(second) == {r[0] for r in changed}
    stored = read_summaries(spark, readings, scratch)
    key = lambda r: repr(tuple(r)[:4])
    rows, whole = sorted(stored.collect(), key=key), sorted(summarise(readings).collect(), key=key)
    assert len(rows) == len(whole) and all(map(_close, rows, whole))
    # Days and single readings that vanish, and readings without a date.
    fewer = readings.where("snapshot_id > 1000").withColumn("date", F.when(F.col("snapshot_id") % 9 > 0, F.col("date")))
    refresh(spark, fewer, scratch)
    assert read_summaries(spark, fewer, scratch).agg(F.sum("readings")).first()[0] == fewer.count()


def test_selections_are_answered_from_summaries(spark, readings, scratch):
    refresh(spark, readings, scratch)
    stored = read_summaries(spark, readings, scratch)
    name = readings.groupBy("name").count().orderBy(F.desc("count"), "name").first()[0]
    for chosen in ({}, {"site": name}, {"source": "Mixed/Other", "start": "2025-03-01", "end": "2025-05-31"}, {"category": "Good"}):
        assert _close(merged_summary(A.filter_readings(stored, **chosen)).first(), A.summary(A.filter_readings(readings, **chosen)).first())
    assert merged_summary(stored.where("name = 'nowhere'")).count() == 0


def test_surface_equals_a_direct_sum(spark):
    rows = [(13.004, 80.001, 10.0), (13.004, 80.001, 10.0), (13.05, 80.02, 90.0), (-0.001, 179.999, 5.0), (None, 1.0, 1.0), (1.0, float("nan"), 1.0), (1.0, 1.0, None)]
    bell = {i: math.exp(-(i**2) / 8) for i in range(-5, 6)}
    total = sum(bell.values())
    weight, density = defaultdict(float), defaultdict(float)
    for lat, lon, value in rows[:4]:
        for i, a in bell.items():
            for j, b in bell.items():
                cell = (math.floor(lat / 0.01) + i, math.floor(lon / 0.01) + j)
                weight[cell] += a * b / total**2
                density[cell] += a * b / total**2 * value
    found = A.density_surface(spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE, pm2_5 DOUBLE")).collect()
    assert {(r.cell_lat, r.cell_lon) for r in found} == set(weight)
    for r in found:
        cell = (r.cell_lat, r.cell_lon)
        assert (r.weight, r.density, r.smooth_pm2_5) == pytest.approx((weight[cell], density[cell], density[cell] / weight[cell]))
    assert sum(r.weight for r in found) == pytest.approx(4) and sum(r.density for r in found) == pytest.approx(115)


def test_drift_equals_a_plain_index(spark, pipeline):
    table = batch.readings_table(pipeline)
    found = {(r.month, r.feature): r for r in feature_drift(table, "2025-04-01").collect()}
    rows = table.toPandas()
    before = rows[rows.timestamp < "2025-04-01"]
    after = rows[rows.timestamp >= "2025-04-01"]
    months = after.timestamp.dt.strftime("%Y-%m-01")
    assert len(found) == len(DRIFT_FEATURES) * months.nunique()
    for month, own in after.groupby(months):
        for feature in DRIFT_FEATURES:
            known = np.sort(before[feature].to_numpy(dtype=float))
            bounds = [known[-(-k * len(known) // 10) - 1] for k in range(1, 10)]
            p, q = ([max(1e-4, x) for x in np.bincount(np.searchsorted(bounds, side[feature]), minlength=10) / len(side)] for side in (own, before))
            r = found[date.fromisoformat(month), feature]
            psi = sum((a - b) * math.log(a / b) for a, b in zip(p, q))
            assert (r.readings, r.month_mean, r.psi) == (len(own), pytest.approx(own[feature].mean()), pytest.approx(psi, abs=1e-12))
    assert feature_drift(table, "2020-01-01").count() == 0


def test_fetches_to_repeat(spark):
    site, start = ("s", 1.0, 2.0), datetime(2025, 1, 1)
    responses = "name STRING, latitude DOUBLE, longitude DOUBLE, snapshot_id BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, http_status INT"
    at = lambda hours: start + timedelta(hours=hours)
    air = [(*site, 1, 10, at(1), 200), (*site, 2, 11, at(2), 500), (*site, 2, 12, at(3), 429), (*site, 2, 12, at(3), 429), (*site, 3, 13, at(4), 500), (*site, 3, 14, at(5), 200)]
    weather = [(*site, 1, 20, at(1), 200), (*site, 4, 21, at(1), 200)]
    good = lambda rows, ids: spark.createDataFrame([r[:4] for r in rows if r[4] in ids], ", ".join(responses.split(", ")[:4]))
    found = refetch_list(
        {"air": (spark.createDataFrame(air, responses), good(air, {10, 14})), "weather": (spark.createDataFrame(weather, responses), good(weather, {20}))}
    )
    assert found.columns == [*SITE_KEY, "snapshot_id", "feed", "attempts", "last_status"]
    assert {tuple(r)[3:] for r in found.collect()} == {
        (2, "air", 2, 429), (4, "air", 0, None), (2, "weather", 0, None), (3, "weather", 0, None), (4, "weather", 1, 200),
    }
