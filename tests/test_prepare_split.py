import os

import pytest
from pyspark.sql import functions as F

from smogscope.config import POLLUTANTS
from smogscope.operators.prepare import prepare_readings
from smogscope.operators.split import SplitError, stratified_split, holdout_quotas

AIR = "fetch_id BIGINT, snapshot_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, timestamp BIGINT, " + ", ".join(f"{p} DOUBLE" for p in POLLUTANTS)
WX = "fetch_id BIGINT, snapshot_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, timestamp BIGINT, temperature DOUBLE, humidity DOUBLE, wind_speed DOUBLE"
LU = "name STRING, latitude DOUBLE, longitude DOUBLE, roads_count BIGINT, industrial_count BIGINT, agriculture_count BIGINT, dumps_count BIGINT"


def _pol(v):
    return tuple([v] * len(POLLUTANTS))


def test_prepare_joins_imputes_and_deduplicates(spark):
    # Made-up fetches: a repeated reading, a missing air time, an epoch in
    # milliseconds and a null pollutant.
    air = spark.createDataFrame(
        [
            (1, 1, "A", 1.0, 2.0, 1759330851, *_pol(1.0)),
            (2, 2, "A", 1.0, 2.0, 1759330851, *_pol(1.0)),  # same reading in a later run
            (3, 3, "A", 1.0, 2.0, None, *_pol(2.0)),  # time from weather
            (4, 4, "B", 5.0, 6.0, 1767208170000, *_pol(3.0)),  # invalid epoch: dropped
            (5, 5, "A", 1.0, 2.0, 1759330900, *_pol(None)),  # a null pollutant: dropped
        ],
        AIR,
    )
    wx = spark.createDataFrame(
        [
            (11, 1, "A", 1.0, 2.0, 1759330860, 10.0, None, 1.0),
            (12, 2, "A", 1.0, 2.0, 1759330860, 10.0, None, 1.0),
            (13, 3, "A", 1.0, 2.0, 1759334400, 20.0, 30.0, None),
            (14, 5, "A", 1.0, 2.0, 1759334400, 30.0, 50.0, 4.0),
        ],
        WX,
    )
    lu = spark.createDataFrame([("A", 1.0, 2.0, 3, None, 1, 0)], LU)
    rows = sorted(prepare_readings(air, wx, lu).collect(), key=lambda r: r.snapshot_id)
    assert [r.snapshot_id for r in rows] == [1, 3]
    first, second = rows
    # Medians over all joined rows, before rows are dropped: humidity of
    # (30, 50) is 40, wind of (1, 1, 4) is 1.
    assert (first.temperature, first.humidity, first.wind_speed) == (10.0, 40.0, 1.0)
    assert (second.humidity, second.wind_speed) == (30.0, 1.0)
    assert (first.roads_count, first.industrial_count) == (3, 0)
    assert str(second.timestamp) == "2025-10-01 16:00:00" and second.hour == 16 and second.day_of_week == 2


def holdout_quotas_largest_remainder():
    assert holdout_quotas({"Mixed/Other": 6, "Natural/Low": 4}, 0.2) == {"Mixed/Other": 1, "Natural/Low": 1}
    q = holdout_quotas({"a": 7, "b": 7, "c": 7}, 0.2)
    assert sum(q.values()) == 5 and sorted(q.values()) == [1, 2, 2]


def _labelled(spark, sizes):
    rows = [(i, c) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id BIGINT, pollution_source STRING")


def test_split_sizes_disjoint_and_repeatable(spark):
    df = _labelled(spark, {"A": 600, "B": 300, "C": 37})
    out = stratified_split(df, "pollution_source", ["id", "pollution_source"], 0.2, 42)
    counts = {(r.pollution_source, r.split): r["count"] for r in out.groupBy("pollution_source", "split").count().collect()}
    assert counts[("A", "test")] + counts[("B", "test")] + counts[("C", "test")] == 188
    assert (counts[("A", "test")], counts[("B", "test")], counts[("C", "test")]) == (120, 60, 8)
    assert out.count() == 937 and out.select("id", "pollution_source").distinct().count() == 937
    again = stratified_split(df.repartition(5), "pollution_source", ["id", "pollution_source"], 0.2, 42)
    a = {(r.id, r.pollution_source, r.split, r.fold) for r in out.collect()}
    b = {(r.id, r.pollution_source, r.split, r.fold) for r in again.collect()}
    assert a == b
    folds = {(r.pollution_source, r.fold): r["count"] for r in out.where("split = 'train'").groupBy("pollution_source", "fold").count().collect()}
    for c in "ABC":
        sizes = [folds.get((c, f), 0) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_split_known_answer(spark):
    out = stratified_split(_labelled(spark, {"Mixed/Other": 6, "Natural/Low": 4}), "pollution_source", ["id", "pollution_source"])
    c = {(r.pollution_source, r.split): r["count"] for r in out.groupBy("pollution_source", "split").count().collect()}
    assert c == {("Mixed/Other", "train"): 5, ("Mixed/Other", "test"): 1, ("Natural/Low", "train"): 3, ("Natural/Low", "test"): 1}


def test_split_rejects_single_row_class(spark):
    with pytest.raises(SplitError):
        stratified_split(_labelled(spark, {"A": 20, "B": 1}), "pollution_source", ["id", "pollution_source"])
    with pytest.raises(SplitError):
        stratified_split(_labelled(spark, {"A": 2, "B": 2, "C": 2}), "pollution_source", ["id", "pollution_source"])
    assert F is not None


def test_missing_input_table_is_an_error(spark, scratch):
    import shutil

    from smogscope.plans import collection

    src = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    for t in ["air_responses", "weather_responses", "stations"]:
        shutil.copy(f"{src}/{t}.parquet", f"{scratch}/{t}.parquet")
    with pytest.raises(Exception):
        collection.prepare_readings(spark, scratch).count()
