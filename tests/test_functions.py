import math

import pytest
from pyspark.sql import functions as F

from smogscope.functions.aqi import aqi_band, aqi_index, pm25_category, road_density
from smogscope.functions.calendar import calendar_attributes, epoch_to_timestamp, time_features
from smogscope.functions.rules import label_source
from smogscope.functions.scaling import apply_minmax, fit_minmax, scaler_ranges


def test_aqi_known_points(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 30.0, 60.0, 90.0, 120.0, 250.0, 380.0, None]], "pm DOUBLE")
    rows = df.select(aqi_index(F.col("pm")).alias("a")).select("a", aqi_band(F.col("a")).alias("b")).collect()
    got = [(r.a, r.b) for r in rows]
    assert [g[0] for g in got[:-1]] == pytest.approx([0, 50, 100, 200, 300, 400, 500])
    assert got[-1] == (None, "Unknown")
    assert [g[1] for g in got[:-1]] == ["Good", "Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe"]


def test_aqi_is_monotone(spark):
    xs = [i * 0.7 for i in range(600)]
    rows = spark.createDataFrame([(x,) for x in xs], "pm DOUBLE").select(aqi_index(F.col("pm")).alias("a")).collect()
    vals = [r.a for r in rows]
    assert all(b >= a for a, b in zip(vals, vals[1:]))


def test_pm25_categories_inclusive_bounds(spark):
    xs = [12.0, 35.4, 55.4, 150.4, 250.4, 250.5, 12.01, None]
    rows = spark.createDataFrame([(x,) for x in xs], "pm DOUBLE").select(pm25_category(F.col("pm")).alias("c")).collect()
    assert [r.c for r in rows] == [
        "Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous", "Moderate", None,
    ]


def test_road_density(spark):
    r = spark.range(1).select(road_density(F.lit(100)).alias("d")).first()
    assert r.d == pytest.approx(100 / (math.pi * 4))


def test_calendar_from_epoch(spark):
    df = spark.createDataFrame([(1759330851,), (1767208170000,), (None,)], "e BIGINT")
    df = time_features(df.withColumn("timestamp", epoch_to_timestamp(F.col("e"))))
    df = calendar_attributes(df)
    rows = df.collect()
    assert str(rows[0].timestamp) == "2025-10-01 15:00:51"
    assert (rows[0].hour, rows[0].day_of_week, rows[0].month) == (15, 2, 10)
    assert (rows[0].day_name, rows[0].weekend, rows[0].season) == ("Wednesday", False, "Fall")
    # Milliseconds are beyond year 9999 as seconds: no valid time.
    assert rows[1].timestamp is None and rows[2].timestamp is None


def test_minmax_constant_column_and_known_value(spark):
    df = spark.createDataFrame([(23.16, 10.0), (1.87, 10.0), (26.02, 10.0)], "pm2_5 DOUBLE, month DOUBLE")
    ranges = scaler_ranges(fit_minmax(df, ["pm2_5", "month"]))
    out = apply_minmax(df, ranges).collect()
    assert out[0].pm2_5 == pytest.approx(0.8815734989648033, abs=1e-12)
    assert [r.month for r in out] == [0.0, 0.0, 0.0]
    # New values are not clipped.
    more = apply_minmax(spark.createDataFrame([(30.0, 10.0)], "pm2_5 DOUBLE, month DOUBLE"), ranges).first()
    assert more.pm2_5 > 1.0


def _label(spark, rows, **kw):
    schema = "so2 DOUBLE, no2 DOUBLE, pm2_5 DOUBLE, industrial_count DOUBLE, roads_count DOUBLE, agriculture_count DOUBLE, hour DOUBLE, month DOUBLE"
    return [r.l for r in spark.createDataFrame(rows, schema).select(label_source(**kw).alias("l")).collect()]


def test_rules_order_and_strictness(spark):
    rows = [
        (0.61, 0.0, 0.0, 0.51, 0.0, 0.0, 12.0, 1.0),  # industrial
        (0.6, 0.0, 0.0, 0.51, 0.0, 0.0, 12.0, 1.0),  # so2 not strictly above: falls through
        (0.0, 0.61, 0.0, 0.0, 0.51, 0.0, 8.0, 1.0),  # vehicular in rush hour
        (0.0, 0.61, 0.0, 0.0, 0.51, 0.0, 12.0, 1.0),  # not rush hour
        (0.0, 0.0, 0.646, 0.0, 0.0, 0.5, 12.0, 10.0),  # agriculture exactly 0.5: not burning
        (0.0, 0.0, 0.646, 0.0, 0.0, 0.51, 12.0, 10.0),  # burning month
        (0.1, 0.1, 0.1, 0.0, 0.0, 0.0, 12.0, 1.0),  # natural
        (0.7, 0.7, 0.7, 0.9, 0.9, 0.9, 8.0, 10.0),  # first rule wins
    ]
    got = _label(spark, rows)
    assert got == [
        "Industrial", "Mixed/Other", "Vehicular", "Mixed/Other", "Mixed/Other", "Agricultural Burning",
        "Natural/Low", "Industrial",
    ]


def test_scaled_calendar_never_gives_time_labels(spark):
    rows = [(0.0, 0.61, 0.0, 0.0, 0.51, 0.0, 8.0 / 23, 0.3), (0.0, 0.0, 0.9, 0.0, 0.0, 0.9, 0.5, 9.0 / 11)]
    assert _label(spark, rows) == ["Mixed/Other", "Mixed/Other"]


def test_csv_round_trip(spark, scratch):
    from smogscope.sources.sinks import write_csv
    from smogscope.sources.tables import read_csv_table

    df = spark.createDataFrame([("a, quoted", 1.5, None), ("b", None, 3)], "name STRING, v DOUBLE, n BIGINT")
    write_csv(df, f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t", "name STRING, v DOUBLE, n BIGINT")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _py_aqi(x):
    pts = [(0.0, 0.0), (30.0, 50.0), (60.0, 100.0), (90.0, 200.0), (120.0, 300.0), (250.0, 400.0)]
    for (x0, y0), (x1, y1) in zip(pts, pts[1:]):
        if x <= x1:
            return y0 + (x - x0) * (y1 - y0) / (x1 - x0)
    return 400.0 + (x - 250.0) * 100.0 / 130.0


def test_aqi_matches_a_plain_python_index(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=200, deadline=None)
    @given(st.floats(min_value=-50, max_value=2000, allow_nan=False))
    def collect(x):
        values.append(x)

    collect()
    df = spark.createDataFrame([(v,) for v in values], "pm DOUBLE")
    rows = df.select("pm", aqi_index(F.col("pm")).alias("a")).select("pm", "a", aqi_band(F.col("a")).alias("b")).collect()
    bands = [(50, "Good"), (100, "Satisfactory"), (200, "Moderate"), (300, "Poor"), (400, "Very Poor")]
    for r in rows:
        assert r.a == pytest.approx(_py_aqi(r.pm), rel=1e-12, abs=1e-9)
        assert r.b == next((name for bound, name in bands if r.a <= bound), "Severe")
