import datetime as dt

import pytest

from smogscope.operators import analytics as A

DASH = (
    "snapshot_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, pm2_5 DOUBLE, no2 DOUBLE, so2 DOUBLE, "
    "o3 DOUBLE, co DOUBLE, timestamp TIMESTAMP, hour INT, day_of_week INT, month INT, pollution_source STRING, "
    "date DATE, season STRING, aqi_category STRING"
)


def _row(i, name, pm, src, day, hour=10, cat="Unhealthy"):
    ts = dt.datetime(2025, 3, day, hour)
    return (i, name, 10.0, 20.0, pm, 1.0, 2.0, 3.0, 4.0, ts, hour, ts.weekday(), 3, src, ts.date(), "Spring", cat)


def _dash(spark):
    return spark.createDataFrame(
        [
            _row(1, "b", 10.0, "Industrial", 3),
            _row(2, "b", 20.0, "Vehicular", 3),
            _row(3, "a", None, None, 5, cat=None),
            _row(4, "a", 90.765, "Vehicular", 6),
            _row(5, "b", 1.015, "Industrial", 6, cat="Good"),
        ],
        DASH,
    )


def test_summary_and_tied_mode(spark):
    r = A.summary(_dash(spark)).first()
    assert r.dominant_source == "Industrial"  # tie of 2 and 2 goes to the alphabetically first
    assert (r.readings, r.sites) == (5, 2)
    assert r.unhealthy_pct == pytest.approx(60.0)
    empty = _dash(spark).where("false")
    assert A.summary(empty).count() == 0 and A.coverage(empty).count() == 0


def test_site_stats_rounding_and_order(spark):
    rows = A.site_stats(_dash(spark)).collect()
    assert [(r.rank, r.name) for r in rows] == [(1, "a"), (2, "b")]
    # 90.765 is a decimal tie: half to even gives 90.76.
    assert rows[0].mean_pm2_5 == 90.76 and rows[0].readings == 1 and rows[0].dominant_source == "Vehicular"
    assert rows[1].max_pm2_5 == 20.0


def test_daily_means_fill_missing_days(spark):
    rows = A.daily_means(_dash(spark)).orderBy("date").collect()
    assert [r.date.day for r in rows] == [3, 4, 5, 6]
    assert rows[1].pm2_5 is None and rows[2].pm2_5 is None and rows[0].pm2_5 == 15.0


def test_weekday_profile_has_seven_rows(spark):
    rows = A.weekday_profile(_dash(spark)).orderBy("day_of_week").collect()
    assert [r.day_name for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert sum(r.pm2_5 is not None for r in rows) == 2  # Monday and Thursday; Wednesday has no PM2.5


def test_zero_filled_matrices(spark):
    rows = {(r.name, r.pollution_source): r.readings for r in A.source_site_matrix(_dash(spark)).collect()}
    assert rows == {("a", "Industrial"): 0, ("a", "Vehicular"): 1, ("b", "Industrial"): 2, ("b", "Vehicular"): 1}
    trend = A.source_trend(_dash(spark)).collect()
    assert len(trend) == 6 and sum(r.readings for r in trend) == 4
    mix = {(r.season, r.pollution_source): (r.readings, r.pct) for r in A.season_source_mix(_dash(spark)).collect()}
    assert len(mix) == 8 and mix[("Winter", "Industrial")] == (0, None)
    assert mix[("Spring", "Industrial")][1] == pytest.approx(50.0)


def test_top_events_and_filters(spark):
    top = A.top_events(_dash(spark), threshold=15.0, n=5).collect()
    assert [(r.rank, r.pm2_5) for r in top] == [(1, 90.76), (2, 20.0)]
    kept = A.filter_readings(_dash(spark), source="Industrial", start="2025-03-03", end="2025-03-05")
    assert kept.count() == 1
    assert A.filter_recent(_dash(spark), 7).count() == 5
    with pytest.raises(ValueError):
        A.filter_recent(_dash(spark), 5)


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]] + [(None,)], "v DOUBLE")
    r = A.describe_numeric(df, ["v"]).first()
    assert (r["count"], r.mean, r.q25, r.q50, r.q75, r.max) == (4, 4.0, 1.75, 2.5, 4.75, 10.0)
    allnull = A.describe_numeric(spark.createDataFrame([(None,)], "v DOUBLE"), ["v"]).first()
    assert allnull["count"] == 0 and allnull.mean is None and allnull.std is None
