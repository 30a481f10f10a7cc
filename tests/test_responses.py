import datetime as dt

from smogscope.sources import responses as R

# Every response below is made up for the test, including the deliberately
# broken bodies (truncated JSON, HTML error pages, NaN tokens).
TS = dt.datetime(2025, 1, 1, 10, 0, 0)
RESP = "fetch_id BIGINT, snapshot_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, fetched_at TIMESTAMP, http_status INT, body STRING"

GOOD_AIR = '{"coord":{"lon":1,"lat":2},"list":[{"main":{"aqi":3},"components":{"co":700.5,"no":1.2,"no2":20,"o3":11.3,"so2":8.1,"pm2_5":87.6,"pm10":211.7,"nh3":5.8,"pm1":3},"dt":1735722168},{"components":{"co":1},"dt":1735725768}]}'


def _air_rows():
    site = ("Site A", 2.0, 1.0)
    return [
        (1, 10, *site, TS, 200, GOOD_AIR),
        (1, 10, *site, TS, 200, GOOD_AIR),  # replayed copy of fetch 1
        (2, 11, *site, TS, 200, '{"list":[{"components":{"co":1.5,"pm2_5":NaN,"no2":"12"},"dt":1735722169}]}'),
        (3, 12, *site, TS, 200, '{"coord":{},"list":[]}'),
        (4, 13, *site, TS, 500, '{"cod":500,"message":"request failed"}'),
        (5, 14, *site, TS, 200, '{"list":[{"components":{"co":1.5'),
        (6, 15, *site, TS, 429, None),
        (7, 16, *site, TS, 200, None),
        (8, 17, "  Odd   Name ", 2.0, 1.0, TS, 200, '{"list":[{"components":{}}]}'),
    ]


def test_parse_air(spark):
    df = spark.createDataFrame(_air_rows(), RESP)
    rows = {r.fetch_id: r for r in R.parse_air(df).collect()}
    assert sorted(rows) == [1, 2, 8]
    a = rows[1]
    assert (a.timestamp, a.co, a.no2, a.pm2_5, a.nh3) == (1735722168, 700.5, 20.0, 87.6, 5.8)
    b = rows[2]
    # NaN and a quoted number are not numbers; absent components are null.
    assert (b.co, b.pm2_5, b.no2, b.so2) == (1.5, None, None, None)
    c = rows[8]
    assert c.name == "  Odd   Name " and c.timestamp is None and c.co is None


def test_air_rejections_have_reasons(spark):
    df = spark.createDataFrame(_air_rows(), RESP)
    reasons = {r.fetch_id: r.reject_reason for r in R.rejected(R.classify_air(df)).collect()}
    assert reasons == {3: "empty_list", 4: "status", 5: "invalid_json", 6: "status", 7: "invalid_json"}


def test_parse_weather(spark):
    site = ("W", 1.0, 2.0)
    rows = [
        (1, 1, *site, TS, 200, '{"main":{"temp":21.5,"humidity":40},"wind":{"speed":2.5,"deg":3},"dt":100,"name":"x"}'),
        (2, 2, *site, TS, 200, '{"main":{"temp":"29.1"},"wind":{},"dt":101}'),
        (3, 3, *site, TS, 200, '{"main":{"temp":30.7,"feels_like":32.00,"pressure"'),
        (4, 4, *site, TS, 503, '<html>down</html>'),
    ]
    out = {r.fetch_id: r for r in R.parse_weather(spark.createDataFrame(rows, RESP)).collect()}
    assert sorted(out) == [1, 2]
    assert (out[1].temperature, out[1].humidity, out[1].wind_speed, out[1].timestamp) == (21.5, 40.0, 2.5, 100)
    assert (out[2].temperature, out[2].humidity, out[2].wind_speed, out[2].timestamp) == (None, None, None, 101)


def test_parse_map_elements_distinct(spark):
    schema = "response_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, feature_query STRING, radius_m INT, fetched_at TIMESTAMP, http_status INT, body STRING"
    b1 = '{"version":0.6,"elements":[{"type":"node","id":10000000001,"lat":1.0,"lon":2.0},{"type":"way","id":5,"nodes":[10000000001,10000000002,10000000001],"tags":{"landuse":"Farmland"}}]}'
    b2 = '{"version":0.6,"elements":[{"type":"node","id":10000000001,"lat":1.0,"lon":2.0,"tags":{"amenity":"x"}}]}'
    rows = [
        (1, "s", 0.0, 0.0, "highway", 2000, TS, 200, b1),
        (2, "s", 0.0, 0.0, "highway", 2000, TS, 200, b2),
        (3, "s", 0.0, 0.0, "highway", 2000, TS, 200, '{"version":0.6,"elements":[]}'),
        (4, "s", 0.0, 0.0, "highway", 2000, TS, 504, None),
        (5, "s", 0.0, 0.0, "highway", 2000, TS, 200, '{"elements":[{"type":"node"'),
    ]
    out = {(r.element_type, r.element_id): r for r in R.parse_map_elements(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(out) == [("node", 10000000001), ("way", 5)]
    way = out[("way", 5)]
    assert way.nodes == [10000000001, 10000000002, 10000000001] and way.lat is None
    assert way.tags == {"landuse": "Farmland"}
    assert out[("node", 10000000001)].nodes is None


def test_infinite_values_are_no_readings(spark):
    # Bodies made up for the test.
    air = '{"list":[{"components":{"co":"Infinity","no":"-Infinity","no2":Infinity,"o3":4},"dt":1}]}'
    weather = '{"main":{"temp":"Infinity","humidity":1e999},"wind":{"speed":3},"dt":1}'
    site = (1, "S", 1.0, 2.0, TS, 200)
    a = R.parse_air(spark.createDataFrame([(1, *site, air)], RESP)).first()
    assert (a.co, a.no, a.no2, a.o3) == (None, None, None, 4.0)
    w = R.parse_weather(spark.createDataFrame([(1, *site, weather)], RESP)).first()
    assert (w.temperature, w.humidity, w.wind_speed) == (None, None, 3.0)
