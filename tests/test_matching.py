"""Nearest weather and survey matching against nested loops over made-up rows."""

import math
import random

from smogscope.config import EARTH_RADIUS_M
from smogscope.operators.matching import match_sites, nearest_weather

AIR = "fetch_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, timestamp BIGINT, co DOUBLE"
WEATHER = "fetch_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, timestamp BIGINT, temperature DOUBLE, humidity DOUBLE, wind_speed DOUBLE"


def test_nearest_weather_equals_a_nested_loop(spark):
    rng = random.Random(1)
    sites = [("a", 1.0, 2.0), ("a", 1.0, 3.0), ("b", 1.0, 2.0)]
    # Few distinct times around midnight, so that ties are common.
    time = lambda: rng.choice([None, *range(86400 * 3 - 6000, 86400 * 3 + 6000, 500), rng.randrange(400_000)])
    air = [(i, *rng.choice(sites), time(), 1.0) for i in range(300)] + [(7, *sites[0], 86400, 1.0)]
    weather = [(1000 + i, *rng.choice(sites[:2]), time(), rng.choice([None, 20.0 + i]), 50.0, None) for i in range(120)]
    rng.shuffle(weather)
    for limit in (0, 700, 200_000):
        wanted = []
        for row in air:
            fits = [w for w in weather if w[1:4] == row[1:4] and None not in (w[4], row[4]) and abs(w[4] - row[4]) <= limit]
            best = min(fits, key=lambda w: (abs(w[4] - row[4]), w[4], w[0]), default=None)
            wanted.append((*row, *((best[0], best[4] - row[4], *best[5:]) if best else [None] * 5)))
        found = nearest_weather(spark.createDataFrame(air, AIR), spark.createDataFrame(weather, WEATHER), limit)
        assert found.columns[6:] == ["weather_fetch_id", "gap_seconds", "temperature", "humidity", "wind_speed"]
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)
    nothing = spark.createDataFrame([], WEATHER)
    assert nearest_weather(spark.createDataFrame(air, AIR), nothing).where("gap_seconds IS NULL").count() == len(air)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_survey_sites_equal_a_nested_loop(spark):
    rng = random.Random(4)
    names = ["Old Mill", "old mil", "Olde Mill", "North Gate", "Nörth Gate", "Gate", "M"]
    places = [(13.0, 80.0), (0.0, 179.999), (0.0, -179.999), (89.999, 10.0), (89.999, -170.0)]
    place = lambda: tuple(x + rng.uniform(-0.008, 0.008) * (abs(x) < 89) for x in rng.choice(places))
    sites = [(rng.choice(names), *place()) for _ in range(60)]
    surveys = [(i, rng.choice(names + ["OldMill ", "orth Gate", None]), *place()) for i in range(80)]
    surveys += [surveys[0]]
    plain = lambda name: name.replace(" ", "").lower()
    wanted = []
    for row in surveys:
        fits = []
        for site in sites if row[1] is not None else []:
            edits, metres = _edits(plain(row[1]), plain(site[0])), _metres(row[2:], site[1:])
            if edits <= 2 and metres <= 1000:
                fits.append((edits, metres, *site))
        best = min(fits, default=(None,) * 5)
        wanted.append((*row, *best[2:], best[0]))
    found = match_sites(
        spark.createDataFrame(surveys, "id INT, survey_name STRING, survey_latitude DOUBLE, survey_longitude DOUBLE"),
        spark.createDataFrame(sites + sites[:5], "name STRING, latitude DOUBLE, longitude DOUBLE"),
    )
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)
    assert any(r[-1] for r in wanted) and any(r[-1] is None for r in wanted)
