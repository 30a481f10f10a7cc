"""The spatial count against a brute-force geometric check written in Python."""

import math
import random

from smogscope.config import EARTH_RADIUS_M
from smogscope.operators.spatial import assemble_features, assemble_features_with_vertices, count_nearby, feature_cells

ELEM = "element_type STRING, element_id BIGINT, lat DOUBLE, lon DOUBLE, nodes ARRAY<BIGINT>, tags MAP<STRING,STRING>"
H = math.degrees(2000 / EARTH_RADIUS_M)


def _box(lat, lon):
    w = H / math.cos(math.radians(lat))
    return lon - w, lon + w, lat - H, lat + H


def _seg_hits(a, b, box):
    x0, x1, y0, y1 = box
    # Sample-free exact test: clip by each slab.
    lo, hi = 0.0, 1.0
    for p0, d, mn, mx in ((a[0], b[0] - a[0], x0, x1), (a[1], b[1] - a[1], y0, y1)):
        if d == 0:
            if not (mn <= p0 <= mx):
                return False
        else:
            t1, t2 = (mn - p0) / d, (mx - p0) / d
            lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
    return lo <= hi


def _inside(pt, poly):
    x, y = pt
    c = False
    n = len(poly)
    for i in range(n):
        (xa, ya), (xb, yb) = poly[i], poly[(i + 1) % n]
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            c = not c
    return c


def _brute(site, feats):
    box = _box(*site)
    counts = {"roads_count": 0, "industrial_count": 0, "agriculture_count": 0, "dumps_count": 0}
    for f in feats:
        pts = f["pts"]
        if not pts:
            continue
        area = f["closed"] and f.get("landuse") is not None and f.get("highway") is None
        if len(pts) == 1:
            hit = box[0] <= pts[0][0] <= box[1] and box[2] <= pts[0][1] <= box[3]
        else:
            segs = list(zip(pts, pts[1:])) + ([(pts[-1], pts[0])] if area else [])
            hit = any(_seg_hits(a, b, box) for a, b in segs)
            if not hit and area:
                hit = _inside(((box[0] + box[1]) / 2, (box[2] + box[3]) / 2), pts)
        if hit:
            if f.get("highway") is not None:
                counts["roads_count"] += 1
            lu = f.get("landuse")
            for k, v in (("industrial_count", "industrial"), ("agriculture_count", "farmland"), ("dumps_count", "landfill")):
                if lu == v:
                    counts[k] += 1
    return counts


def _elements(feats):
    rows, nid = [], 10_000_000_000
    for i, f in enumerate(feats):
        ids = []
        for lon, lat in f["pts"]:
            rows.append(("node", nid, lat, lon, None, {}))
            ids.append(nid)
            nid += 1
        if f["closed"]:
            ids.append(ids[0])
        tags = {k: f[k] for k in ("highway", "landuse") if f.get(k) is not None}
        rows.append(("way", i + 1, None, None, ids + f.get("missing", []), tags))
    return rows


def _run(spark, sites, feats):
    elements = spark.createDataFrame(_elements(feats), ELEM)
    sites_df = spark.createDataFrame([("s%d" % i, lat, lon) for i, (lat, lon) in enumerate(sites)], "name STRING, latitude DOUBLE, longitude DOUBLE")
    got = {(r.latitude, r.longitude): r.asDict() for r in count_nearby(sites_df, assemble_features_with_vertices(elements)).collect()}
    return got


def test_hand_made_cases(spark):
    lat, lon = 13.0, 80.0
    x0, x1, y0, y1 = _box(lat, lon)
    feats = [
        # A road crossing the square with no vertex inside it.
        {"pts": [(x0 - 0.01, lat), (x1 + 0.01, lat)], "closed": False, "highway": "primary"},
        # A farmland polygon enclosing the square.
        {"pts": [(x0 - 0.1, y0 - 0.1), (x1 + 0.1, y0 - 0.1), (x1 + 0.1, y1 + 0.1), (x0 - 0.1, y1 + 0.1)], "closed": True, "landuse": "farmland"},
        # A closed highway ring around the square is a line: it does not count.
        {"pts": [(x0 - 0.1, y0 - 0.1), (x1 + 0.1, y0 - 0.1), (x1 + 0.1, y1 + 0.1), (x0 - 0.1, y1 + 0.1)], "closed": True, "highway": "service"},
        # A landfill touching the boundary exactly.
        {"pts": [(x1, lat), (x1 + 0.05, lat + 0.01)], "closed": False, "landuse": "landfill"},
        # Industrial far away, and a residential area inside (not counted).
        {"pts": [(lon + 1, lat + 1), (lon + 1.01, lat + 1)], "closed": False, "landuse": "industrial"},
        {"pts": [(lon, lat), (lon + 0.001, lat), (lon, lat + 0.001)], "closed": True, "landuse": "residential"},
        # A way whose nodes are mostly missing still counts by what resolves.
        {"pts": [(lon + 0.001, lat + 0.001)], "closed": False, "landuse": "industrial", "missing": [99]},
    ]
    got = _run(spark, [(lat, lon), (lat + 5, lon + 5)], feats)
    assert got[(lat, lon)] == {"name": "s0", "latitude": lat, "longitude": lon, **_brute((lat, lon), feats)}
    assert got[(lat, lon)]["roads_count"] == 1 and got[(lat, lon)]["agriculture_count"] == 1
    assert got[(lat, lon)]["dumps_count"] == 1 and got[(lat, lon)]["industrial_count"] == 1
    assert got[(lat + 5, lon + 5)]["roads_count"] == 0


def test_random_features_match_brute_force(spark):
    rng = random.Random(7)
    sites = [(12.0 + rng.random() * 0.2, 77.0 + rng.random() * 0.2) for _ in range(12)]
    feats = []
    for _ in range(150):
        cx, cy = 77.0 + rng.random() * 0.25, 12.0 + rng.random() * 0.25
        n = rng.randint(1, 6)
        pts = [(cx + rng.uniform(-0.03, 0.03), cy + rng.uniform(-0.03, 0.03)) for _ in range(n)]
        kind = rng.choice(["highway", "industrial", "farmland", "landfill"])
        closed = n >= 3 and rng.random() < 0.5
        f = {"pts": pts, "closed": closed}
        if kind == "highway":
            f["highway"] = "residential"
        else:
            f["landuse"] = kind
        feats.append(f)
    # Across a whole country: one ring around all sites, one line through them.
    feats.append({"pts": [(60.0, 5.0), (80.0, 5.0), (80.0, 25.0), (60.0, 25.0)], "closed": True, "landuse": "farmland"})
    feats.append({"pts": [(60.0, 12.1), (80.0, 12.1)], "closed": False, "highway": "motorway"})
    cells = feature_cells(assemble_features_with_vertices(spark.createDataFrame(_elements(feats), ELEM)), 0.02)
    assert max(r["count"] for r in cells.groupBy("element_type", "element_id").count().collect()) <= 4
    got = _run(spark, sites, feats)
    for s in sites:
        exp = _brute(s, feats)
        assert {k: got[s][k] for k in exp} == exp


def test_assembled_feature_columns(spark):
    rows = [
        ("node", 1, 1.0, 2.0, None, {}),
        ("node", 2, 1.5, 2.5, None, {"highway": "Stop"}),
        ("way", 9, None, None, [1, 3, 2, 1], {"landuse": "farmland"}),
        ("way", 10, None, None, [3, 4], {"highway": "x"}),
    ]
    out = {(r.element_type, r.element_id): r for r in assemble_features(spark.createDataFrame(rows, ELEM)).collect()}
    assert sorted(out) == [("node", 2), ("way", 9), ("way", 10)]
    w = out[("way", 9)]
    assert (w.vertex_count, w.missing_nodes, w.closed, w.min_lat, w.max_lat, w.landuse) == (3, 1, True, 1.0, 1.5, "farmland")
    empty = out[("way", 10)]
    assert (empty.vertex_count, empty.missing_nodes, empty.min_lat) == (0, 2, None)
    n = out[("node", 2)]
    assert (n.vertex_count, n.closed, n.min_lon, n.highway) == (1, False, 2.5, "Stop")
