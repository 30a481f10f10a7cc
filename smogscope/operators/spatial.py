"""Map features and the spatial count of features near each site.

``assemble_features`` resolves each way's node ids to ordered vertices with a
shuffle join on node id. ``count_nearby`` is a range join written with
DataFrame calls, over grids of several cell sizes: a feature lies in at most
four cells of the grid that suits its size, and a site looks into every grid.
Each (site, feature) pair is kept in exactly one cell and bounding boxes
prefilter; only then are the vertices of the features joined, and an exact
geometry test runs as SQL higher-order functions over them (segment-against-box
clipping and, for areas, a point-in-polygon test for a square the polygon encloses).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.config import EARTH_RADIUS_M, SEARCH_RADIUS_M, SITE_KEY

FEATURE_COLUMNS = [
    "element_type", "element_id", "vertex_count", "missing_nodes", "closed",
    "min_lat", "max_lat", "min_lon", "max_lon", "highway", "landuse",
]

# Land-use tag values counted for each category.
LANDUSE_CATEGORIES = {
    "industrial_count": "industrial",
    "agriculture_count": "farmland",
    "dumps_count": "landfill",
}


def assemble_features_with_vertices(elements: DataFrame) -> DataFrame:
    """Map features with their ordered ``vertices`` (array of struct lat, lon).

    One row per way and per tagged node. A way's node ids resolve against all
    node elements; unresolved ids are skipped and counted in ``missing_nodes``.
    """
    nodes = elements.where(F.col("element_type") == "node").select(
        F.col("element_id").alias("node_id"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon")
    )
    ways = elements.where(F.col("element_type") == "way")
    refs = ways.select(
        "element_id",
        F.posexplode_outer("nodes").alias("pos", "node_id"),
    )
    resolved = refs.join(nodes, "node_id", "left")
    has_pos = F.col("n_lat").isNotNull() & F.col("n_lon").isNotNull()
    grouped = resolved.groupBy("element_id").agg(
        F.array_sort(
            F.collect_list(F.when(has_pos, F.struct("pos", F.col("n_lat").alias("lat"), F.col("n_lon").alias("lon"))))
        ).alias("_v"),
        F.count_if(F.col("node_id").isNotNull() & ~has_pos).alias("missing_nodes"),
    )
    way_rows = ways.select("element_id", "nodes", "tags").join(grouped, "element_id", "left").select(
        F.lit("way").alias("element_type"),
        "element_id",
        F.transform(F.coalesce("_v", F.array()), lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon"))).alias("vertices"),
        F.coalesce(F.col("missing_nodes"), F.lit(0)).cast("int").alias("missing_nodes"),
        (
            (F.coalesce(F.size("nodes"), F.lit(0)) >= 4)
            & (F.try_element_at("nodes", F.lit(1)) == F.try_element_at("nodes", F.lit(-1)))
        ).alias("closed"),
        "tags",
    )
    node_rows = elements.where(
        (F.col("element_type") == "node") & (F.coalesce(F.size("tags"), F.lit(0)) > 0)
    ).select(
        F.lit("node").alias("element_type"),
        "element_id",
        F.when(
            F.col("lat").isNotNull() & F.col("lon").isNotNull(),
            F.array(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))),
        ).otherwise(F.array()).alias("vertices"),
        F.lit(0).alias("missing_nodes"),
        F.lit(False).alias("closed"),
        "tags",
    )
    both = way_rows.unionByName(node_rows)
    lat = F.transform("vertices", lambda v: v["lat"])
    lon = F.transform("vertices", lambda v: v["lon"])
    return both.select(
        "element_type",
        "element_id",
        F.size("vertices").cast("int").alias("vertex_count"),
        "missing_nodes",
        F.coalesce("closed", F.lit(False)).alias("closed"),
        F.array_min(lat).alias("min_lat"),
        F.array_max(lat).alias("max_lat"),
        F.array_min(lon).alias("min_lon"),
        F.array_max(lon).alias("max_lon"),
        F.try_element_at("tags", F.lit("highway")).alias("highway"),
        F.try_element_at("tags", F.lit("landuse")).alias("landuse"),
        "vertices",
    )


def assemble_features(elements: DataFrame) -> DataFrame:
    """Map features without the vertex array: counts, closure, bounds and tags."""
    return assemble_features_with_vertices(elements).select(*FEATURE_COLUMNS)


def half_height_deg(dist_m: float = SEARCH_RADIUS_M) -> float:
    return math.degrees(dist_m / EARTH_RADIUS_M)


# Segment (ax, ay)-(bx, by) meets the box [x0, x1] x [y0, y1] (boundary
# included): clip the segment's parameter range against both slabs.
_SEG_HITS_BOX = """(
  greatest(0D,
    CASE WHEN {s}.bx = {s}.ax THEN CASE WHEN {s}.ax BETWEEN x0 AND x1 THEN 0D ELSE 2D END
         ELSE least((x0 - {s}.ax) / ({s}.bx - {s}.ax), (x1 - {s}.ax) / ({s}.bx - {s}.ax)) END,
    CASE WHEN {s}.by = {s}.ay THEN CASE WHEN {s}.ay BETWEEN y0 AND y1 THEN 0D ELSE 2D END
         ELSE least((y0 - {s}.ay) / ({s}.by - {s}.ay), (y1 - {s}.ay) / ({s}.by - {s}.ay)) END)
  <=
  least(1D,
    CASE WHEN {s}.bx = {s}.ax THEN CASE WHEN {s}.ax BETWEEN x0 AND x1 THEN 1D ELSE -1D END
         ELSE greatest((x0 - {s}.ax) / ({s}.bx - {s}.ax), (x1 - {s}.ax) / ({s}.bx - {s}.ax)) END,
    CASE WHEN {s}.by = {s}.ay THEN CASE WHEN {s}.ay BETWEEN y0 AND y1 THEN 1D ELSE -1D END
         ELSE greatest((y0 - {s}.ay) / ({s}.by - {s}.ay), (y1 - {s}.ay) / ({s}.by - {s}.ay)) END)
)"""

# Segments of the polyline through the vertices, in order; for an area the
# closing edge (last vertex to first) is added.
_SEGMENTS = """transform(
  sequence(0, size(vertices) - 2 + CASE WHEN is_area THEN 1 ELSE 0 END),
  i -> named_struct(
    'ax', vertices[i].lon, 'ay', vertices[i].lat,
    'bx', vertices[(i + 1) % size(vertices)].lon, 'by', vertices[(i + 1) % size(vertices)].lat))"""

# Ray casting from the box centre: an odd number of edge crossings means the
# centre, and so (with no edge meeting the box) the whole box, is inside.
_CENTRE_INSIDE = """(aggregate(segs, 0, (acc, e) -> acc + CASE
    WHEN ((e.ay > py) <> (e.by > py))
         AND (px < (e.bx - e.ax) * (py - e.ay) / (e.by - e.ay) + e.ax) THEN 1 ELSE 0 END) % 2 = 1)"""


def _touches_square() -> F.Column:
    point = "(size(vertices) = 1 AND vertices[0].lon BETWEEN x0 AND x1 AND vertices[0].lat BETWEEN y0 AND y1)"
    any_edge = "exists(segs, s -> " + _SEG_HITS_BOX.format(s="s") + ")"
    return F.expr(f"{point} OR (size(vertices) > 1 AND ({any_edge} OR (is_area AND {_CENTRE_INSIDE})))")


def site_squares(sites: DataFrame, dist_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Search square per site: latitude +- h, longitude +- h / cos(latitude).

    Near a pole the square spans every longitude. A square crossing the
    antimeridian gets a second copy shifted by 360 degrees so both sides match.
    """
    h = half_height_deg(dist_m)
    w = F.least(F.lit(180.0), F.lit(h) / F.greatest(F.lit(1e-9), F.cos(F.radians("latitude"))))
    base = sites.select(
        *SITE_KEY,
        (F.col("longitude") - w).alias("x0"),
        (F.col("longitude") + w).alias("x1"),
        (F.col("latitude") - F.lit(h)).alias("y0"),
        (F.col("latitude") + F.lit(h)).alias("y1"),
    )
    shifts = F.array(
        F.lit(0.0),
        F.when(F.col("x0") < -180, F.lit(360.0)),
        F.when(F.col("x1") > 180, F.lit(-360.0)),
    )
    return base.select(
        *SITE_KEY, "x0", "x1", "y0", "y1", F.explode(F.array_compact(shifts)).alias("shift")
    ).select(
        *SITE_KEY,
        (F.col("x0") + F.col("shift")).alias("x0"),
        (F.col("x1") + F.col("shift")).alias("x1"),
        "y0",
        "y1",
    )


# Cell sizes double from grid to grid; those of the last one span the globe.
GRIDS = 16
FEATURE_KEY = ["element_type", "element_id"]


def _in_cells(df: DataFrame, cell_deg: float, y: tuple[str, str], x: tuple[str, str]) -> DataFrame:
    """``df`` once for each cell of its ``grid`` that its bounds meet."""
    size = F.lit(cell_deg) * F.pow(F.lit(2.0), "grid")
    cells = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / F.col("size")), F.floor(F.col(high) / F.col("size"))))
    return df.withColumn("size", size).withColumn("cy", cells(*y)).withColumn("cx", cells(*x))


def feature_cells(features: DataFrame, cell_deg: float) -> DataFrame:
    """At most four rows per feature: the cells it meets in the finest grid
    whose cells are no smaller than the feature."""
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    grid = F.greatest(F.lit(0), F.ceil(F.log2(extent / cell_deg))).cast("int")
    return _in_cells(features.withColumn("grid", F.coalesce(grid, F.lit(0))), cell_deg, ("min_lat", "max_lat"), ("min_lon", "max_lon"))


def count_nearby(sites: DataFrame, features: DataFrame, dist_m: float = SEARCH_RADIUS_M, cell_deg: float = 0.02) -> DataFrame:
    """Per site, count roads, industrial, farmland and landfill features whose
    geometry meets the site's search square. Sites with no match get 0.

    ``features`` is the output of :func:`assemble_features_with_vertices`.
    """
    distinct_sites = sites.select(*SITE_KEY).distinct()
    squares = site_squares(distinct_sites, dist_m).withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
    cats = {"roads_count": F.col("highway").isNotNull()}
    for name, value in LANDUSE_CATEGORIES.items():
        cats[name] = F.coalesce(F.col("landuse") == value, F.lit(False))
    relevant = reduce_or(list(cats.values()))
    feats = features.where((F.col("vertex_count") > 0) & relevant)
    bounds = feats.select(*FEATURE_KEY, "min_lat", "max_lat", "min_lon", "max_lon")
    near = _in_cells(squares, cell_deg, ("y0", "y1"), ("x0", "x1")).join(feature_cells(bounds, cell_deg).drop("size"), ["grid", "cy", "cx"])
    # Keep each pair once: in the cell holding the low corner of the overlap of
    # the two bounding boxes. The overlap test prefilters the exact test.
    near = near.where(
        (F.col("min_lon") <= F.col("x1")) & (F.col("max_lon") >= F.col("x0"))
        & (F.col("min_lat") <= F.col("y1")) & (F.col("max_lat") >= F.col("y0"))
        & (F.col("cy") == F.floor(F.greatest("y0", "min_lat") / F.col("size")))
        & (F.col("cx") == F.floor(F.greatest("x0", "min_lon") / F.col("size")))
    ).select(*SITE_KEY, "x0", "x1", "y0", "y1", *FEATURE_KEY)
    shapes = feats.select(
        *FEATURE_KEY, "vertices", (F.col("closed") & F.col("landuse").isNotNull() & ~F.col("highway").isNotNull()).alias("is_area"),
        *[c.alias(n) for n, c in cats.items()],
    )
    pairs = near.join(shapes, FEATURE_KEY).withColumns(
        {
            "px": (F.col("x0") + F.col("x1")) / 2,
            "py": (F.col("y0") + F.col("y1")) / 2,
        }
    ).withColumn("segs", F.expr(_SEGMENTS))
    hits = pairs.where(_touches_square()).select(*SITE_KEY, *FEATURE_KEY, *cats.keys())
    # A site whose square was split at the antimeridian may meet a feature twice.
    hits = hits.dropDuplicates(SITE_KEY + FEATURE_KEY)
    counts = hits.groupBy(*SITE_KEY).agg(*[F.count_if(F.col(n)).alias(n) for n in cats])
    return distinct_sites.join(counts, SITE_KEY, "left").select(
        *SITE_KEY, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in cats]
    )


def reduce_or(cols: list[F.Column]) -> F.Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out
