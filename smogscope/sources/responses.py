"""Parsers for stored API responses.

Collection stores each HTTP response as a row: the request's site fields, a
status and the raw body. These parsers turn them into tables. They run as
map-side projections (``from_json`` with a declared schema, no Python), so a
batch or a stream of responses parses the same way.

Validity: a body counts as valid JSON when it parses with every leaf read as
text. Parsing with typed leaves alone cannot tell a syntax error from a
quoted number, which is valid JSON whose field just isn't a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.config import POLLUTANTS

_CORRUPT = "_corrupt_record"
_CORRUPT_OPTS = {"columnNameOfCorruptRecord": _CORRUPT}

_AIR_SCHEMA = (
    "list ARRAY<STRUCT<dt: BIGINT, components: STRUCT<"
    + ", ".join(f"{p}: DOUBLE" for p in POLLUTANTS)
    + ">>>"
)
_WEATHER_SCHEMA = (
    "dt BIGINT, main STRUCT<temp: DOUBLE, humidity: DOUBLE>, wind STRUCT<speed: DOUBLE>"
)
_MAP_SCHEMA = (
    "elements ARRAY<STRUCT<type: STRING, id: BIGINT, lat: DOUBLE, lon: DOUBLE, "
    "nodes: ARRAY<BIGINT>, tags: MAP<STRING, STRING>>>"
)

RESPONSE_KEYS = ["fetch_id", "snapshot_id", "name", "latitude", "longitude"]


def _parse(body: Column, schema: str) -> Column:
    return F.from_json(body, schema + f", {_CORRUPT} STRING", _CORRUPT_OPTS)


def is_valid_json(body: Column) -> Column:
    """True when ``body`` is a syntactically valid JSON object.

    Every field is read as text, so no type mismatch can mark a valid body as
    corrupt; NaN tokens are accepted, as the response writer emits them.
    """
    probe = F.from_json(body, f"x STRING, {_CORRUPT} STRING", _CORRUPT_OPTS)
    return body.isNotNull() & probe.isNotNull() & probe[_CORRUPT].isNull()


def _valid(parsed: Column, body: Column) -> Column:
    # A typed parse with no corrupt text is valid; otherwise fall back to the
    # text-only probe, evaluated only for those rows.
    return F.when(parsed.isNull(), F.lit(False)).when(
        parsed[_CORRUPT].isNull(), F.lit(True)
    ).otherwise(is_valid_json(body))


def _number(c: Column) -> Column:
    """A parsed JSON double; NaN and infinite values are null."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def _reason(status: Column, valid: Column, empty: Column | None = None) -> Column:
    r = F.when(status.isNull() | (status != 200), F.lit("status")).when(~valid, F.lit("invalid_json"))
    if empty is not None:
        r = r.when(empty, F.lit("empty_list"))
    return r


def classify_air(responses: DataFrame) -> DataFrame:
    """Parse air responses, keeping a ``reject_reason`` (null for a good row).

    The first ``list`` entry is the current reading; later entries are forecasts.
    """
    df = responses.select(
        *RESPONSE_KEYS, "fetched_at", "http_status", "body", _parse(F.col("body"), _AIR_SCHEMA).alias("_p")
    )
    empty = F.coalesce(F.size(F.col("_p.list")) < 1, F.lit(True))
    df = df.select(
        *RESPONSE_KEYS,
        "fetched_at",
        _reason(F.col("http_status"), _valid(F.col("_p"), F.col("body")), empty).alias("reject_reason"),
        F.try_element_at(F.col("_p.list"), F.lit(1)).alias("_first"),
    )
    return df.select(
        *RESPONSE_KEYS,
        "fetched_at",
        "reject_reason",
        F.col("_first.dt").alias("timestamp"),
        *[_number(F.col(f"_first.components.{p}")).alias(p) for p in POLLUTANTS],
    )


def parse_air(responses: DataFrame) -> DataFrame:
    """One air row per successful fetch (status 200, valid JSON, non-empty list).

    Replayed copies of a fetch (equal ``fetch_id``) count once.
    """
    return (
        classify_air(responses)
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason", "fetched_at")
        .dropDuplicates(["fetch_id"])
    )


def parse_air_with_fetch_time(responses: DataFrame) -> DataFrame:
    """As :func:`parse_air`, keeping ``fetched_at`` for merges that prefer later fetches."""
    return (
        classify_air(responses)
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .dropDuplicates(["fetch_id"])
    )


def classify_weather(responses: DataFrame) -> DataFrame:
    """Parse weather responses, keeping a ``reject_reason`` (null for a good row)."""
    df = responses.select(
        *RESPONSE_KEYS, "fetched_at", "http_status", "body", _parse(F.col("body"), _WEATHER_SCHEMA).alias("_p")
    )
    return df.select(
        *RESPONSE_KEYS,
        "fetched_at",
        _reason(F.col("http_status"), _valid(F.col("_p"), F.col("body"))).alias("reject_reason"),
        F.col("_p.dt").alias("timestamp"),
        _number(F.col("_p.main.temp")).alias("temperature"),
        _number(F.col("_p.main.humidity")).alias("humidity"),
        _number(F.col("_p.wind.speed")).alias("wind_speed"),
    )


def parse_weather(responses: DataFrame) -> DataFrame:
    """One weather row per successful fetch (status 200 and valid JSON).

    A missing field, or one that is not a JSON number, is null; the row stays.
    """
    return (
        classify_weather(responses)
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason", "fetched_at")
        .dropDuplicates(["fetch_id"])
    )


def rejected(classified: DataFrame, id_col: str = "fetch_id") -> DataFrame:
    """Quarantine rows: one per rejected id, with the reason it gave no row."""
    return (
        classified.where(F.col("reject_reason").isNotNull())
        .select(id_col, "reject_reason")
        .dropDuplicates([id_col])
    )


def classify_map(responses: DataFrame) -> DataFrame:
    """Map responses with their parsed ``elements`` and a ``reject_reason``."""
    df = responses.select(
        "response_id", "http_status", "body", _parse(F.col("body"), _MAP_SCHEMA).alias("_p")
    )
    return df.select(
        "response_id",
        _reason(F.col("http_status"), _valid(F.col("_p"), F.col("body"))).alias("reject_reason"),
        F.col("_p.elements").alias("elements"),
    )


def parse_map_elements(responses: DataFrame) -> DataFrame:
    """Distinct map elements (nodes and ways with tags) over all good responses.

    An element returned by several responses appears once. Ways keep their
    node-id list in order; absent tags become an empty map.
    """
    good = classify_map(responses).where(F.col("reject_reason").isNull())
    elems = good.select(F.explode("elements").alias("e")).select(
        F.col("e.type").alias("element_type"),
        F.col("e.id").alias("element_id"),
        F.when(F.col("e.type") == "node", F.col("e.lat")).alias("lat"),
        F.when(F.col("e.type") == "node", F.col("e.lon")).alias("lon"),
        F.when(F.col("e.type") == "way", F.col("e.nodes")).alias("nodes"),
        F.coalesce(F.col("e.tags"), F.create_map().cast("map<string,string>")).alias("tags"),
    )
    return elems.where(F.col("element_id").isNotNull()).dropDuplicates(["element_type", "element_id"])
