"""Checks on incoming data: fetches to repeat, and readings that drift away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.config import COUNTS, POLLUTANTS, SITE_KEY, WEATHER
from smogscope.operators.quantiles import exact_quantiles

DRIFT_FEATURES = WEATHER + COUNTS + POLLUTANTS
BINS = 10
LEAST_SHARE = 0.0001


def refetch_list(feeds: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Visits (site and run) without a usable response, per feed. ``feeds`` maps
    a feed's name to all its responses and to the rows parsed from them.

    A visit seen in one feed is wanted from every feed, so a fetch that never
    happened is listed with no attempt.
    """
    visit = [*SITE_KEY, "snapshot_id"]
    rows = None
    for name, (responses, parsed) in feeds.items():
        tried = responses.select(*visit, F.lit(name).alias("feed"), "fetch_id", "fetched_at", "http_status", F.lit(False).alias("good"))
        both = tried.unionByName(parsed.select(*visit, F.lit(name).alias("feed"), F.lit(True).alias("good")), allowMissingColumns=True)
        rows = both if rows is None else rows.unionByName(both)

    def of(name: str):
        mine = F.col("feed") == name
        last = F.max_by(F.when(mine, F.col("http_status")), F.when(mine & ~F.col("good"), F.struct("fetched_at", "fetch_id")))
        return [
            F.count_distinct(F.when(mine, F.col("fetch_id"))).alias(f"{name}_attempts"), last.alias(f"{name}_status"),
            F.bool_or(mine & F.col("good")).alias(f"{name}_good"),
        ]

    visits = rows.groupBy(*visit).agg(*[column for name in feeds for column in of(name)])
    missing = [
        F.when(~F.col(f"{name}_good"), F.struct(F.lit(name).alias("feed"), F.col(f"{name}_attempts").alias("attempts"), F.col(f"{name}_status").alias("last_status")))
        for name in feeds
    ]
    return visits.select(*visit, F.inline(F.array_compact(F.array(*missing))))


def feature_drift(readings: DataFrame, reference_end: str) -> DataFrame:
    """Per feature and month from ``reference_end`` on: how far the readings'
    distribution has moved from that of the readings before (population
    stability index over tenths of the reference). No row without a reference.
    """
    start = F.lit(reference_end).cast("timestamp")
    reference = readings.where(F.col("timestamp") < start)
    bounds = exact_quantiles(reference, DRIFT_FEATURES, [k / BINS for k in range(1, BINS)], interpolate=False)
    empty = "month DATE, feature STRING, readings BIGINT, month_mean DOUBLE, reference_mean DOUBLE, psi DOUBLE"
    if bounds[DRIFT_FEATURES[0]][0] is None:
        return readings.sparkSession.createDataFrame([], empty)
    value = lambda c: F.col(c).cast("double")
    tenths = lambda c: F.size(F.filter(F.array(*[F.lit(b) for b in bounds[c]]), lambda b: b < value(c)))
    entries = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value"), tenths(c).alias("bin")) for c in DRIFT_FEATURES]))
    month = F.when(F.col("timestamp") >= start, F.trunc("timestamp", "month")).alias("month")
    counted = readings.where("timestamp IS NOT NULL").select(month, entries).groupBy("month", "feature", "bin").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    # From here on one row per month and feature.
    filled = lambda: F.map_from_entries(F.collect_list(F.struct("bin", "n")))
    wide = counted.groupBy("month", "feature").agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean"), filled().alias("bins"))
    before = wide.where("month IS NULL").select("feature", F.col("readings").alias("ref_n"), F.col("mean").alias("reference_mean"), F.col("bins").alias("ref_bins"))
    share = lambda bins, n, k: F.greatest(F.lit(LEAST_SHARE), F.coalesce(F.try_element_at(bins, k), F.lit(0)) / F.col(n))
    term = lambda p, q: (p - q) * F.log(p / q)
    psi = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0.0),
        lambda total, k: total + term(share("bins", "readings", k), share("ref_bins", "ref_n", k)),
    )
    return wide.where("month IS NOT NULL").join(before, "feature").select(
        "month", "feature", "readings", F.col("mean").alias("month_mean"), "reference_mean", psi.alias("psi")
    )
