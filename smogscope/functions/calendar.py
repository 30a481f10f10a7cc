"""Calendar fields derived from reading timestamps (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds of 9999-12-31 23:59:59 UTC and 0001-01-01 00:00:00 UTC:
# epochs outside this range are not valid reading times.
MAX_EPOCH_S = 253402300799
MIN_EPOCH_S = -62135596800


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Epoch seconds as a timestamp; out-of-range epochs (e.g. milliseconds) give null."""
    return F.when(
        (epoch_s >= MIN_EPOCH_S) & (epoch_s <= MAX_EPOCH_S), F.timestamp_seconds(epoch_s)
    )


def day_of_week(ts: Column) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(ts)


def time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Monday 0) and ``month`` from ``ts``."""
    c = F.col(ts)
    return df.withColumns(
        {"hour": F.hour(c), "day_of_week": day_of_week(c), "month": F.month(c)}
    )


def season_of_month(month: Column) -> Column:
    """Winter 12-2, Spring 3-5, Summer 6-8, Fall 9-11."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Fall"))
    )


def calendar_attributes(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``date``, full English ``day_name``, ``weekend`` and ``season``."""
    c = F.col(ts)
    return df.withColumns(
        {
            "date": F.to_date(c),
            "day_name": F.date_format(c, "EEEE"),
            "weekend": F.weekday(c) >= 5,
            "season": season_of_month(F.month(c)),
        }
    )
