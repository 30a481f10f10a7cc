"""Exact quantiles and correlations against numpy and hand-written values."""

import numpy as np
import pytest
from smogscope.operators.quantiles import exact_quantiles


def test_quantiles_of_odd_even_repeated_and_missing_values(spark):
    rows = [(1.0, 4.0, None, 7.0), (2.0, 1.0, None, 7.0), (9.0, None, None, 7.0), (2.0, 2.0, None, 7.0), (5.0, 3.0, None, None)]
    df = spark.createDataFrame(rows, "odd DOUBLE, even DOUBLE, none DOUBLE, same DOUBLE")
    got = exact_quantiles(df, df.columns, [0.25, 0.5, 1.0])
    assert got == {"odd": [2.0, 2.0, 9.0], "even": [1.75, 2.5, 4.0], "none": [None] * 3, "same": [7.0] * 3}
    assert exact_quantiles(df.limit(0), ["odd"], [0.5]) == {"odd": [None]}


def test_quantiles_over_many_partitions(spark):
    values = np.random.default_rng(3).normal(size=5001).round(3)
    df = spark.createDataFrame([(float(v), float(-v)) for v in values], "a DOUBLE, b DOUBLE").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_quantiles(df, ["a", "b"], [0.1, 0.5, 0.9])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got["a"] == pytest.approx(np.quantile(values, [0.1, 0.5, 0.9]).tolist())
    assert got["b"] == pytest.approx(np.quantile(-values, [0.1, 0.5, 0.9]).tolist())


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6, 7, 50, 30_000])
def test_quantiles_of_any_number_of_values(spark, size):
    values = np.random.default_rng(size).integers(0, 9 * size, size) / 7
    df = spark.createDataFrame([(float(v),) for v in values], "a DOUBLE")
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert exact_quantiles(df, ["a"], shares)["a"] == pytest.approx(np.quantile(values, shares).tolist())
