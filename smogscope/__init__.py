"""smogscope: air-quality analytics and pollution-source attribution on Spark.

The package turns stored API responses and sensor feeds into clean per-site
readings, labels likely pollution sources by rule, trains MLlib classifiers,
and serves the dashboard aggregates and scenario scoring built on top.
Every operator is a plain DataFrame -> DataFrame (or Column -> Column)
function; the jobs in ``smogscope.plans`` compose them over tables.
"""

__version__ = "0.1.0"
