"""Evaluation of predictions against true labels.

Both results are computed from one confusion count (a group-by on the two
labels), zero-filled over every training class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, classes: list[str], truth: str = "pollution_source", pred: str = "predicted_source") -> DataFrame:
    """Counts per (true, predicted) over every pair of training classes."""
    spark = scored.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in classes for b in classes], "true_source STRING, predicted_source STRING")
    counts = scored.groupBy(F.col(truth).alias("true_source"), F.col(pred).alias("predicted_source")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    return pairs.join(counts, ["true_source", "predicted_source"], "left").select(
        "true_source", "predicted_source", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")
    )


def classification_report(scored: DataFrame, classes: list[str], truth: str = "pollution_source", pred: str = "predicted_source") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    cm = confusion_matrix(scored, classes, truth, pred)
    per = cm.groupBy(F.col("true_source").alias("label")).agg(
        F.sum(F.when(F.col("true_source") == F.col("predicted_source"), F.col("readings"))).alias("tp"),
        F.sum("readings").alias("support"),
    )
    predicted = cm.groupBy(F.col("predicted_source").alias("label")).agg(F.sum("readings").alias("pred_n"))
    per = per.join(predicted, "label")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double")
    per = per.select("label", precision.alias("precision"), recall.alias("recall"), "support", "tp")
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    )
    total = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    def nz(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("n")), F.lit(0.0))

    summary = total.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), nz("correct").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), nz("wp").alias("precision"), nz("wr").alias("recall"),
                         nz("wf").alias("f1"), F.col("n").alias("support")),
            )
        )
    )
    out = per.select("label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")).unionByName(
        summary.select("label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
    )
    return out


def mean_auc(scored: DataFrame, truth: str = "pollution_source", buckets: int = 1000) -> float | None:
    """Mean over classes of the chance that a row of the class has a higher
    probability for it than another row, ties counting half. Classes that all
    or no rows belong to are left out; None if that leaves none.

    Rows below each probability are counted within ``buckets`` ranges of it and
    then over whole ranges, so no class is sorted in one task.
    """
    chances = scored.select(F.col(truth).alias("truth"), F.explode("probabilities").alias("label", "p"))
    own = F.col("truth").eqNullSafe(F.col("label"))
    values = chances.groupBy("label", F.floor(F.col("p") * buckets).alias("bucket"), "p").agg(
        F.count(F.when(own, 1)).alias("own"), F.count(F.when(~own, 1)).alias("other")
    )
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("others").over(before("label").orderBy("bucket")), F.lit(0))
    ranges = values.groupBy("label", "bucket").agg(F.sum("other").alias("others")).select("label", "bucket", lower.alias("lower"))
    nearer = F.coalesce(F.sum("other").over(before("label", "bucket").orderBy("p")), F.lit(0))
    wins = values.withColumn("nearer", nearer).join(ranges, ["label", "bucket"]).groupBy("label").agg(
        F.sum(F.col("own") * (F.col("lower") + F.col("nearer") + F.col("other") / 2)).alias("wins"),
        F.sum("own").cast("double").alias("own"), F.sum("other").cast("double").alias("other"),
    )
    return wins.where("own > 0 AND other > 0").agg(F.avg(F.col("wins") / (F.col("own") * F.col("other")))).first()[0]
