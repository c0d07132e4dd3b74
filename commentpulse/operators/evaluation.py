"""Confusion matrices, per-class metrics and ROC curves as aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def confusion_matrix(scored: DataFrame, label: str = "label", predicted: str = "prediction") -> DataFrame:
    """Row count per (true, predicted) pair that occurs."""
    return scored.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("count"))


def class_metrics(matrix: DataFrame, classes=(0.0, 1.0, 2.0), label: str = "label",
                  predicted: str = "prediction") -> DataFrame:
    """Support, predicted, correct, precision, recall, F1 and overall accuracy
    per class, from a confusion matrix (a handful of rows)."""
    # Each count goes to its true class and to its predicted one, so the matrix is read once.
    right = F.when(F.col(label) == F.col(predicted), F.col("count")).otherwise(0)
    parts = matrix.select(F.inline(F.array(
        F.struct(F.col(label).cast("double").alias("cls"), F.col("count").alias("support"), F.lit(0).cast("long").alias("predicted"), right.alias("correct")),
        F.struct(F.col(predicted).cast("double").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("count").alias("predicted"),
                 F.lit(0).cast("long").alias("correct")))))
    wanted = matrix.sparkSession.createDataFrame([(float(c), 0, 0, 0) for c in classes], "cls double, support long, predicted long, correct long")
    sums = parts.union(wanted).groupBy("cls").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
    whole = Window.partitionBy()  # one row per class
    total = F.sum("support").over(whole)
    out = sums.withColumn("accuracy", F.when(total > 0, F.sum("correct").over(whole) / total)).where(F.col("cls").isin(*map(float, classes)))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = out.select(F.col("cls").alias("label"), F.col("support").cast("long"),
                     F.col("predicted").cast("long"), F.col("correct").cast("long"),
                     precision.alias("precision"), recall.alias("recall"), "accuracy")
    f1 = F.when(F.col("precision").isNotNull() & F.col("recall").isNotNull()
                & ((F.col("precision") + F.col("recall")) > 0),
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.select("label", "support", "predicted", "correct", "precision", "recall", f1.alias("f1"), "accuracy")


def roc_curve(scored: DataFrame, score: str = "score", positive: str = "positive") -> DataFrame:
    """ROC points per distinct score, descending, and the trapezoid area.

    Rows are first reduced to counts per distinct score (a bounded set: the
    scores are rounded), so the cumulative windows run over that small table.
    """
    per_score = scored.groupBy(score).agg(
        F.count(F.when(F.col(positive), True)).alias("pos"),
        F.count(F.when(~F.col(positive), True)).alias("neg"))
    totals = per_score.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = totals["p"] or 0, totals["n"] or 0
    desc = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    pts = per_score.select(score, F.sum("pos").over(desc).alias("tp"), F.sum("neg").over(desc).alias("fp"))
    pts = pts.select(F.col(score).alias("threshold"),
                     (F.col("tp") / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"),
                     (F.col("fp") / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"))
    auc = None
    if p and n:
        ordered = Window.orderBy(F.col("threshold").desc())
        seg = pts.select("tpr", "fpr",
                         F.coalesce(F.lag("tpr").over(ordered), F.lit(0.0)).alias("tpr0"),
                         F.coalesce(F.lag("fpr").over(ordered), F.lit(0.0)).alias("fpr0"))
        area = seg.agg(F.sum((F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2)).first()[0]
        last = pts.orderBy(F.col("threshold").asc()).select("tpr", "fpr").first()
        auc = (area or 0.0) + (1.0 - last["fpr"]) * (1.0 + last["tpr"]) / 2
    return pts.withColumn("auc", F.lit(auc).cast("double"))
