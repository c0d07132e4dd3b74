"""Class metrics and ranks on small tables made up for the tests."""

import random

from pyspark.sql import functions as F

from commentpulse.operators.evaluation import class_metrics, confusion_matrix
from commentpulse.operators.ranking import global_rank


def test_class_metrics(spark):
    pairs = [(0.0, 0.0)] * 3 + [(0.0, 2.0)] + [(2.0, 0.0)] * 2 + [(2.0, 2.0)] * 4
    scored = spark.createDataFrame(pairs, "label double, prediction double")
    got = {r.label: tuple(r)[1:] for r in class_metrics(confusion_matrix(scored)).collect()}
    assert got == {0.0: (4, 5, 3, 3 / 5, 3 / 4, 2 * 0.6 * 0.75 / 1.35, 0.7), 1.0: (0, 0, 0, None, None, None, 0.7),
                   2.0: (6, 5, 4, 4 / 5, 4 / 6, 2 * 0.8 * (4 / 6) / (0.8 + 4 / 6), 0.7)}
    empty = class_metrics(confusion_matrix(scored.limit(0))).collect()
    assert len(empty) == 3 and all(r.accuracy is None and r.support == 0 for r in empty)


def test_global_rank(spark):
    values = random.Random(5).sample(range(100_000), 3000)
    table = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    got = {r.v: r.rank for r in global_rank(table, [F.col("v").desc()]).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values, reverse=True))}
    assert global_rank(table.limit(0), [F.col("v")]).count() == 0
