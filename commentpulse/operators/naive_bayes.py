"""Exact class scores of the hashed multinomial naive Bayes, from aggregates.

For class c: prior = ln((n_c + 1) / (n + C)); for bucket j,
theta = ln((w_cj + 1) / (w_c + B)) with w_cj the summed TF-IDF weights of class
c in bucket j and w_c their total; a row scores prior + sum(weight * theta).
Everything is a group-by over (class, bucket) rows -- the model is never
materialised as a dense matrix.  Tables with one row per bucket are bounded by
the number of buckets and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commentpulse.operators import features as feat
from commentpulse.operators.models import CLASS_NAMES

SMOOTHING = 1.0


def term_scores(training: DataFrame, holdout: DataFrame, buckets: int = feat.HASH_BUCKETS) -> DataFrame:
    n_classes = len(CLASS_NAMES)
    train_counts = feat.hashed_term_counts(feat.tokenize_words(training), buckets=buckets)
    n = training.count()
    df = train_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("bucket", F.log((F.lit(float(n)) + 1) / (F.col("df") + 1)).alias("idf"))
    train_w = (train_counts.join(F.broadcast(idf), "bucket")
               .join(training.select("review_id", "label"), "review_id")
               .select("label", "bucket", (F.col("count") * F.col("idf")).alias("w")))
    w_cj = train_w.groupBy("label", "bucket").agg(F.sum("w").alias("w_cj"))
    w_c = {r["label"]: r["w_c"] for r in train_w.groupBy("label").agg(F.sum("w").alias("w_c")).collect()}
    n_c = {r["label"]: r["n_c"] for r in training.groupBy("label").agg(F.count(F.lit(1)).alias("n_c")).collect()}
    import math
    prior = {c: math.log((n_c.get(float(c), 0) + SMOOTHING) / (n + n_classes * SMOOTHING)) for c in CLASS_NAMES}
    base = {c: math.log(SMOOTHING / (w_c.get(float(c), 0.0) + buckets * SMOOTHING)) for c in CLASS_NAMES}
    # Per bucket, how much each class's theta exceeds its value for an unseen bucket.
    lift = (w_cj.groupBy("bucket").pivot("label", [float(c) for c in CLASS_NAMES]).agg(F.first("w_cj")))
    lift = lift.select("bucket", *[
        (F.log((F.coalesce(F.col(f"`{float(c)}`"), F.lit(0.0)) + SMOOTHING)
               / F.lit(w_c.get(float(c), 0.0) + buckets * SMOOTHING)) - F.lit(base[c])).alias(f"lift{c}")
        for c in CLASS_NAMES])
    hold_counts = feat.hashed_term_counts(feat.tokenize_words(holdout.select("review_id", "text")), buckets=buckets)
    hold_w = hold_counts.join(F.broadcast(idf), "bucket", "left").select(
        "review_id", "bucket", (F.col("count") * F.coalesce(F.col("idf"), F.log(F.lit(float(n) + 1)))).alias("w"))
    sums = (hold_w.join(F.broadcast(lift), "bucket", "left")
            .groupBy("review_id")
            .agg(F.sum("w").alias("w_total"),
                 *[F.sum(F.col("w") * F.coalesce(F.col(f"lift{c}"), F.lit(0.0))).alias(f"s{c}") for c in CLASS_NAMES]))
    rows = holdout.select("review_id").join(sums, "review_id", "left")
    w_total = F.coalesce(F.col("w_total"), F.lit(0.0))
    scores = {c: F.lit(prior[c]) + w_total * F.lit(base[c]) + F.coalesce(F.col(f"s{c}"), F.lit(0.0))
              for c in CLASS_NAMES}
    out = rows.select("review_id", *[scores[c].alias(f"score_{CLASS_NAMES[c]}") for c in CLASS_NAMES])
    neg, neu, pos = (F.col(f"score_{CLASS_NAMES[c]}") for c in (0, 1, 2))
    pred = F.when((neg >= neu) & (neg >= pos), 0.0).when(neu >= pos, 1.0).otherwise(2.0)
    return out.withColumn("prediction", pred)
