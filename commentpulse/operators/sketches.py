"""Cheap estimates: distinct counts, quantiles and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Groups that counted words are dealt to.
WORD_GROUPS = 200


def approx_distinct_per_chat(chats: DataFrame) -> DataFrame:
    """Exact message rows and estimated distinct message ids per live chat."""
    return (chats.where(F.col("live_chat_id").isNotNull())
            .groupBy("live_chat_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("message_id", DISTINCT_RSD).alias("approx_distinct")))


def approx_compound_quantiles(results: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of comment compounds per video."""
    q = F.percentile_approx("compound", [0.5, 0.9], QUANTILE_ACCURACY)
    return (results.where((F.col("kind") == "comment") & F.col("source_id").isNotNull())
            .groupBy(F.col("source_id").alias("video_id"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("video_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def frequent_words(tokens: DataFrame, share: float = 0.0045) -> DataFrame:
    """Words making up more than ``share`` of all tokens, with their counts.

    The tokens are read once.  Counting is a partial-then-final aggregate on the
    word, so frequent words are combined map-side before the shuffle.  The counted
    words are then dealt to groups.  A frequent word is also frequent within its
    group, so of each group only these, fewer than 1 / ``share``, and its
    total are left to compare with the total of all.
    """
    n = F.col("approx_count")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("approx_count"))
    group = Window.partitionBy(F.pmod(F.hash("word"), F.lit(WORD_GROUPS)))
    counts = counts.select("*", F.sum(n).over(group).alias("in_group"),
                           (F.row_number().over(group.orderBy(n.desc())) == 1).alias("first"))
    left = counts.where(F.col("first") | (n > F.lit(share) * F.col("in_group")))
    total = F.sum(F.when(F.col("first"), F.col("in_group"))).over(Window.partitionBy())
    return left.withColumn("total", total).where(n > F.lit(share) * F.col("total")).select("word", "approx_count")
