"""The versions of a text over time, from repeated and late observations of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# When an observation was made; no two of one thread agree in all three.
SEEN = ["fetched_at", "poll_id", "pos"]
DAY_MICROS = 86_400_000_000


def _join_equal(runs: DataFrame, *group: str) -> DataFrame:
    """Join neighbouring runs of one group that have the same text.

    A run is its first observation (``first``), its text and how many observations it covers.
    """
    order = Window.partitionBy(*group).orderBy("first")
    starts = F.coalesce(~F.col("text").eqNullSafe(F.lag("text").over(order)), F.lit(True)) | (F.row_number().over(order) == 1)
    numbered = runs.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("int")).over(order))
    return numbered.groupBy(*group, "run").agg(F.min("first").alias("first"), F.min_by("text", "first").alias("text"),
                                               F.sum("occurrences").alias("occurrences"))


def text_versions(threads: DataFrame) -> DataFrame:
    """Every text each comment thread has carried, with the times from and to which it was current.

    ``threads`` has one row per observation of a thread.  Observations are first
    joined within each day and then over days, so that a thread seen very often
    is not sorted in one piece.
    """
    seen = threads.select("comment_id", F.floor(F.unix_micros("fetched_at") / DAY_MICROS).alias("day"),
                          F.struct(*SEEN, "video_id").alias("first"), "text", F.lit(1).cast("bigint").alias("occurrences"))
    versions = _join_equal(_join_equal(seen, "comment_id", "day").drop("day", "run"), "comment_id")
    later = Window.partitionBy("comment_id").orderBy("run")
    return versions.select("comment_id", F.col("run").cast("int").alias("version"), "first.video_id", "text",
                           F.col("first.fetched_at").alias("valid_from"), F.lead("first.fetched_at").over(later).alias("valid_to"), "occurrences")
