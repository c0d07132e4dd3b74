"""How each video found by search is received: its current comments, their likes and their mood."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commentpulse.operators import lexicon as lex
from commentpulse.operators.ingest import latest

OCCURRENCE = ("fetched_at", "poll_id", "pos")


def current_comments(threads: DataFrame) -> DataFrame:
    """Each thread as its newest occurrence shows it; threads without an id, or whose text is gone, are left out."""
    newest = latest(F.struct("video_id", "text", F.coalesce("likes", F.lit(0)).alias("likes")), *OCCURRENCE)
    return (threads.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(newest.alias("newest"))
            .select("comment_id", "newest.*").where(F.col("text").isNotNull()))


def video_reception(videos: DataFrame, threads: DataFrame, lexicon: DataFrame, modifiers: DataFrame | lex.WordRules) -> DataFrame:
    """Per video: its newest title, its comments and likes, and their mean compound, plain and weighted by likes.

    ``videos`` and ``threads`` are rows of search and comment pages, in any order
    and with repeats.  Comments are summed per video before they meet the videos,
    so one with very many of them joins as a single row.  Compounds are added as
    whole ten-thousandths, so the order of rows can't change a mean.
    """
    scored = lex.polarity_scores(current_comments(threads), lexicon, modifiers, key="comment_id", carry=["video_id", "likes"])
    compound = F.round(F.col("compound") * 10_000).cast("decimal(38,0)")
    sums = scored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("likes").alias("likes"),
        F.sum(compound).cast("double").alias("plain"), F.sum(compound * F.col("likes")).cast("double").alias("liked"))
    titles = videos.groupBy("video_id").agg(latest("title", *OCCURRENCE).alias("title"))
    return titles.join(sums, "video_id", "left").select(
        "video_id", "title", F.coalesce("comments", F.lit(0)).alias("comments"), F.coalesce("likes", F.lit(0)).alias("likes"),
        (F.col("plain") / F.col("comments") / 100).alias("mean_compound"),
        F.try_divide(F.col("liked"), F.col("likes") * 100).alias("liked_compound"))
