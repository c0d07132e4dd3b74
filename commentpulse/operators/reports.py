"""Summaries and views over scored and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from commentpulse.functions import display
from commentpulse.functions.times import from_utc_text, hour_start
from commentpulse.operators.ranking import global_rank, top_k

RESULT_FIELDS = ["text", "negative_percentage", "neutral_percentage", "positive_percentage",
                 "compound", "sentiment"]


def _label_counts():
    return [F.count(F.when(F.col("sentiment") == lab, True)).alias(lab)
            for lab in ("positive", "neutral", "negative")]


def sentiment_by_video(results: DataFrame) -> DataFrame:
    """Label counts and mean compound of comments per video.

    The hot video is handled by map-side partial aggregation; the distinct
    count is planned on (video, comment) pairs, which spread evenly.
    """
    return (results.where((F.col("kind") == "comment") & F.col("source_id").isNotNull())
            .groupBy(F.col("source_id").alias("video_id"))
            .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("item_id").alias("distinct_comments"),
                 *_label_counts(), F.avg("compound").alias("mean_compound")))


def sentiment_by_window(results: DataFrame, minutes: int = 5) -> DataFrame:
    """Label counts and mean compound per event-time tumbling window and kind."""
    w = F.window("event_time", f"{minutes} minutes")
    return (results.groupBy(w.start.alias("window_start"), "kind")
            .agg(F.count(F.lit(1)).alias("messages"), *_label_counts(),
                 F.avg("compound").alias("mean_compound")))


def chat_sentiment_by_minute(results: DataFrame) -> DataFrame:
    """Messages, negative share and mean compound per live chat and minute."""
    return (results.where((F.col("kind") == "chat") & F.col("source_id").isNotNull())
            .groupBy(F.col("source_id").alias("live_chat_id"),
                     F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.avg(F.when(F.col("sentiment") == "negative", 1.0).otherwise(0.0)).alias("negative_share"),
                 F.avg("compound").alias("mean_compound")))


def sentiment_trend_by_video(results: DataFrame, active_chats: DataFrame, negative_mean: int = -5) -> DataFrame:
    """Messages and mean compound per video and hour, with a flag on hours that turn negative.

    A video's messages are its comments and those of every live chat found for
    it.  Messages are summed per source and hour before they meet the videos, so
    a busy chat is small by then.  Sums are exact: compounds have two decimals.
    """
    hourly = (results.where(F.col("source_id").isNotNull() & F.col("kind").isin("comment", "chat"))
              .groupBy("kind", "source_id", F.date_trunc("hour", "event_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("compound").cast("decimal(9,2)")).alias("total")))
    chats = active_chats.select(F.lit("chat").alias("kind"), F.col("live_chat_id").alias("source_id"), "video_id").distinct()
    sums = (hourly.join(chats, ["kind", "source_id"], "left")
            .withColumn("video_id", F.when(F.col("kind") == "comment", F.col("source_id")).otherwise(F.col("video_id")))
            .where(F.col("video_id").isNotNull())
            .groupBy("video_id", "hour").agg(F.sum("n").alias("messages"), F.sum("total").alias("total")))
    negative = F.col("total") <= F.col("messages") * negative_mean
    before = F.lag(negative).over(Window.partitionBy("video_id").orderBy("hour"))
    return sums.select("video_id", "hour", "messages", (F.col("total").cast("double") / F.col("messages")).alias("mean_compound"),
                       (negative & F.coalesce(~before, F.lit(False))).alias("turned_negative"))


def duplicate_comment_text(texts: DataFrame, min_threads: int = 3) -> DataFrame:
    """Comment texts that at least ``min_threads`` threads carried, with thread counts per video.

    Texts that differ only in case or white space are the same; blank ones are left out.
    """
    compared = F.trim(F.regexp_replace(F.lower("text"), r"[ \t\n\r\f\x0B]+", " "))
    carried = (texts.where((F.col("kind") == "comment") & F.col("source_id").isNotNull() & F.col("item_id").isNotNull())
               .select(compared.alias("text"), F.col("source_id").alias("video_id"), "item_id").where("text <> ''").distinct())
    repeated = (carried.groupBy("text").agg(F.count_distinct("item_id").alias("total_threads"), F.count_distinct("video_id").alias("videos"))
                .where(F.col("total_threads") >= min_threads))
    return (carried.groupBy("text", "video_id").agg(F.count(F.lit(1)).alias("threads")).join(repeated, "text")
            .select("text", "video_id", "threads", "total_threads", "videos"))


def top_negative_videos(by_video: DataFrame, min_comments: int = 20, k: int = 10) -> DataFrame:
    """The k videos with the largest negative share among well-commented ones."""
    ranked = (by_video.where(F.col("comments") >= min_comments)
              .select("video_id", "comments", (F.col("negative") / F.col("comments")).alias("negative_share")))
    order = [F.col("negative_share").desc(), F.col("comments").desc(), F.col("video_id").asc()]
    return top_k(ranked, order, k).select("rank", "video_id", "comments", "negative_share")


# Rows that one task may rank.
TOP_ROWS = 10_000


def newest_first_order():
    return [F.col("seq").desc_nulls_last(), F.col("stored_at").desc(), F.col("doc_id").desc()]


def results_newest_first(stored: DataFrame) -> DataFrame:
    """Every stored result with its 1-based newest-first rank."""
    return global_rank(stored, newest_first_order(), "rank")


def results_page(stored: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the newest-first results (ranks in ((page-1)*size, page*size]).

    The first pages need only few rows, so they are a distributed top-k.  For a
    page further down the whole table is ranked; to read many of these, sort the
    results once with ``sources.sorted_rows``.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    if page * size <= TOP_ROWS:
        ranked = top_k(stored, newest_first_order(), page * size, "rank").withColumn("rank", F.col("rank").cast("long"))
    else:
        ranked = results_newest_first(stored)
    return ranked.where(F.col("rank").between((page - 1) * size + 1, page * size)).select(*stored.columns, "rank")


def results_display(stored: DataFrame, *first: str) -> DataFrame:
    """Whole-number percentages with '%' and a colour per label, after the columns named in ``first``."""
    return stored.select(
        *first, "doc_id", "seq", "text",
        display.whole_percent(F.col("negative_percentage")).alias("negative"),
        display.whole_percent(F.col("neutral_percentage")).alias("neutral"),
        display.whole_percent(F.col("positive_percentage")).alias("positive"),
        display.whole_percent(F.col("compound")).alias("compound"),
        "sentiment", display.label_color(F.col("sentiment")).alias("color"))


def dashboard_page(stored: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """The dashboard read path: newest first, one page, formatted."""
    return results_display(results_page(stored, page, size), "rank").drop("seq")


def complete_results(stored: DataFrame) -> DataFrame:
    cond = None
    for c in RESULT_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def valid_results(stored: DataFrame) -> DataFrame:
    """Documents carrying all six result fields, unchanged."""
    return stored.where(complete_results(stored))


def invalid_results(stored: DataFrame) -> DataFrame:
    """Documents missing a result field, for the reject table."""
    return (stored.where(~complete_results(stored))
            .select("doc_id", F.lit("missing_field").alias("reason")))


def stored_label_summary(stored: DataFrame) -> DataFrame:
    """Documents, distinct messages and mean compound per stored label."""
    return (stored.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("seq").alias("distinct_seq"),
                 F.avg("compound").alias("mean_compound")))


COPY_KEY = ["seq", "text", "negative_percentage", "neutral_percentage", "positive_percentage",
            "compound", "sentiment"]


def stored_results_dedup(stored: DataFrame) -> DataFrame:
    """One document per group of identical stored results, with the group size.

    Copies share seq and all result fields (nulls compare equal; grouping
    treats nulls as equal).  The earliest stored document survives.
    """
    cols = stored.columns
    named = (stored.where(F.col("seq").isNotNull())
             .groupBy(*COPY_KEY)
             .agg(F.min(F.struct("stored_at", "doc_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .select(F.col("first.doc_id").alias("doc_id"), *COPY_KEY,
                     F.col("first.stored_at").alias("stored_at"), "copies"))
    unnamed = stored.where(F.col("seq").isNull()).select(*cols, F.lit(1).cast("long").alias("copies"))
    return named.select(*cols, "copies").unionByName(unnamed)


def text_report(results: DataFrame) -> DataFrame:
    """The console report of each scored message."""
    return results.select("seq", display.report_text(
        F.col("text"), F.col("negative_percentage"), F.col("neutral_percentage"),
        F.col("positive_percentage")).alias("report"))


def prediction_trend(predictions: DataFrame, labels: list[str]) -> DataFrame:
    """Saved predictions per UTC hour of their creation, in all and by sentiment.

    ``labels`` is the label index of the model that made them: the sentiment at
    place i stands for class i.
    """
    sentiment = F.get(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int"))
    counts = (predictions.groupBy(hour_start(from_utc_text(F.col("created_at"))).alias("hour"), sentiment.alias("sentiment"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("hour").agg(F.sum("n").alias("predictions"),
                                      F.map_from_entries(F.collect_list(F.struct("sentiment", "n"))).alias("by_sentiment"))
