"""Ingest jobs: landed API pages to rows, joins, and the JSON message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.operators import ingest as ing
from commentpulse.operators import lexicon as lex
from commentpulse.operators import reception
from commentpulse.operators.history import text_versions
from commentpulse.plans.common import output_path, table, word_lists
from commentpulse.sources import pages
from commentpulse.sources.buckets import BucketedTables
from commentpulse.sources.store import append_new


def search_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten video results of every search poll, in the service's order."""
    return pages.search_videos(table(spark, tables_dir, "search_pages"))


def comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten top-level comments of every comment poll."""
    return pages.comment_threads(table(spark, tables_dir, "comment_pages"))


def active_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video lookups that found an active live chat."""
    return pages.active_chats(table(spark, tables_dir, "video_details"))


def chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text messages of every chat page; non-text items go to a side table."""
    chat_pages = table(spark, tables_dir, "chat_pages")
    append_new(pages.chat_side_items(chat_pages), output_path(spark, tables_dir, "chat_side_items"),
               ["poll_id", "pos"])
    return pages.chat_messages(chat_pages)


def video_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A placeholder record per watched video."""
    return pages.video_stubs(table(spark, tables_dir, "video_details"))


def video_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments attached to each video found by search."""
    return ing.video_comments(table(spark, tables_dir, "search_pages"), table(spark, tables_dir, "comment_pages"))


def video_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched video -> current live chat -> its text messages."""
    return ing.video_chat(table(spark, tables_dir, "video_details"), table(spark, tables_dir, "chat_pages"))


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Publish messages to a folder of files, the offline stand-in for a topic.

    With a broker, the same frame goes to ``write.format('kafka')`` with a
    ``value`` column (keyless).  Appends keyed by (kind, poll_id, pos) so a
    rerun publishes nothing twice.
    """
    append_new(messages, path, ["kind", "poll_id", "pos"])


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos, comments and chat messages as one keyless JSON stream."""
    out = ing.publish_messages(table(spark, tables_dir, "search_pages"), table(spark, tables_dir, "comment_pages"),
                               table(spark, tables_dir, "chat_pages"))
    path = output_path(spark, tables_dir, "topic", "published")
    write_topic_files(out, path)
    return spark.read.parquet(path)


def live_chat_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live-chat producer job: stubs, then followed chats' messages."""
    details = table(spark, tables_dir, "video_details")
    chat_pages = table(spark, tables_dir, "chat_pages")
    append_new(pages.chat_side_items(chat_pages), output_path(spark, tables_dir, "chat_side_items"),
               ["poll_id", "pos"])
    path = output_path(spark, tables_dir, "topic", "live_chat")
    write_topic_files(ing.live_chat_capture(details, chat_pages), path)
    return spark.read.parquet(path)


def merge_pages(items: DataFrame, root: str, item_id: str, source_id: str) -> DataFrame:
    """Merge page items into the table at ``root``, keyed by ``item_id``, and read it back.

    The table and the list of merged polls change together, in one step, and only
    in the buckets that the new pages touch.  Pages merged before are recognised by
    their ``poll_id`` and left out.
    """
    tables = BucketedTables(items.sparkSession, root, {"items": [item_id], "polls": ["poll_id"]})
    schema = ing.merged_items_schema(item_id, source_id)
    poll_buckets = tables.touched("polls", items)
    polls = tables.read("polls", "poll_id bigint", poll_buckets)
    fresh = items.join(polls, "poll_id", "left_anti").persist()
    buckets = tables.touched("items", fresh.where(F.col(item_id).isNotNull()))
    if buckets:
        merged = ing.merge_items(tables.read("items", schema, buckets), fresh, item_id, source_id)
        tables.commit({"items": (merged, buckets), "polls": (polls.union(fresh.select("poll_id").distinct()), poll_buckets)})
    fresh.unpersist()
    return tables.read("items", schema)


def latest_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per comment thread, merged from overlapping polls."""
    threads = pages.comment_threads(table(spark, tables_dir, "comment_pages"))
    return ing.latest_comment_threads(
        merge_pages(threads, output_path(spark, tables_dir, "threads_by_id"), "comment_id", "video_id"))


def latest_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per live chat message, merged from overlapping polls."""
    messages = pages.chat_messages(table(spark, tables_dir, "chat_pages"))
    return ing.latest_chat_messages(
        merge_pages(messages, output_path(spark, tables_dir, "chat_messages_by_id"), "message_id", "live_chat_id"))


def merge_history(threads: DataFrame, root: str) -> DataFrame:
    """Merge observations of comment threads into the history at ``root`` and read it back.

    The store keeps every observation beside the versions made of them, so a
    late page can split, extend or insert a version.  Lots may come in any order
    and more than once; only the threads' own buckets are worked out anew.
    """
    tables = BucketedTables(threads.sparkSession, root, {"seen": ["comment_id"], "versions": ["comment_id"]})
    threads = threads.where(F.col("comment_id").isNotNull())
    buckets = tables.touched("seen", threads)
    seen = (tables.read("seen", threads.schema, buckets).unionByName(threads)
            .dropDuplicates(["comment_id", "poll_id", "pos"]).persist())
    versions = text_versions(seen)
    tables.commit({"seen": (seen, buckets), "versions": (versions, buckets)})
    seen.unpersist()
    return tables.read("versions", versions.schema)


def comment_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text a comment thread has carried and when it was current."""
    return merge_history(pages.comment_threads(table(spark, tables_dir, "comment_pages")), output_path(spark, tables_dir, "comment_history"))


def poll_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each comment poll repeats threads already fetched."""
    return ing.poll_overlap(pages.comment_threads(table(spark, tables_dir, "comment_pages")))


def sentiment_by_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment sentiment of the videos each search term found."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    search = pages.search_videos(table(spark, tables_dir, "search_pages"))
    query_videos = search.select("query", "video_id").distinct()
    comments = (ing.video_comments(table(spark, tables_dir, "search_pages"), table(spark, tables_dir, "comment_pages"))
                .where(F.col("comment_id").isNotNull())
                .select("video_id", "comment_id", F.coalesce(F.col("text"), F.lit("")).alias("text")))
    scored = lex.polarity_scores(comments, lexicon, modifiers, key=["video_id", "comment_id"])
    # Comments are summed per video first, so a video with very many of them joins as one row.
    per_video = scored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("compound") * 100).alias("compound"),
        F.count(F.when(F.col("compound") <= -0.05, True)).alias("negative"))
    per_query = (query_videos.join(per_video, "video_id").groupBy("query")
                 .agg(F.sum("n").alias("comments"), (F.sum("compound") / F.sum("n")).alias("mean_compound"),
                      (F.sum("negative") / F.sum("n")).alias("negative_share")))
    videos = query_videos.groupBy("query").agg(F.count(F.lit(1)).alias("videos"))
    return (videos.join(per_query, "query", "left")
            .select("query", "videos", F.coalesce(F.col("comments"), F.lit(0)).alias("comments"),
                    "mean_compound", "negative_share"))


def video_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, likes and mood of every video found by search."""
    return reception.video_reception(search_videos(spark, tables_dir), pages.liked_threads(table(spark, tables_dir, "comment_pages")),
                                     *word_lists(spark, tables_dir))
