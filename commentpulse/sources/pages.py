"""Flatten landed API response pages into rows.

Every page is one row with an ``items`` array.  Per-page ranking and caps
("the first ten videos of a search") are array operations inside the row, so
flattening never shuffles: ``filter`` + ``slice`` + ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The service's item kind for a video search result.
VIDEO_KIND = "tube#video"
# Results kept per search page and comment threads kept per comment page.
SEARCH_RESULTS_PER_PAGE = 10
THREADS_PER_PAGE = 10
# The placeholder title and description the live-chat producer sends for a
# watched video.
STUB_TITLE = "Video Title"
STUB_DESCRIPTION = "Video Description"


def search_videos(search_pages: DataFrame, per_page: int = SEARCH_RESULTS_PER_PAGE) -> DataFrame:
    """The first ``per_page`` video results of each search poll, in order.

    Only items of kind video with a video id count; ``pos`` ranks the counted
    items 1..k.  Repeats across polls and queries are kept.
    """
    videos = F.filter("items", lambda x: (x["id"]["kind"] == VIDEO_KIND) & x["id"]["videoId"].isNotNull())
    kept = F.slice(videos, 1, per_page)
    return (search_pages.select("poll_id", "query", "fetched_at", F.posexplode(kept).alias("i", "item"))
            .select("poll_id", (F.col("i") + 1).cast("int").alias("pos"), "query", "fetched_at",
                    F.col("item.id.videoId").alias("video_id"),
                    F.col("item.snippet.title").alias("title"),
                    F.col("item.snippet.description").alias("description")))


def liked_threads(comment_pages: DataFrame, per_page: int = THREADS_PER_PAGE) -> DataFrame:
    """``comment_threads`` with the ``likes`` each comment had when it was fetched, null if the page gives none."""
    kept = F.slice("items", 1, per_page)
    return (comment_pages.select("poll_id", "video_id", "fetched_at", F.posexplode(kept).alias("i", "item"))
            .select("poll_id", (F.col("i") + 1).cast("int").alias("pos"), "video_id", "fetched_at",
                    F.col("item.id").alias("comment_id"),
                    F.col("item.snippet.topLevelComment.snippet.textDisplay").alias("text"),
                    F.col("item.snippet.topLevelComment.snippet.likeCount").alias("likes")))


def comment_threads(comment_pages: DataFrame, per_page: int = THREADS_PER_PAGE) -> DataFrame:
    """The first ``per_page`` top-level comments of each comment poll.

    ``text`` is null when any level of the nested snippet is missing; such
    rows are kept here and rejected when decoded downstream.
    """
    return liked_threads(comment_pages, per_page).drop("likes")


def active_chats(video_details: DataFrame) -> DataFrame:
    """Lookups whose first item names an active, non-empty live chat id."""
    chat = F.get(F.col("items"), 0)["liveStreamingDetails"]["activeLiveChatId"]
    return (video_details.select("poll_id", "video_id", "fetched_at", chat.alias("live_chat_id"))
            .where(F.col("live_chat_id").isNotNull() & (F.length("live_chat_id") > 0)))


def _chat_items(chat_pages: DataFrame) -> DataFrame:
    return (chat_pages.select("poll_id", "live_chat_id", "fetched_at", F.posexplode("items").alias("i", "item"))
            .select("poll_id", (F.col("i") + 1).cast("int").alias("pos"), "live_chat_id", "fetched_at",
                    F.col("item.id").alias("message_id"),
                    F.col("item.snippet.type").alias("type"),
                    F.col("item.snippet.textMessageDetails").alias("details")))


def chat_messages(chat_pages: DataFrame) -> DataFrame:
    """Text messages of live chat pages, one row per text item.

    ``pos`` counts every item of the page.  Non-text items (super chats,
    sponsor events, deletions) are set aside one by one; see
    ``chat_side_items``.
    """
    return (_chat_items(chat_pages).where(F.col("details").isNotNull())
            .select("poll_id", "pos", "live_chat_id", "fetched_at", "message_id",
                    F.col("details.messageText").alias("text")))


def chat_side_items(chat_pages: DataFrame) -> DataFrame:
    """The non-text chat items ``(poll_id, pos, type)`` for the side table."""
    return _chat_items(chat_pages).where(F.col("details").isNull()).select("poll_id", "pos", "type")


def video_stubs(video_details: DataFrame) -> DataFrame:
    """One placeholder video record per watched (looked-up) video id."""
    return (video_details.where(F.col("video_id").isNotNull()).select("video_id").distinct()
            .select("video_id", F.lit(STUB_TITLE).alias("title"), F.lit(STUB_DESCRIPTION).alias("description")))
