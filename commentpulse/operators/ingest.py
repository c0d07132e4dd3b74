"""Joins and unions of the ingest graph: videos -> comments, videos -> chats ->
messages, and the keyless JSON message stream the producers publish.

One video or chat may hold a large share of all items.  Where items meet their
video or chat, a salt from the item's own id therefore joins the key, and the
short list of ids is repeated once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.sources import pages


def latest(value: Column | str, *order: str) -> Column:
    """The value of the row with the largest ``order`` (ties by later keys)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.struct(*[F.col(o) for o in order]))


#: Parts into which the comments of one video, or the messages of one chat, are dealt.
SALTS = 64


def salt(item_id: str) -> Column:
    """The part of its video or chat that an item belongs to."""
    return F.pmod(F.xxhash64(item_id), F.lit(SALTS)).cast("int").alias("salt")


def for_each_salt(ids: DataFrame) -> DataFrame:
    """Videos or chats, once for each part of their items."""
    return ids.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))


def video_comments(search_pages: DataFrame, comment_pages: DataFrame) -> DataFrame:
    """Each video found by search with the comments fetched for it.

    One row per (video_id, comment_id) with the text of the latest occurrence
    and the number of polls; a found video without comments keeps one row
    with null comment and 0 polls.
    """
    videos = pages.search_videos(search_pages).select("video_id").distinct()
    threads = pages.comment_threads(comment_pages)
    per_pair = (threads.select("*", salt("comment_id"))
                .join(for_each_salt(videos), ["video_id", "salt"], "left_semi")
                .groupBy("video_id", "salt", "comment_id")
                .agg(latest("text", "fetched_at", "poll_id").alias("text"),
                     F.count(F.lit(1)).alias("polls")).drop("salt"))
    without = (videos.join(threads.select("video_id").distinct(), "video_id", "left_anti")
               .select("video_id", F.lit(None).cast("string").alias("comment_id"),
                       F.lit(None).cast("string").alias("text"), F.lit(0).cast("bigint").alias("polls")))
    return per_pair.unionByName(without)


def current_chats(video_details: DataFrame) -> DataFrame:
    """Per video, the chat id of its latest successful lookup."""
    return (pages.active_chats(video_details).groupBy("video_id")
            .agg(latest("live_chat_id", "fetched_at", "poll_id").alias("live_chat_id")))


def messages_of_videos(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Each video (``video_id``, ``live_chat_id``) with its chat's messages, of which there is one row each."""
    return (for_each_salt(chats).join(messages.select("*", salt("message_id")), ["live_chat_id", "salt"])
            .select("video_id", "message_id", "live_chat_id", "text"))


def video_chat(video_details: DataFrame, chat_pages: DataFrame) -> DataFrame:
    """Follow each video to its current chat and on to the chat's messages."""
    chats = current_chats(video_details)
    messages = (pages.chat_messages(chat_pages).select("*", salt("message_id"))
                .join(for_each_salt(chats.select("live_chat_id").distinct()), ["live_chat_id", "salt"], "left_semi")
                .groupBy("live_chat_id", "salt", "message_id")
                .agg(latest("text", "fetched_at", "poll_id", "pos").alias("text")))
    return messages_of_videos(chats, messages.drop("salt"))


def to_json_bytes(*cols: str) -> Column:
    """One JSON object with exactly these keys (nulls written as JSON null), as UTF-8 bytes."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), "UTF-8")


VIDEO_KEYS = ("video_id", "title", "description")
COMMENT_KEYS = ("video_id", "comment_id", "text")
CHAT_KEYS = ("live_chat_id", "message_id", "text")


def publish_messages(search_pages: DataFrame, comment_pages: DataFrame, chat_pages: DataFrame) -> DataFrame:
    """Videos, comments and chat messages as one keyless JSON message stream.

    Union-all: duplicates are kept, one message per source row, identified by
    its kind, poll and position.
    """
    videos = pages.search_videos(search_pages).select(
        F.lit("video").alias("kind"), "poll_id", "pos", to_json_bytes(*VIDEO_KEYS).alias("value"))
    comments = pages.comment_threads(comment_pages).select(
        F.lit("comment").alias("kind"), "poll_id", "pos", to_json_bytes(*COMMENT_KEYS).alias("value"))
    chats = pages.chat_messages(chat_pages).select(
        F.lit("chat").alias("kind"), "poll_id", "pos", to_json_bytes(*CHAT_KEYS).alias("value"))
    return videos.unionByName(comments).unionByName(chats)


def live_chat_capture(video_details: DataFrame, chat_pages: DataFrame) -> DataFrame:
    """The live-chat producer as one job: a video stub per lookup, then the
    text messages of every chat some lookup resolved, as JSON messages."""
    stubs = video_details.select(
        F.lit("video").alias("kind"), "poll_id", F.lit(0).alias("pos"),
        F.encode(F.to_json(F.struct(F.col("video_id"), F.lit(pages.STUB_TITLE).alias("title"),
                                    F.lit(pages.STUB_DESCRIPTION).alias("description")),
                           {"ignoreNullFields": "false"}), "UTF-8").alias("value"))
    followed = pages.active_chats(video_details).select("live_chat_id").distinct()
    chats = (pages.chat_messages(chat_pages).join(followed, "live_chat_id", "left_semi")
             .select(F.lit("chat").alias("kind"), "poll_id", "pos", to_json_bytes(*CHAT_KEYS).alias("value")))
    return stubs.unionByName(chats)


def merge_items(state: DataFrame | None, items: DataFrame, item_id: str, source_id: str) -> DataFrame:
    """Merge page items into the current row of each ``item_id``.

    The row holds what later merges need: the newest occurrence, the first and
    last time seen, the number of polls and the smallest and largest text.  All
    are order-free aggregates, so pages may be merged in any order and split.
    ``items`` must leave out pages merged before, or ``polls`` counts them again.
    """
    rows = items.where(F.col(item_id).isNotNull()).select(
        item_id, F.struct("fetched_at", "poll_id", "pos", source_id, "text").alias("newest"),
        F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("bigint").alias("polls"), F.col("text").alias("low_text"), F.col("text").alias("high_text"))
    rows = rows if state is None else state.unionByName(rows)
    return rows.groupBy(item_id).agg(
        F.max("newest").alias("newest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("polls").alias("polls"), F.min("low_text").alias("low_text"), F.max("high_text").alias("high_text"))


def merged_items_schema(item_id: str, source_id: str) -> str:
    """The columns of ``merge_items``."""
    return (f"{item_id} string, newest struct<fetched_at:timestamp,poll_id:bigint,pos:int,{source_id}:string,text:string>, "
            "first_seen timestamp, last_seen timestamp, polls bigint, low_text string, high_text string")


def latest_comment_threads(merged: DataFrame) -> DataFrame:
    """One current row per comment thread, from ``merge_items``."""
    return merged.select("comment_id", "newest.video_id", "newest.text", "first_seen", "last_seen", "polls",
                         F.coalesce(F.col("low_text") != F.col("high_text"), F.lit(False)).alias("edited"))


def latest_chat_messages(merged: DataFrame) -> DataFrame:
    """One current row per live chat message, from ``merge_items``."""
    return merged.select("message_id", "newest.live_chat_id", "newest.text", "first_seen", "last_seen", "polls")


def poll_overlap(threads: DataFrame) -> DataFrame:
    """Per comment poll: items, items new to the video, and the overlap share.

    A row is new when no earlier page of the same video (smaller fetched_at,
    ties by smaller poll_id) carried its thread.  Each (video, thread) pair's
    first page is found with one aggregate and joined back -- no pairwise
    comparison of polls.  Rows without a thread id always count as new.
    """
    first = (threads.where(F.col("comment_id").isNotNull())
             .groupBy("video_id", "comment_id")
             .agg(F.min(F.struct("fetched_at", "poll_id")).alias("first_page")))
    is_new = (F.col("comment_id").isNull()
              | ((F.col("first_page.fetched_at") == F.col("fetched_at"))
                 & (F.col("first_page.poll_id") == F.col("poll_id"))))
    return (threads.join(first, ["video_id", "comment_id"], "left")
            .groupBy("poll_id", "video_id", "fetched_at")
            .agg(F.count(F.lit(1)).alias("items"), F.count(F.when(is_new, True)).alias("new_items"))
            .select("poll_id", "video_id", "fetched_at", "items", "new_items",
                    (1 - F.col("new_items") / F.col("items")).alias("overlap_share")))
