"""The audience of live streams beside the mood of their chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Messages meet the lookups of their chat within slots of this length, which also spreads a busy chat.
SLOT_MICROS = 600_000_000


def _slot(time: str) -> Column:
    return F.floor(F.unix_micros(time) / SLOT_MICROS)


def chat_lookups(video_details: DataFrame) -> DataFrame:
    """Lookups that found an active chat, with the viewers they saw and the time and viewers of the next one."""
    live = F.get("items", 0)["liveStreamingDetails"]
    found = (video_details.select("poll_id", "video_id", live["activeLiveChatId"].alias("live_chat_id"), "fetched_at",
                                  live["concurrentViewers"].alias("viewers"))
             .where(F.length("live_chat_id") > 0))
    order = Window.partitionBy("video_id", "live_chat_id").orderBy("fetched_at", "poll_id")
    return found.withColumns({"until": F.lead("fetched_at").over(order), "next_viewers": F.lead("viewers").over(order)})


def lookups_of_messages(messages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each message with the ``poll_id`` of the lookup of its chat that was the latest at the time, for each video with that chat.

    A lookup is filed under the slot in which it was made, and under each later
    slot that has messages and begins while it is the latest.  Messages are
    compared with the lookups of their own slot only.
    """
    spans = (lookups.where("until is null or until > fetched_at")
             .select("video_id", "live_chat_id", F.struct("poll_id", F.col("fetched_at").alias("since"), "until").alias("span")))
    own = spans.select("live_chat_id", _slot("span.since").alias("slot"), "span")
    busy = messages.select(F.col("source_id").alias("live_chat_id"), _slot("event_time").alias("slot")).distinct()
    starts = (spans.select("video_id", "live_chat_id").distinct().join(busy, "live_chat_id")
              .select("video_id", "live_chat_id", "slot", F.timestamp_micros(F.col("slot") * SLOT_MICROS).alias("at"),
                      F.lit(None).cast(spans.schema["span"].dataType).alias("span")))
    ticks = spans.select("video_id", "live_chat_id", F.lit(None).cast("bigint").alias("slot"), F.col("span.since").alias("at"), "span").union(starts)
    latest = F.last("span", ignorenulls=True).over(Window.partitionBy("video_id", "live_chat_id").orderBy("at", F.col("slot").asc_nulls_first()))
    going_on = ticks.withColumn("span", latest).where("slot is not null and span is not null").select("live_chat_id", "slot", "span")
    filed = own.union(going_on).distinct()
    m = messages.select(F.col("source_id").alias("live_chat_id"), _slot("event_time").alias("slot"), "event_time", "compound")
    return (m.join(filed, ["live_chat_id", "slot"])
            .where("event_time >= span.since and (span.until is null or event_time < span.until)").select("span.poll_id", "compound"))


def audience_mood(lookups: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Per lookup: viewers, their change until the next lookup, and the number and mean compound of the messages in between.

    The messages are read twice, for the slots that have any and for the comparison, so what is
    needed of them is kept, and they are scored once.
    """
    chat_messages = chat_messages.select("source_id", "event_time", "compound").checkpoint()
    mood = (lookups_of_messages(chat_messages, lookups).groupBy("poll_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("compound").alias("mean_compound")))
    return lookups.join(mood, "poll_id", "left").select(
        "poll_id", "video_id", "live_chat_id", "fetched_at", "viewers", (F.col("next_viewers") - F.col("viewers")).alias("viewers_change"),
        F.coalesce("messages", F.lit(0)).alias("messages"), "mean_compound")
