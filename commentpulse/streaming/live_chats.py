"""Following watched videos to their live chats while lookups and chat pages keep arriving.

Both kinds of pages are read as streams, and either may run ahead of the other.
What they say is kept in two keyed tables: the newest chat of each video and the
newest text of each chat message.  Readers join the two, so a message that came
before any lookup of its chat appears with the lookup, and a video that moves
to another chat shows that chat's messages from then on, earlier ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from commentpulse import schemas
from commentpulse.operators.ingest import messages_of_videos
from commentpulse.sources import pages
from commentpulse.sources.buckets import BucketedTables
from commentpulse.streaming.jobs import PAGE_POLL_INTERVAL, start_query

KEYS = {"chats": ["video_id"], "messages": ["live_chat_id", "message_id"]}
CHAT = "video_id string, newest struct<fetched_at:timestamp,poll_id:bigint,live_chat_id:string>"
MESSAGE = "live_chat_id string, message_id string, newest struct<fetched_at:timestamp,poll_id:bigint,pos:int,text:string>"


def merge_live_chats(rows: DataFrame, root: str) -> BucketedTables:
    """Merge lookups (rows with a ``video_id``) and chat messages (without) into the tables at ``root``.

    The newest row of each key wins, so order, lots and repeats make no difference.
    """
    tables = BucketedTables(rows.sparkSession, root, KEYS)
    rows.persist()
    changes = {}
    for table, schema, mine in (("chats", CHAT, F.col("video_id").isNotNull()), ("messages", MESSAGE, F.col("video_id").isNull())):
        key = KEYS[table]
        newest = F.struct("fetched_at", "poll_id", *(["live_chat_id"] if table == "chats" else ["pos", "text"]))
        fresh = rows.where(mine).select(*key, newest.alias("newest"))
        buckets = tables.touched(table, fresh)
        merged = tables.read(table, schema, buckets).unionByName(fresh).groupBy(*key).agg(F.max("newest").alias("newest"))
        changes[table] = (merged, buckets)
    tables.commit(changes)
    rows.unpersist()
    return tables


def follow_live_chats(spark: SparkSession, details_dir: str, chat_pages_dir: str, root: str, checkpoint: str,
                      name: str = "live_chats", trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pick up lookups and chat pages as they land, on a fixed interval, and merge them into the tables at ``root``."""
    def landed(folder: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    lookups = pages.active_chats(landed(details_dir, schemas.VIDEO_DETAILS)).where(F.col("video_id").isNotNull())
    messages = pages.chat_messages(landed(chat_pages_dir, schemas.CHAT_PAGES))
    both = lookups.unionByName(messages, allowMissingColumns=True)
    return start_query(both, name, checkpoint, lambda rows, _: merge_live_chats(rows, root), trigger or {"processingTime": PAGE_POLL_INTERVAL})


def followed_chats(spark: SparkSession, root: str) -> DataFrame:
    """One row per video and message of its present chat."""
    tables = BucketedTables(spark, root, KEYS)
    return messages_of_videos(tables.read("chats", CHAT).select("video_id", "newest.live_chat_id"),
                              tables.read("messages", MESSAGE).select("live_chat_id", "message_id", "newest.text"))
