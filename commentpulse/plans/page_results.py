"""From landed pages to current results: one scored row per comment and chat message.

A comment counts once some search has found its video, a chat message once some
lookup has found its chat active.  Pages may land in any order, so items whose
video or chat isn't known yet wait in a table of their own and are released by
the page that makes it known.  Each lot of pages is merged in one step: results,
rejects, known sources and waiting items change together or not at all, and only
in the buckets that the lot touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.operators import lexicon as lex
from commentpulse.operators.ingest import for_each_salt, salt
from commentpulse.plans.common import output_path, rules_version, table, word_lists
from commentpulse.sources import pages
from commentpulse.sources.buckets import BucketedTables

KEYS = {"results": ["kind", "item_id"], "rejects": ["kind", "item_id"], "sources": ["kind", "source_id"],
        "waiting": ["kind", "source_id"], "side_items": ["poll_id"]}
SOURCE = "kind string, source_id string"
SIDE_ITEM = "poll_id bigint, pos int, type string"
# Occurrences of an item are ordered by the first three of these.
OCCURRENCE = ["fetched_at", "poll_id", "pos", "source_id", "text"]
ITEM = "kind string, item_id string, fetched_at timestamp, poll_id bigint, pos int, source_id string, text string"
RESULT = ITEM + ", " + ", ".join(f"{c} {'string' if c == 'sentiment' else 'double'}" for c in lex.RESULT_COLUMNS)
OUTPUT = ["kind", "item_id", "source_id", "text", *lex.RESULT_COLUMNS]


def _items(comment_pages: DataFrame, chat_pages: DataFrame) -> DataFrame:
    comments = pages.comment_threads(comment_pages).select(
        F.lit("comment").alias("kind"), F.col("comment_id").alias("item_id"), "fetched_at", "poll_id", "pos",
        F.col("video_id").alias("source_id"), "text")
    chats = pages.chat_messages(chat_pages).select(
        F.lit("chat").alias("kind"), F.col("message_id").alias("item_id"), "fetched_at", "poll_id", "pos",
        F.col("live_chat_id").alias("source_id"), "text")
    return comments.unionByName(chats).where(F.col("item_id").isNotNull())


def _newest(rows: DataFrame, *key: str) -> DataFrame:
    """The newest row of each key; of one occurrence, the row that has been scored."""
    values = [c for c in rows.columns if c not in key and c not in OCCURRENCE]
    order = [c for c in OCCURRENCE if c not in key] + values
    return rows.groupBy(*key).agg(F.max(F.struct(*order)).alias("w")).select(*key, *[f"w.{c}" for c in order])


def merge_page_results(root: str, lexicon: DataFrame, rules: lex.WordRules, search_pages: DataFrame,
                       video_details: DataFrame, comment_pages: DataFrame, chat_pages: DataFrame) -> BucketedTables:
    """Merge one lot of pages into the tables at ``root``; any of the four may be empty.

    The order of lots and repeated pages make no difference.  Only items that
    are new or have a newer text are scored.
    """
    tables = BucketedTables(lexicon.sparkSession, root, KEYS)
    found = (pages.search_videos(search_pages).select(F.lit("comment").alias("kind"), F.col("video_id").alias("source_id"))
             .union(pages.active_chats(video_details).select(F.lit("chat"), "live_chat_id")).distinct())
    items = _items(comment_pages, chat_pages)
    known = tables.read("sources", SOURCE, tables.touched("sources", items.select("kind", "source_id").union(found)))
    new = found.join(known, ["kind", "source_id"], "left_anti").persist()
    new_buckets = tables.touched("sources", new)

    # A video or chat may hold a large share of all items, so a part of the item's id joins the key.
    counted = for_each_salt(known.union(new)).withColumn("counts", F.lit(True))
    items = items.withColumn("salt", salt("item_id")).join(counted, ["kind", "source_id", "salt"], "left").drop("salt").persist()
    unknown = items.where("counts is null").drop("counts")
    waiting_buckets = sorted({*new_buckets, *tables.touched("waiting", unknown)})
    waiting = tables.read("waiting", ITEM, waiting_buckets)
    released = waiting.join(F.broadcast(new) if new.count() < 100_000 else new, ["kind", "source_id"], "left_semi")
    still = waiting.join(new, ["kind", "source_id"], "left_anti")
    still = _newest(still.unionByName(unknown), "kind", "source_id", "item_id")

    current = items.where("counts").drop("counts").unionByName(released)
    buckets = tables.touched("results", current)
    state = tables.read("results", RESULT, buckets).unionByName(tables.read("rejects", ITEM, buckets), allowMissingColumns=True)
    merged = _newest(state.unionByName(current, allowMissingColumns=True), "kind", "item_id").persist()
    unscored = merged.where("text is not null and sentiment is null").select("kind", "item_id", "text", F.struct(*OCCURRENCE[:4]).alias("seen"))
    scored = (lex.sentiment_results(unscored, lexicon, rules, key=["kind", "item_id"], carry=["seen"])
              .select("*", "seen.*").drop("seen"))
    side = pages.chat_side_items(chat_pages)
    side_buckets = tables.touched("side_items", side)
    tables.commit({
        "results": (merged.where("sentiment is not null").unionByName(scored), buckets),
        "rejects": (merged.where("text is null").drop(*lex.RESULT_COLUMNS), buckets),
        "sources": (tables.read("sources", SOURCE, new_buckets).union(new), new_buckets),
        "waiting": (still, waiting_buckets),
        "side_items": (tables.read("side_items", SIDE_ITEM, side_buckets).union(side).distinct(), side_buckets),
    })
    for frame in (new, items, merged):
        frame.unpersist()
    return tables


def pages_to_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current result of every comment and chat message on the landed pages.

    Results are kept under the word lists and rules that made them.
    """
    lexicon, modifiers = word_lists(spark, tables_dir)
    landed = [table(spark, tables_dir, t) for t in ("search_pages", "video_details", "comment_pages", "chat_pages")]
    root = output_path(spark, tables_dir, "page_results", rules_version(spark, tables_dir))
    return merge_page_results(root, lexicon, lex.WordRules(lexicon, modifiers), *landed).read("results", RESULT).select(*OUTPUT)
