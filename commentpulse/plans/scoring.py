"""Lexicon scoring jobs over the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from commentpulse.operators import lexicon as lex
from commentpulse.operators import messages as msg
from commentpulse.operators import reports, sketches
from commentpulse.operators.audience import audience_mood, chat_lookups
from commentpulse.operators.ranking import top_k
from commentpulse.operators.results import MERGED_RESULTS, alone, merge_results
from commentpulse.plans.common import decoded, log, output_path, rules_version, table, texts, topic, word_lists
from commentpulse.sources import messages as decode
from commentpulse.sources.pages import active_chats
from commentpulse.sources.buckets import BucketedTables
from commentpulse.sources.store import append_new

RESULT_CARRY = ["kind", "source_id", "item_id"]
RESULT_OUTPUT = ["seq", "kind", "source_id", "item_id", "text", "negative_percentage",
                 "neutral_percentage", "positive_percentage", "compound", "sentiment"]


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded, with kind and status; no row lost."""
    return decoded(spark, tables_dir)


def declared_schema_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message read by a declared schema, with the raw payload beside it."""
    return decode.declared_messages(topic(spark, tables_dir))


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed and bad-text messages with the raw payload and reason."""
    return decode.reject_messages(decoded(spark, tables_dir, keep_payload=True))


def text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and chat messages with a text to score."""
    return texts(spark, tables_dir)


def chat_only_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live chat messages only, for the chat classifier."""
    return decode.chat_only_messages(decoded(spark, tables_dir))


def lexicon_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned lexicon tokens of every text message."""
    return lex.lexicon_tokens(texts(spark, tables_dir))


def token_valences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token valence after capitals, context and contrast rules."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    return lex.token_valences(texts(spark, tables_dir), lexicon, modifiers)


def polarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative, neutral and positive shares and compound of each text."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    return lex.polarity_scores(texts(spark, tables_dir), lexicon, modifiers)


def scored_messages(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """sentiment_results plus the event time of each message; those of other kinds than ``kind`` are not scored."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    messages = texts(spark, tables_dir)
    if kind:
        messages = messages.where(F.col("kind") == kind)
    return lex.sentiment_results(messages, lexicon, modifiers,
                                 carry=RESULT_CARRY + ["event_time"])


def sentiment_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored six-field result of every text message."""
    return scored_messages(spark, tables_dir).select(*RESULT_OUTPUT)


def run_score_messages(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                       results_path: str, rejects_path: str) -> dict[str, int]:
    """The batch scoring job: decode, validate, score, append results keyed by
    seq and quarantine rejects, in one run.  Rerunning adds no rows.

    Returns the counts of scored, skipped and rejected input rows.
    """
    # The rows are counted while the results are written.
    seen = Observation()
    statuses = ("ok", "skipped", "malformed", "bad_text")
    dec = decode.decode_messages(raw).observe(seen, *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in statuses])
    results = lex.sentiment_results(decode.text_messages(dec), lexicon, modifiers, carry=RESULT_CARRY)
    append_new(results.select(*RESULT_OUTPUT), results_path, ["seq"])
    append_new(decode.reject_messages(decode.decode_messages(raw, keep_payload=True)), rejects_path, ["seq"])
    counts = seen.get
    summary = {"scored": counts["ok"], "skipped": counts["skipped"], "rejected": counts["malformed"] + counts["bad_text"]}
    log.info("score_messages: %s", summary)
    return summary


def score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring job and return the results table."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    version = rules_version(spark, tables_dir)
    results_path = output_path(spark, tables_dir, "results", version)
    run_score_messages(spark, topic(spark, tables_dir), lexicon, modifiers,
                       results_path, output_path(spark, tables_dir, "rejects", version))
    return spark.read.parquet(results_path)


def upsert_results(batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch of scored results into the table at ``root`` and read it back; only the buckets it touches change.

    The batch is kept meanwhile, so that it is scored once for its buckets and its rows.
    """
    tables = BucketedTables(batch.sparkSession, root, {"results": [*msg.IDENTITY, alone()]})
    batch = batch.persist()
    try:
        buckets = tables.touched("results", batch)
        tables.commit({"results": (merge_results(tables.read("results", MERGED_RESULTS, buckets), batch), buckets)})
    finally:
        batch.unpersist()
    return tables.read("results", MERGED_RESULTS)


def results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge scored messages into the identity-keyed results table."""
    stored = upsert_results(sentiment_results(spark, tables_dir),
                            output_path(spark, tables_dir, "results_in_buckets", rules_version(spark, tables_dir)))
    return stored.select(*RESULT_OUTPUT, "first_seq", F.size("texts").cast("long").alias("versions"))


def chat_predictions_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon labels of live chat messages for moderation views."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    chats = chat_only_messages(spark, tables_dir)
    scored = lex.polarity_scores(chats, lexicon, modifiers, carry=["live_chat_id", "message_id", "text"])
    from commentpulse.functions.scores import label_from_compound
    return scored.select("seq", "live_chat_id", "message_id", F.col("text").alias("comment_text"),
                         "compound", label_from_compound(F.col("compound")).alias("sentiment"))


def text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console report block of every scored message, written keyed by seq
    (the batch form of printing each scored message)."""
    path = output_path(spark, tables_dir, "text_report", rules_version(spark, tables_dir))
    append_new(reports.text_report(sentiment_results(spark, tables_dir)), path, ["seq"])
    return spark.read.parquet(path)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the message text the word lists recognise, per kind."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    tokens = lex.scored_tokens(texts(spark, tables_dir), lexicon, modifiers, key=["seq", "kind"],
                               keep_tokenless=True, modifier_hits=True)
    per_text = tokens.groupBy("seq", "kind").agg(
        F.count("pos").alias("tokens"), F.count(F.when(F.col("hit"), True)).alias("hits"),
        F.count(F.when(F.col("modifier_hit"), True)).alias("modifier_hits"))
    return (per_text.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("texts"), F.sum("tokens").alias("tokens"),
                 F.sum("hits").alias("hits"), F.sum("modifier_hits").alias("modifier_hits"),
                 F.count(F.when(F.col("hits") == 0, True)).alias("texts_without_hit"))
            .withColumn("hit_share", F.when(F.col("tokens") > 0, F.col("hits") / F.col("tokens"))))


def frequent_unknown_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent words neither word list knows, for lexicon upkeep."""
    lexicon, modifiers = word_lists(spark, tables_dir)
    toks = lex.scored_tokens(texts(spark, tables_dir), lexicon, modifiers, modifier_hits=True)
    unknown = toks.where(~F.col("hit") & ~F.col("modifier_hit") & F.col("word").rlike(r"\p{L}"))
    counts = unknown.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.count_distinct("seq").alias("texts"))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count", "texts")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each comment or chat message, with its copy count."""
    return msg.dedup_messages(texts(spark, tables_dir))


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct payloads per kind and decode status."""
    raw = topic(spark, tables_dir)
    dec = decode.decode_payloads(raw).select("kind", "status", F.col("value").alias("payload_bytes"))
    return msg.message_accounting(dec)


def source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per video or live chat, exposing hot streams."""
    return msg.source_activity(texts(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived more than ten minutes behind later-stamped ones."""
    return msg.late_messages(table(spark, tables_dir, "raw_messages"))


def sentiment_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_by_video(scored_messages(spark, tables_dir, "comment"))


def sentiment_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_by_window(scored_messages(spark, tables_dir))


def chat_sentiment_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chat_sentiment_by_minute(scored_messages(spark, tables_dir, "chat"))


def sentiment_trend_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood of each video hour by hour, flagging the hours in which it turns negative."""
    return reports.sentiment_trend_by_video(scored_messages(spark, tables_dir), active_chats(table(spark, tables_dir, "video_details")))


def live_audience_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewers of each live stream beside the mood of its chat, lookup by lookup."""
    chats = scored_messages(spark, tables_dir, "chat")
    return audience_mood(chat_lookups(table(spark, tables_dir, "video_details")), chats)


def duplicate_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment texts posted by many threads, a sign of spam, with thread counts per video."""
    return reports.duplicate_comment_text(texts(spark, tables_dir))


def top_negative_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_negative_videos(sentiment_by_video(spark, tables_dir))


def approx_distinct_messages_per_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_chat(chat_only_messages(spark, tables_dir))


def approx_compound_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_compound_quantiles(scored_messages(spark, tables_dir, "comment"))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.frequent_words(lex.lexicon_tokens(texts(spark, tables_dir)))
