"""Streaming queries over the message topic and landed chat pages."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from commentpulse import schemas
from commentpulse.functions.scores import label_from_compound
from commentpulse.operators import features as feat
from commentpulse.operators import lexicon as lex
from commentpulse.operators import models as mdl
from commentpulse.operators.ranking import top_k
from commentpulse.plans.scoring import RESULT_CARRY, RESULT_OUTPUT
from commentpulse.sources import messages as decode
from commentpulse.sources import pages
from commentpulse.sources.store import read_table_current, replace_table, write_batch

log = logging.getLogger("commentpulse.streaming")

# How often landed chat pages are picked up (the producer polls every 15 s).
PAGE_POLL_INTERVAL = "15 seconds"
# Event-time lateness allowed before a window closes or a copy is forgotten;
# late rows arrive up to six hours behind.
LATENESS = "6 hours"
# Attempts of a micro-batch write before the query fails (and is restarted
# from its checkpoint).
WRITE_ATTEMPTS = 3
# Tasks per core that a micro-batch is dealt to.
TASKS_PER_CORE = 3


def _first_start(spark: SparkSession, checkpoint: str, start: str) -> int | None:
    """When a file consumer first started at the latest position, in milliseconds; None if it began with the earliest file.

    The time is that of a marker file beside the consumer's progress, so it
    outlives restarts and comes from the clock of the store.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = spark._jvm.org.apache.hadoop.fs.Path(root, "_started_at_latest")
    if not fs.exists(marker):
        if start == "earliest" or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(root, "metadata")):
            return None
        fs.create(marker, False).close()
    return fs.getFileStatus(marker).getModificationTime()


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
               max_files_per_trigger: int | None = None, start: str = "earliest",
               checkpoint: str | None = None) -> DataFrame:
    """The message topic as a stream of ``(seq, event_time, value)``.

    Offline the topic is a folder of landed files read with the declared
    schema.  With ``fmt='kafka'`` (needs the Kafka connector; not exercised here)
    ``options`` carry the servers and the topic, and ``seq``/``event_time`` come
    from the record's offset and timestamp.

    ``start`` counts only for a consumer without progress: ``earliest`` begins
    with the first message, ``latest`` with those that arrive from now on.  For
    files, ``latest`` needs the ``checkpoint`` folder that the query will use.

    Each micro-batch is dealt to all tasks, however few files, row groups or
    partitions it comes from.
    """
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return _topic_rows(spark, source, fmt, options, max_files_per_trigger, start, checkpoint).repartition(tasks, "seq")


def _topic_rows(spark: SparkSession, source: str, fmt: str, options: dict | None, max_files_per_trigger: int | None,
                start: str, checkpoint: str | None) -> DataFrame:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start is earliest or latest, not {start}")
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**{"startingOffsets": start, **(options or {})}).load()
        return raw.select((F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
                          F.col("timestamp").alias("event_time"), "value")
    reader = spark.readStream.schema(schemas.RAW_MESSAGES).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.format(fmt).load(source)
    if checkpoint is None:
        if start == "latest":
            raise ValueError("name the query's checkpoint folder to start at the latest file")
        return stream
    since = _first_start(spark, checkpoint, start)
    return stream if since is None else stream.where(F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(since)))


def start_query(df: DataFrame, name: str, checkpoint: str, batch_fn, trigger: dict) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``batch_fn``, again if it fails.

    A batch that is cut off because the query was stopped is left to the next start.
    """
    def stopped() -> bool:
        query = df.sparkSession.streams.get(df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))
        return query is None or not query.isActive

    def guarded(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            try:
                batch_fn(batch, batch_id)
                return
            except Exception:
                if attempt == WRITE_ATTEMPTS or stopped():
                    raise
                log.warning("%s: batch %s failed (attempt %s); retrying", name, batch_id, attempt)
                time.sleep(attempt)

    return (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(guarded).trigger(**trigger).start())


@contextmanager
def _decoded(df: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that is fetched and decoded once for several outputs."""
    decoded = decode.decode_messages(df, keep_payload=True).persist()
    try:
        yield decoded
    finally:
        decoded.unpersist()


def _scored(decoded: DataFrame, lexicon: DataFrame, rules: lex.WordRules, *extra: str) -> DataFrame:
    texts = decode.text_messages(decoded)
    return lex.sentiment_results(texts, lexicon, rules, carry=[*RESULT_CARRY, *extra]).select(*RESULT_OUTPUT, *extra)


def lexicon_scoring(stream: DataFrame, lexicon: DataFrame, modifiers: DataFrame, results_path: str,
                    rejects_path: str, checkpoint: str, name: str = "lexicon_scoring",
                    trigger: dict | None = None) -> StreamingQuery:
    """Continuously score the topic: results keyed by seq, rejects alongside,
    both written in the same micro-batch."""
    rules = lex.WordRules(lexicon, modifiers)

    def batch(df: DataFrame, batch_id: int) -> None:
        with _decoded(df) as decoded:
            write_batch(_scored(decoded, lexicon, rules), results_path, batch_id)
            write_batch(decode.reject_messages(decoded), rejects_path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def results_sink(stream: DataFrame, lexicon: DataFrame, modifiers: DataFrame, path: str, checkpoint: str,
                 name: str = "results", trigger: dict | None = None) -> StreamingQuery:
    """Consumer writing sentiment results only."""
    rules = lex.WordRules(lexicon, modifiers)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(_scored(decode.decode_messages(df), lexicon, rules), path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def texts_sink(stream: DataFrame, path: str, checkpoint: str, name: str = "texts",
               trigger: dict | None = None) -> StreamingQuery:
    """Consumer writing the messages that carry a text, unscored."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(decode.text_messages(decode.decode_messages(df)), path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def rejects_sink(stream: DataFrame, path: str, checkpoint: str, name: str = "rejects",
                 trigger: dict | None = None) -> StreamingQuery:
    """Consumer writing the quarantined messages only."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(decode.reject_messages(decode.decode_messages(df, keep_payload=True)), path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def chat_lexicon_sink(stream: DataFrame, lexicon: DataFrame, modifiers: DataFrame, path: str,
                      checkpoint: str, name: str = "chat", trigger: dict | None = None) -> StreamingQuery:
    """Consumer writing lexicon labels of live chat messages only."""
    rules = lex.WordRules(lexicon, modifiers)

    def batch(df: DataFrame, batch_id: int) -> None:
        chats = decode.chat_only_messages(decode.decode_messages(df))
        scored = lex.polarity_scores(chats, lexicon, rules, carry=["live_chat_id", "message_id", "text"])
        out = scored.select("seq", "live_chat_id", "message_id", F.col("text").alias("comment_text"),
                            "compound", label_from_compound(F.col("compound")).alias("sentiment"))
        write_batch(out, path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def latest_snapshot(stream: DataFrame, lexicon: DataFrame, modifiers: DataFrame, root: str, checkpoint: str,
                    k: int = 10, name: str = "latest", trigger: dict | None = None) -> StreamingQuery:
    """Keep the k scored messages with the largest seq, rewritten atomically
    after every micro-batch (previous snapshot plus the batch, top k)."""
    rules = lex.WordRules(lexicon, modifiers)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        fresh = _scored(decode.decode_messages(df), lexicon, rules)
        try:
            fresh = read_table_current(spark, root).select(*RESULT_OUTPUT).unionByName(fresh)
        except FileNotFoundError:
            pass
        snap = top_k(fresh.dropDuplicates(["seq"]), [F.col("seq").desc()], k).select(*RESULT_OUTPUT, "rank")
        replace_table(snap, root)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def model_scoring(spark: SparkSession, topic: str, model: PipelineModel, path: str, rejects_path: str, checkpoint: str,
                  name: str = "model_scoring", trigger: dict | None = None, start: str = "latest", **source) -> StreamingQuery:
    """Score new topic messages with a model loaded once by the caller.

    A query without progress begins with the messages that arrive from now on,
    unless ``start`` is ``earliest``.  Further arguments go to ``read_topic``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        with _decoded(df) as decoded:
            rows = decode.text_messages(decoded).select("seq", "text")
            out = mdl.class_probabilities(model, rows, ["seq", "text"]).select(
                "seq", F.col("text").alias("message"), "positive_probability", "negative_probability",
                "neutral_probability", "sentiment")
            write_batch(out, path, batch_id)
            write_batch(decode.reject_messages(decoded), rejects_path, batch_id)

    stream = read_topic(spark, topic, start=start, checkpoint=checkpoint, **source)
    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def chat_classification(stream: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                        name: str = "chat_classification", trigger: dict | None = None) -> StreamingQuery:
    """Classify live chat messages only; a failed write is retried."""
    def batch(df: DataFrame, batch_id: int) -> None:
        chats = decode.chat_only_messages(decode.decode_messages(df))
        out = model.transform(chats).select("seq", "live_chat_id", "message_id",
                                            F.col("text").alias("comment_text"),
                                            F.col("prediction").alias("analysis_result"))
        write_batch(out, path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def json_predictions(stream: DataFrame, model: PipelineModel, path: str, checkpoint: str,
                     name: str = "json_predictions", trigger: dict | None = None) -> StreamingQuery:
    """Vocabulary-model predictions of cleaned tokens to JSON lines.

    The file sink keeps a commit log (``_spark_metadata``) beside the data, so
    readers see only committed files and a restart writes no seq twice.
    """
    texts = decode.text_messages(decode.decode_messages(stream))
    cleaned = feat.clean_tokens(texts)
    out = model.transform(cleaned).select("seq", "created_at", "cleaned_data", "prediction")
    return (out.writeStream.queryName(name).format("json").option("checkpointLocation", checkpoint)
            .option("path", path).outputMode("append").trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_committed_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a file-sink folder through its commit log, wherever it now lives.

    The log names committed files by absolute path; a moved folder would read
    as empty.  So all files of ``folder`` are read, and rows stay whose file's
    name is in the log.  Uncommitted leftovers are left out, and the list of files,
    which grows with the stream, stays distributed.
    """
    folder = folder.rstrip("/")
    # Spark's file sources skip folders whose name begins with an underscore, so the log's lines are read as plain text.
    log_lines = spark.sparkContext.textFile(f"{folder}/_spark_metadata/[0-9]*")
    entries = spark.read.schema("path string, action string").json(log_lines).where("path is not null and action = 'add'")
    committed = entries.select(F.regexp_extract("path", "([^/]+)$", 1).alias("file")).distinct()
    if committed.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).json(f"{folder}/part-*")
    return rows.withColumn("file", F.col("_metadata.file_name")).join(committed, "file", "left_semi").drop("file")


def page_ingest(spark: SparkSession, pages_dir: str, messages_path: str, side_path: str, checkpoint: str,
                name: str = "chat_page_ingest", trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pick up landed chat response files on a timer and flatten them.

    The file source's checkpoint remembers which files were taken; messages
    are stored by micro-batch and non-text items go to a side table.
    """
    reader = spark.readStream.schema(schemas.CHAT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(pages_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(pages.chat_messages(df), messages_path, batch_id)
        write_batch(pages.chat_side_items(df), side_path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": PAGE_POLL_INTERVAL})


def dedup_stream(stream: DataFrame, path: str, checkpoint: str, name: str = "dedup_messages",
                 lateness: str = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Drop replayed copies of a message within the event-time watermark.

    Copies share (kind, source_id, item_id); messages lacking an id are keyed
    by their own seq and never dropped.  State is kept only for the lateness
    allowance, so it stays bounded on an endless topic.
    """
    texts = decode.text_messages(decode.decode_messages(stream))
    named = F.col("kind").isNotNull() & F.col("source_id").isNotNull() & F.col("item_id").isNotNull()
    key = F.when(named, F.to_json(F.struct("kind", "source_id", "item_id"))).otherwise(
        F.concat(F.lit("seq:"), F.col("seq").cast("string")))
    out = (texts.withColumn("dedup_key", key).withWatermark("event_time", lateness)
           .dropDuplicatesWithinWatermark(["dedup_key"]).drop("dedup_key"))
    return (out.writeStream.queryName(name).format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def scored_events(stream: DataFrame, lexicon: DataFrame, modifiers: DataFrame, path: str, checkpoint: str,
                  name: str = "scored_events", trigger: dict | None = None) -> StreamingQuery:
    """Score the topic into a table that keeps each message's event time."""
    rules = lex.WordRules(lexicon, modifiers)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(_scored(decode.decode_messages(df), lexicon, rules, "event_time"), path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})


def window_counts(spark: SparkSession, scored_path: str, path: str, checkpoint: str, minutes: int = 5,
                  lateness: str = LATENESS, name: str = "sentiment_by_window",
                  trigger: dict | None = None) -> StreamingQuery:
    """Label counts per event-time window and kind, emitted once a window
    closes under the watermark (append mode)."""
    scored = spark.readStream.schema(
        "seq bigint, kind string, source_id string, item_id string, event_time timestamp, text string, "
        "negative_percentage double, neutral_percentage double, positive_percentage double, "
        "compound double, sentiment string").parquet(scored_path)
    w = F.window("event_time", f"{minutes} minutes")
    counts = (scored.withWatermark("event_time", lateness).groupBy(w, "kind")
              .agg(F.count(F.lit(1)).alias("messages"),
                   *[F.count(F.when(F.col("sentiment") == lab, True)).alias(lab)
                     for lab in ("positive", "neutral", "negative")],
                   F.avg("compound").alias("mean_compound"))
              .select(F.col("window.start").alias("window_start"), "kind", "messages", "positive", "neutral",
                      "negative", "mean_compound"))
    return (counts.writeStream.queryName(name).format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
