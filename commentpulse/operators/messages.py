"""Message-level operators: replay removal, accounting, source profiles and
lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

IDENTITY = ["kind", "source_id", "item_id"]


def has_identity(df: DataFrame) -> F.Column:
    return F.col("kind").isNotNull() & F.col("source_id").isNotNull() & F.col("item_id").isNotNull()


def dedup_messages(texts: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest seq) of each comment or chat message.

    Rows are the same message when kind, source and item ids are all non-null
    and equal; texts are not compared.  Rows lacking an id are kept alone.
    The key includes the item id, so a hot stream spreads over many groups.
    """
    named = (texts.where(has_identity(texts))
             .groupBy(*IDENTITY)
             .agg(F.min(F.struct("seq", "event_time", "text")).alias("first"),
                  F.count(F.lit(1)).alias("copies"))
             .select("first.seq", "first.event_time", *IDENTITY, "first.text", "copies"))
    unnamed = (texts.where(~has_identity(texts))
               .select("seq", "event_time", *IDENTITY, "text", F.lit(1).cast("long").alias("copies")))
    return named.unionByName(unnamed)


def message_accounting(decoded_with_payload: DataFrame, raw_value: str = "payload_bytes") -> DataFrame:
    """Rows and distinct payloads per (kind, status); rows sum to the input."""
    return (decoded_with_payload.groupBy("kind", "status")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(raw_value).alias("distinct_payloads")))


def source_activity(texts: DataFrame) -> DataFrame:
    """Messages, distinct items, first and last event per video or live chat.

    ``share`` divides by the number of all text messages, the sum of the groups,
    which are kept so that the messages are read once.
    """
    groups = (texts.groupBy("kind", "source_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("item_id").alias("distinct_items"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")).checkpoint())
    total = groups.agg(F.sum("messages")).first()[0]
    return groups.where(F.col("source_id").isNotNull()).withColumn("share", F.col("messages") / F.lit(total and float(total)))


# Rows per seq bucket of the lateness scan; seq is unique, so a bucket never
# holds more rows than this.
LATENESS_BUCKET = 1 << 20


def late_messages(raw: DataFrame, threshold_seconds: float = 600.0,
                  bucket: int = LATENESS_BUCKET) -> DataFrame:
    """Rows whose event time lies more than ``threshold_seconds`` behind the
    latest event time of all rows with a smaller seq.

    The running maximum is computed without a global window: seq is cut into
    fixed ranges; a window per range gives the maximum of earlier rows in the
    range, and a prefix maximum over the per-range maxima (one small row per
    range) covers all earlier ranges.
    """
    rows = raw.select("seq", "event_time", F.floor(F.col("seq") / F.lit(bucket)).alias("bucket"))
    in_bucket = Window.partitionBy("bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("local_high", F.max("event_time").over(in_bucket))
    per_bucket = rows.groupBy("bucket").agg(F.max("event_time").alias("bucket_high"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("bucket", F.max("bucket_high").over(before).alias("prior_high"))
    high = F.greatest(F.col("local_high"), F.col("prior_high"))
    lateness = (F.unix_micros(high) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    return (local.join(prefix, "bucket")
            .select("seq", "event_time", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))
