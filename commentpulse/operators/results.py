"""Identity-keyed merge of scored results (an upsert without a table format).

The state of one message identity (kind, source_id, item_id) is the result of
its largest seq, its smallest seq and the set of its distinct texts.  Merging
is an aggregate over the union of state and batch, so it is idempotent and
independent of batch order and split.  Rows lacking an identity are keyed by
their own seq and never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.operators.messages import IDENTITY

RESULT_VALUES = ["text", "negative_percentage", "neutral_percentage", "positive_percentage",
                 "compound", "sentiment"]


#: The columns of ``merge_results``.
MERGED_RESULTS = ("seq bigint, kind string, source_id string, item_id string, text string, negative_percentage double, "
                  "neutral_percentage double, positive_percentage double, compound double, sentiment string, "
                  "first_seq bigint, texts array<string>")


def alone() -> Column:
    """The seq of a row that lacks an identity and so is never merged; else null."""
    named = F.col("kind").isNotNull() & F.col("source_id").isNotNull() & F.col("item_id").isNotNull()
    return F.when(~named, F.col("seq"))


def _as_state(batch: DataFrame) -> DataFrame:
    return batch.select("seq", *IDENTITY, *RESULT_VALUES, F.col("seq").alias("first_seq"),
                        F.when(F.col("text").isNotNull(), F.array("text"))
                        .otherwise(F.array().cast("array<string>")).alias("texts"))


def merge_results(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of scored results into the identity-keyed state."""
    rows = _as_state(batch)
    if state is not None:
        rows = state.select(*rows.columns).unionByName(rows)
    rows = rows.withColumn("__solo", alone())
    merged = (rows.groupBy(*IDENTITY, "__solo")
              .agg(F.max(F.struct("seq", *RESULT_VALUES)).alias("w"),
                   F.min("first_seq").alias("first_seq"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("texts")))).alias("texts")))
    return merged.select(F.col("w.seq").alias("seq"), *IDENTITY, *[F.col(f"w.{c}").alias(c) for c in RESULT_VALUES],
                         "first_seq", "texts")
