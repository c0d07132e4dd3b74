"""Scoring streams that take up a refitted model without a restart."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from commentpulse.operators import models as mdl
from commentpulse.sources import messages as decode
from commentpulse.sources.store import read_pointer, write_batch, write_pointer
from commentpulse.streaming.jobs import start_query


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version}"


def publish_model(spark: SparkSession, root: str, version: int) -> None:
    """Make a saved version the current one, for micro-batches that have not begun."""
    write_pointer(spark, root, str(version))


def _version_of_batch(spark: SparkSession, root: str, chosen: str) -> int:
    """The version that a micro-batch uses: the current one when it first began, noted under ``chosen``."""
    version = read_pointer(spark, chosen)
    if version is None:
        version = read_pointer(spark, root)
        if version is None:
            raise FileNotFoundError(f"no model has been published under {root}")
        write_pointer(spark, chosen, version)
    return int(version)


def versioned_model_scoring(stream: DataFrame, models_root: str, path: str, checkpoint: str,
                            name: str = "versioned_model_scoring", trigger: dict | None = None) -> StreamingQuery:
    """Score topic messages with the current model and record its version.

    The version is read once per micro-batch and noted beside the query's
    progress before any row is scored, so a batch delivered again keeps it.
    Each version is loaded once.
    """
    loaded: dict[int, PipelineModel] = {}

    def batch(df: DataFrame, batch_id: int) -> None:
        version = _version_of_batch(df.sparkSession, models_root, f"{checkpoint.rstrip('/')}/_model_versions/{batch_id}")
        if version not in loaded:
            loaded[version] = mdl.load_model(version_path(models_root, version))
        rows = decode.text_messages(decode.decode_messages(df)).select("seq", "text")
        scored = mdl.class_probabilities(loaded[version], rows, ["seq", "text"])
        write_batch(scored.select("seq", F.lit(version).alias("model_version"), F.col("text").alias("message"), "positive_probability",
                                  "negative_probability", "neutral_probability", "sentiment"), path, batch_id)

    return start_query(stream, name, checkpoint, batch, trigger or {"processingTime": "10 seconds"})
