"""Session settings and the shared work folder.

Jobs that write tables, models or checkpoints put them under the shared folder
the cluster names in ``spark.checkpoint.dir``.  The folder is read from the
session; a caller (a test, a local run) sets it only when it is unset.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution, and JSON objects
# whose repeated keys keep their last value (the decode rule for messages).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "commentpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    # Spark removes a checkpointed table once nothing refers to it.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, models and checkpoints of this session.

    Taken from ``spark.checkpoint.dir``, or from the context's checkpoint folder.
    When neither is set, a session that runs on this machine alone gets a new
    temporary folder; on a cluster, where other machines could not see it, this
    raises.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder when you build the session")
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="commentpulse-"))
    return path.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder, e.g. ``job_path(spark, 'results', 'lexicon')``."""
    return "/".join([work_dir(spark), "commentpulse", *parts])


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """The session's checkpoint folder; ``default`` becomes it only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default)
    return default
