"""Shared helpers of the jobs."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from commentpulse.operators.lexicon import RULES_VERSION
from commentpulse.session import job_path
from commentpulse.sources.messages import decode_messages, text_messages
from commentpulse.sources.store import content_version
from commentpulse.sources.tables import read_table, share_out

log = logging.getLogger("commentpulse")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw messages, shared out to all tasks; they are decoded and scored where they then are."""
    return share_out(table(spark, tables_dir, "raw_messages"), "seq")


def input_slug(tables_dir: str) -> str:
    """A stable folder name for the outputs of one input folder."""
    clean = tables_dir.rstrip("/")
    tail = clean.split("/")[-1] or "root"
    return f"{tail}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job writes its tables for this input."""
    return job_path(spark, input_slug(tables_dir), *parts)


def decoded(spark: SparkSession, tables_dir: str, keep_payload: bool = False) -> DataFrame:
    """Every topic message decoded."""
    return decode_messages(topic(spark, tables_dir), keep_payload=keep_payload)


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text messages of the topic."""
    return text_messages(decoded(spark, tables_dir))


def rules_version(spark: SparkSession, tables_dir: str) -> str:
    """Names the scoring rules and word lists that stored results were made with."""
    return f"rules-{RULES_VERSION}-{content_version(*word_lists(spark, tables_dir))}"


def word_lists(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "lexicon"), table(spark, tables_dir, "modifiers")
