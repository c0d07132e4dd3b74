"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept.  All stages but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.llm.common import stored
from commentpulse.llm.decontaminate import without_benchmark_passages
from commentpulse.llm.language import fit_language_model, keep_identified
from commentpulse.llm.line_templates import drop_boilerplate_lines
from commentpulse.llm.packing import pack_documents
from commentpulse.llm.queries import token_ranks
from commentpulse.llm.simhash import keep_one_per_group


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear from their text and their source."""
    return keep_identified(docs, fit_language_model(docs), host_col="source")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    cleaned = drop_boilerplate_lines(docs).select("doc.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, token_ranks())


STAGES = [
    ("language", known_language),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
