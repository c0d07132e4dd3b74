"""The corpus operators, each applied to its whole landed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.llm.decontaminate import benchmark_hits
from commentpulse.llm.hard_negatives import mine_hard_negatives, whole_vectors
from commentpulse.llm.language import fit_language_model, identify_languages, pages_as_texts
from commentpulse.llm.licenses import scan_licences
from commentpulse.llm.line_templates import drop_boilerplate_lines
from commentpulse.llm.packing import pack_documents
from commentpulse.llm.pii import FIXED, find_personal_data
from commentpulse.llm.quality import quality_verdicts
from commentpulse.llm.simhash import near_duplicate_groups
from commentpulse.llm.spelling import count_words, spelling_variants
from commentpulse.llm.suffix_dedup import remove_repeated_strings
from commentpulse.llm.token_counts import section_token_counts
from commentpulse.llm.urls import ALLOW, BLOCK, judge_urls

# Sites whose pages are kept or left out, whatever their addresses look like.
URL_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), token_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(_table(spark, sf_dir, "documents"), token_ranks())


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return drop_boilerplate_lines(_table(spark, sf_dir, "documents")).select("doc.doc_id", "n_lines", "n_dropped", "doc.text")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return quality_verdicts(_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_chars")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and which items these are."""
    hits = benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document, as counts of the fixed formats and as spans."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(F.filter("fixed", lambda x: x["kind"] == F.lit(k))).cast("bigint").alias(f"n_{k}") for k in FIXED]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("fixed", "added"))).alias("spans"), F.size("added").cast("bigint").alias("n_added"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every landed page, by its text, markup and host; the trigrams come from labelled documents."""
    model = fit_language_model(_table(spark, sf_dir, "documents"))
    pages = pages_as_texts(_table(spark, sf_dir, "pages"))
    return identify_languages(pages, model, "page_id", "text", "host", "declared").withColumnRenamed("id", "page_id").drop("text_hash")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licences(_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occurred earlier."""
    cut = remove_repeated_strings(_table(spark, sf_dir, "documents"), length=100)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep the address of every landed page, by the rules for hosts and paths or by the models of addresses."""
    return judge_urls(_table(spark, sf_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh embedding takes part under the next label, which keeps labels
    from agreeing with the vectors throughout.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", moved, scale=256)
    return mine_hard_negatives(vectors, F.col("id") % 100 == 0)


def word_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequent words of all documents and the forms they are misspelt from; a few letters are dropped to have slips to find."""
    return spelling_variants(count_words(_table(spark, sf_dir, "documents"), slips=True))
