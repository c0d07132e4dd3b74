"""Rescoring of stored results after the word lists changed.

The store keeps an index from words to the documents that contain them, and the
word lists that its scores were made with.  When the lists change, only the
documents with a changed word are read and scored again.  Scores, index and
lists change in one step, so readers see all old or all new scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.operators import lexicon as lex
from commentpulse.plans.common import output_path, table, word_lists
from commentpulse.sources.buckets import BucketedTables

KEYS = {"documents": ["doc_id"], "words": ["word"], "lists": ["word"], "changes": ["doc_id"]}
SCORES = ", ".join(f"{c} {'string' if c == 'sentiment' else 'double'}" for c in lex.RESULT_COLUMNS)
DOCUMENT = f"doc_id string, seq bigint, text string, {SCORES}, stored_at timestamp"
WORD, LIST_ENTRY, CHANGE = "word string, doc_id string", "word string, role string, weight double", "doc_id string, old_sentiment string"
OUTPUT = ["doc_id", "seq", "text", *lex.RESULT_COLUMNS, "stored_at", "old_sentiment", "changed"]


def rescored(docs: DataFrame, lexicon: DataFrame, rules: lex.WordRules) -> DataFrame:
    """Documents with new scores; those without a text keep the ones they have."""
    fresh = lex.sentiment_results(docs.where("text is not null"), lexicon, rules, key="doc_id", carry=["seq", "stored_at"])
    return fresh.unionByName(docs.where("text is null"))


def _list_entries(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Both word lists as one table; the rules' own version is an entry too, under the null word."""
    rules = lexicon.sparkSession.createDataFrame([(None, "rules", float(lex.RULES_VERSION))], LIST_ENTRY)
    return (lexicon.select(F.col("token").alias("word"), F.lit("valence").alias("role"), F.col("valence").alias("weight"))
            .union(modifiers.select("token", "role", "weight")).union(rules))


def rescore(root: str, docs: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> BucketedTables:
    """Bring the store at ``root`` up to the word lists; ``docs`` that it does not hold yet are added.

    ``changes`` then lists the documents scored in this run with the sentiment
    they had before.  A run that finds nothing new leaves everything as it is.
    """
    tables = BucketedTables(docs.sparkSession, root, KEYS)
    added = docs.join(tables.read("documents", DOCUMENT).select("doc_id"), "doc_id", "left_anti").select(*[c for c in docs.columns]).persist()
    entries, before = _list_entries(lexicon, modifiers), tables.read("lists", LIST_ENTRY)
    differing = entries.exceptAll(before).union(before.exceptAll(entries)).select("word").distinct().persist()
    if differing.isEmpty() and added.isEmpty():
        return tables
    if differing.where("word is null").isEmpty():
        holders = tables.read("words", WORD, tables.touched("words", differing)).join(differing, "word", "left_semi")
        affected = holders.select("doc_id").distinct().persist()
        old = tables.read("documents", DOCUMENT, tables.touched("documents", affected))
        again, kept = old.join(affected, "doc_id", "left_semi"), lambda held: held.join(affected, "doc_id", "left_anti")
    else:  # other rules: every document may score differently
        again, kept = tables.read("documents", DOCUMENT), lambda held: held.limit(0)
    todo = added.unionByName(again).persist()
    buckets = tables.touched("documents", todo)
    rules = lex.WordRules(lexicon, modifiers)
    words = (lex.lexicon_tokens(added.where("text is not null").select("doc_id", "text"), key="doc_id").select("word", "doc_id").distinct()).persist()
    word_buckets, every = tables.touched("words", words), list(range(tables.buckets))
    tables.commit({
        "documents": (kept(tables.read("documents", DOCUMENT, buckets)).unionByName(rescored(todo, lexicon, rules)), buckets),
        "words": (tables.read("words", WORD, word_buckets).union(words), word_buckets),
        "lists": (entries, every),
        "changes": (todo.select("doc_id", F.col("sentiment").alias("old_sentiment")), every),
    })
    for frame in (added, differing, todo, words):
        frame.unpersist()
    return tables


def with_changes(tables: BucketedTables) -> DataFrame:
    """Every document's scores, the sentiment it had before the last run that changed anything, and whether they differ.

    Documents without a text can't be scored, so they never count as changed.
    """
    changes = tables.read("changes", CHANGE).withColumn("scored", F.lit(True))
    old = F.when(F.col("scored"), F.col("old_sentiment")).otherwise(F.col("sentiment"))
    return (tables.read("documents", DOCUMENT).join(changes, "doc_id", "left").withColumn("old_sentiment", old)
            .withColumn("changed", F.col("text").isNotNull() & ~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))).select(*OUTPUT))


def rescore_stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored result, scored by the present word lists."""
    return with_changes(rescore(output_path(spark, tables_dir, "rescored_results"), table(spark, tables_dir, "stored_results"), *word_lists(spark, tables_dir)))
