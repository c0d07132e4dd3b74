"""Text features of the three classifiers, as the fitted stages compute them.

The saved classifiers use Spark ML stages (``Tokenizer``, ``HashingTF``,
``StopWordsRemover``, ``CountVectorizer``, ``IDF``, ``StringIndexer``); the
functions here expose the same features as plain rows -- one row per
(document, term) -- so they can be inspected, joined and checked.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from commentpulse.functions import text as textfn
from commentpulse.functions.times import utc_text
from commentpulse.operators.ranking import global_rank

# Hash buckets of the hashed classifiers' term-frequency stage.
HASH_BUCKETS = 262_144
# Vocabulary cap of the vocabulary classifier's term stage.
VOCABULARY_SIZE = 262_144
# Terms found in fewer rows weigh 0 in the vocabulary classifier.
MIN_DOC_FREQ = 3
# The label stage's input column of the vocabulary classifier.
LABEL_COLUMN = "sentiment"

_SPARSE = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list (181 words, with no/nor/not)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def clean_tokens(texts: DataFrame) -> DataFrame:
    """Lower-case letters-only token lists with a second-precision creation time."""
    return texts.select("seq", utc_text(F.col("event_time")).alias("created_at"),
                        textfn.clean_tokens(F.col("text")).alias("cleaned_data"))


def tokenize_words(reviews: DataFrame, id_col: str = "review_id") -> DataFrame:
    """The hashed classifiers' first stage: lower-case, split at each white space."""
    tok = Tokenizer(inputCol="text", outputCol="words")
    return tok.transform(reviews.where(F.col("text").isNotNull()).select(id_col, "text")).select(id_col, "words")


def remove_stop_words(rows: DataFrame, id_col: str = "row_id", col: str = "cleaned_data") -> DataFrame:
    """Drop English stop words, ignoring case; order, case and repeats stay.

    Equivalent to ``StopWordsRemover(caseSensitive=False)`` but null-safe (a
    null array stays null) and evaluated as a JVM-side array filter.
    """
    stops = F.array(*[F.lit(w) for w in english_stop_words()])
    kept = F.filter(F.col(col), lambda x: ~F.array_contains(stops, F.lower(x)))
    return rows.select(id_col, F.when(F.col(col).isNotNull(), kept).alias("words"))


def sparse_entries(vector: Column) -> Column:
    """The (index, value) pairs of an ML vector column, as an array of structs."""
    parsed = F.from_json(F.to_json(F.struct(vector.alias("v"))), f"struct<v:{_SPARSE}>")["v"]
    return F.arrays_zip(parsed["indices"].alias("index"), parsed["values"].alias("value"))


def hashed_term_counts(words: DataFrame, id_col: str = "review_id",
                       buckets: int = HASH_BUCKETS) -> DataFrame:
    """Term counts per document in hashed buckets, as ``HashingTF`` makes them."""
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=buckets).transform(words)
    return (tf.select(id_col, F.explode(sparse_entries(F.col("tf"))).alias("e"))
            .select(id_col, F.col("e.index").alias("bucket"), F.col("e.value").alias("count")))


def idf_weights(counts: DataFrame, n_docs: int, term_col: str, id_col: str,
                min_doc_freq: int = 0) -> DataFrame:
    """``count * ln((n + 1) / (df + 1))``, zero for terms in fewer than
    ``min_doc_freq`` documents.  The document frequency is an aggregate per
    term (map-side combined).  There are at most as many terms as hash buckets or
    vocabulary entries, so they are broadcast, and a common term's rows stay spread."""
    df = counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(float(n_docs)) + 1) / (F.col("df") + 1))
    weight = F.when(F.col("df") >= min_doc_freq, F.col("count") * idf).otherwise(F.lit(0.0))
    return counts.join(F.broadcast(df), term_col).select(id_col, term_col, weight.alias("weight"))


def vocabulary_term_counts(words: DataFrame, id_col: str = "row_id",
                           vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Vocabulary term counts per row, as ``CountVectorizer`` makes them.

    The vocabulary is every term, capped at the ``vocabulary_size`` terms of
    highest total count, and so small enough to be broadcast.  ``df`` is the number of rows
    containing the term.
    """
    per_row = (words.where(F.col("words").isNotNull())
               .select(id_col, F.explode("words").alias("term"))
               .groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("count")))
    per_term = per_row.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = per_term
    if per_term.count() > vocabulary_size:
        vocab = global_rank(per_term, [F.col("total").desc(), F.col("term").asc()]).where(F.col("rank") <= vocabulary_size)
    return per_row.join(F.broadcast(vocab.select("term", "df")), "term").select(id_col, "term", "count", "df")


def label_index(rows: DataFrame, col: str = LABEL_COLUMN) -> DataFrame:
    """Label indices by falling frequency, ties by value (``StringIndexer``).

    The labels form a handful of groups, so the final ranking window runs
    over one tiny aggregate.
    """
    counts = rows.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col(col).asc())
    return counts.select(col, "rows", (F.row_number().over(order) - 1).cast("double").alias("label"))


def ngram_features(words: DataFrame, id_col: str = "review_id", n: int = 2) -> DataFrame:
    """Word n-grams of tokenised reviews (``NGram``)."""
    return NGram(n=n, inputCol="words", outputCol="ngrams").transform(words).select(id_col, "ngrams")


def term_frequency_by_class(words: DataFrame, labels: DataFrame, k: int = 20,
                            id_col: str = "row_id", label_col: str = LABEL_COLUMN) -> DataFrame:
    """The ``k`` most frequent terms per class, after stop-word removal.

    The top-k per class is a ranked window with a row filter; Spark plans it
    with a per-partition group limit before the shuffle, so each task ships
    at most k rows per class.
    """
    terms = (words.join(labels.where(F.col(label_col).isNotNull()).select(id_col, label_col), id_col)
             .select(id_col, label_col, F.explode("words").alias("term"))
             .where(F.col("term") != ""))
    counts = terms.groupBy(label_col, "term").agg(F.count(F.lit(1)).alias("count"),
                                                  F.count_distinct(id_col).alias("rows"))
    order = Window.partitionBy(label_col).orderBy(F.col("count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select(label_col, "rank", "term", "count", "rows"))
