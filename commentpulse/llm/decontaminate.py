"""Benchmark passages in training documents, found by winnowing.

Texts are sequences of lower-case words.  Of the k-word hashes in each window of
w neighbours the smallest is kept as a fingerprint, with k + w - 1 equal to the
shortest span that must be found.  A document and an item that share such a span
therefore share a fingerprint.  Documents that share any are then extended to
exact hits: each of their spans is compared with the spans of the items.

An item with fewer words than a span is one span of its own length.  It is too
short for the guarantee, so for each such length all runs of that length serve
as fingerprints.

Defined results for odd input: a null or empty text has no words and no hits; an
item without words matches nothing; items with the same id count once, and one
without an id marks words but is not listed; repeated rows get the same result;
an empty table on either side gives no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import broadcast_if_small, lower_ascii, same, stored, word_grams

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _winnowed(grams: Column, window: int) -> Column:
    """The smallest of each ``window`` neighbouring hashes; ``grams`` must be a stored column."""
    lows = F.transform(grams, lambda g, i: F.least(g, *[F.get(grams, i + k) for k in range(1, window)]))
    return F.array_distinct(F.slice(lows, F.lit(1), F.greatest(F.size(grams) - (window - 1), F.lit(0))))


def _fingerprints(texts: DataFrame, span: int, gram: int, short: list[int]) -> DataFrame:
    """``texts`` with its column ``words`` replaced by ``fps``, the winnowed hashes and all runs of the ``short`` lengths."""
    columns = [c for c in texts.columns if c != "words"]
    grams = texts.select(*columns, word_grams(F.col("words"), gram).alias("grams"),
                         *[word_grams(F.col("words"), n).alias(f"runs_{n}") for n in short])
    return grams.select(*columns, F.concat(_winnowed(F.col("grams"), span - gram + 1),
                                           *[F.array_distinct(f"runs_{n}") for n in short]).alias("fps"))


def _spans(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Each run of each length in ``words``: ``at``, ``words_long`` and its hash ``span``, beside the other columns."""
    columns = [c for c in texts.columns if c != "words"]

    def runs(n: int) -> Column:
        return F.transform(word_grams(F.col("words"), n), lambda h, i: F.struct(i.alias("at"), F.lit(n).alias("words_long"), h.alias("span")))
    return texts.select(*columns, F.explode(F.concat(*map(runs, lengths))).alias("x")).select(*columns, "x.*")


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", span: int = 10, gram: int = 5) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a shared span) and ``items``."""
    wanted = stored(items.select(F.col(item_id_col).cast("string").alias("item"), _words(F.col(item_text_col)).alias("words"))
                    .where(F.size("words") > 0), "benchmark-words")
    short = sorted(r.n for r in wanted.where(F.size("words") < span).select(F.size("words").alias("n")).distinct().collect())
    lengths = [span, *short]
    item_spans = _spans(wanted.withColumn("own", F.least(F.size("words"), F.lit(span))), lengths).where("words_long = own")
    item_spans = broadcast_if_small(stored(item_spans.select("item", "words_long", "span").distinct(), "benchmark-spans"))
    item_fps = _fingerprints(wanted.select("words"), span, gram, short).select(F.explode("fps").alias("fp")).distinct()
    item_fps = broadcast_if_small(stored(item_fps.withColumn("found", F.lit(True)), "benchmark-fingerprints"))

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    worded = rows.select("id", "text_hash", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    prints = _fingerprints(worded.withColumn("n_words", F.size("words").cast("bigint")), span, gram, short)
    seeded = (prints.select("row", "id", "text_hash", "n_words", F.explode_outer("fps").alias("fp")).join(item_fps, "fp", "left")
              .groupBy("row", "id", "text_hash", "n_words").agg(F.max("found").alias("found")))
    seeded = stored(seeded, "seeded")

    suspects = broadcast_if_small(stored(seeded.where("found").select("id", "text_hash").distinct(), "suspects"))
    again = rows.join(suspects, same(rows.id, suspects.id) & (rows.text_hash == suspects.text_hash), "left_semi")
    hits = _spans(again.select("id", "text_hash", _words(F.col("text")).alias("words")), lengths).join(item_spans, ["words_long", "span"])
    per_doc = hits.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "words_long")).alias("spans"), F.collect_set("item").alias("items"))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda a, x: F.struct(F.greatest(a.end, x.at + x.words_long).alias("end"),
                                                (a.n + F.greatest(F.lit(0), x.at + x.words_long - F.greatest(a.end, x.at))).alias("n")),
                          lambda a: a.n.cast("bigint"))
    found = per_doc.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), covered.alias("n_hit"), "items")
    joined = seeded.join(found, same(seeded.id, found.hit_id) & (seeded.text_hash == found.hit_hash), "left")
    return joined.select("id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               **options: object) -> DataFrame:
    """The documents without any hit, with all their columns."""
    hits = benchmark_hits(docs, items, id_col, text_col, **options).where("n_hit > 0").select("id", "text_hash").distinct()
    hits = broadcast_if_small(stored(hits, "contaminated"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"))
    return rows.join(hits, same(rows.row_id, hits.id) & (rows.row_hash == hits.text_hash), "left_anti").select("doc.*")
