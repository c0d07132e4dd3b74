"""Quality rules for documents: measures of one text, and lines that recur on a host.

Boilerplate is found by cross-document line frequency.  The normalised lines of
every document are hashed, the documents that hold a line are counted per host,
and lines above the limit are removed from all but the first document that holds
them.  A document with little left is rejected as depleted.  The first holder
keeps its lines, so of a group of copies one stays.

Defined results for odd input: a null or empty text has no words and fails the
base rules; a null host is a host of its own; rows with one id count as one
document, and all of them keep the lines it holds first; each row without an id
is a document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import broadcast_if_small, same, stored, word_grams

BLANK = r"\x20\x09-\x0D"
WORD = rf"[^{BLANK}]+"
SYMBOL = r"[#*$%&|<>]"
#: What a normalised line does not tell apart: blanks, digits and punctuation.
FILLER = r"[^\p{L}\n]+"
REPEAT_WORDS = 5


def _repeated_words(starts: Column, n: int) -> Column:
    """Words covered by runs of ``n`` words that begin at ``starts``, an ascending array column."""
    return F.aggregate(F.transform(starts, lambda s, i: F.when(i == 0, n).otherwise(F.least(F.lit(n), s - F.get(starts, i - 1)))),
                       F.lit(0), lambda total, x: total + x)


def measure_texts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row: ``id``, ``host``, the measures of its text, and the hash and length of each distinct normalised line."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    plain = F.filter(F.transform(F.split(F.regexp_replace(F.lower("text"), FILLER, " "), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    t = (docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"))
         .select("id", "host", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                 F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
                 lines.alias("lines"), F.array_distinct(plain).alias("plain")))
    t = t.select("id", "host", "words", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
                 F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                 (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                 F.transform("plain", lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"))).alias("plain"),
                 word_grams(F.col("words"), REPEAT_WORDS).alias("grams")).drop("words")
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.when(repeats, F.array_sort(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))))
    t = t.withColumn("placed", placed).drop("grams")
    starts = F.filter("placed", lambda x, i: (x.gram == F.get("placed", i - 1).gram) | (x.gram == F.get("placed", i + 1).gram))
    t = t.withColumn("starts", F.array_sort(F.transform(starts, lambda x: x.at))).drop("placed")
    repeated = F.coalesce(_repeated_words(F.col("starts"), REPEAT_WORDS), F.lit(0)).cast("bigint")
    return t.withColumn("n_repeat_words", repeated).drop("starts")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_docs: int = 10, min_rest: float = 0.2, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: its measures, the characters in removed lines, ``base_failed`` and ``kept``.

    A line is removed when more than ``max_docs`` documents of a host hold it; a
    document is depleted when less than ``min_rest`` of its line text remains.
    """
    measured = stored(measure_texts(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("row", "id", F.coalesce(F.xxhash64("host"), F.lit(0)).alias("host"), F.explode("plain").alias("x")).select("row", "id", "host", "x.*")
    # A line held by very many documents is counted in parts, as the documents join the key.
    holders = lines.groupBy("host", "line", "id", F.when(F.col("id").isNull(), F.col("row")).alias("nameless")).agg(F.lit(1))
    common = (holders.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
              .where(F.col("n") > max_docs).select("host", "line", "first"))
    common = broadcast_if_small(stored(common, "common-lines"))
    removed = (lines.join(common, ["host", "line"]).where(~same(F.col("id"), F.col("first")))
               .groupBy("row").agg(F.sum("chars").alias("removed_chars")))
    total = F.aggregate("plain", F.lit(0).cast("bigint"), lambda a, x: a + x.chars)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rest = measured.withColumn("line_chars", total).drop("plain").join(removed, "row", "left").fillna(0, ["removed_chars"])
    depleted = F.col("line_chars") - F.col("removed_chars") < min_rest * F.col("line_chars")
    return rest.select("id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars",
                       "removed_chars", base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"))
