"""Language of texts, by Bayesian fusion of several kinds of evidence.

Three kinds of evidence are multiplied for each language:

* the likelihood of the text under byte trigrams counted per language;
* how often texts of that language declare the markup language that this one does;
* the language's share on the text's host.  Hosts with few texts lean on the share
  of their address suffix, and suffixes on the share of the whole table.

The last two are counted over all texts, by the language that the text alone
suggests.  The trigram counts come from a bounded sample of labelled documents.

Defined results for odd input: a text without letters, or a null one, has no
language and is not accepted; missing markup counts for no language; a missing
host has the share of the whole table; without any labelled document no language
is known and every text with letters is accepted as it is; repeated rows count once
each; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import broadcast_if_small, same, stored

BUCKET_BITS = 16
#: Neighbouring trigrams share bytes, so each counts for a third.
OVERLAP = 3
#: Lower-case ASCII letters, one blank for all other ASCII characters, and other bytes as they are.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")
DECLARED = re.compile(r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""")


@dataclass(frozen=True)
class LanguageModel:
    """``log_share[i, b]``: log share of trigram bucket b in texts of ``languages[i]``."""
    languages: list[str]
    log_share: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode("utf-8").translate(PLAIN), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761) if len(raw) > 2 else raw[:0]
    return mixed >> np.uint32(32 - BUCKET_BITS)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       sample_docs: int = 5000) -> LanguageModel:
    """Trigram shares from about ``sample_docs`` labelled documents, chosen by a hash of their id."""
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, sample_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                found = np.bincount(np.concatenate([_trigrams(t) for t in texts]), minlength=1 << BUCKET_BITS)
                bucket = np.flatnonzero(found)
                yield pd.DataFrame({"label": label, "bucket": bucket, "n": found[bucket]})

    rows = sample.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    # At most one row for each language and bucket reaches the driver.
    counts = rows.mapInPandas(count, "label string, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    table[counts["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def pages_as_texts(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with the visible ``text`` of their markup, the language it ``declared``, and the ``host`` of their address."""
    @F.pandas_udf("text string, declared string")
    def parse(markup: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [None if m is None else html.unescape(HIDDEN.sub(" ", m)) for m in markup],
                             "declared": [found[1].lower() if m and (found := DECLARED.search(m)) else None for m in markup]})
    host = F.nullif(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    parsed = pages.withColumn("parsed", parse(F.col(html_col)))
    return parsed.withColumns({"text": F.col("parsed.text"), "declared": F.col("parsed.declared"), "host": host}).drop("parsed")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _leaning(counts: str, parent: str, weight: float) -> Column:
    """Shares of an array of counts, leaning on the parent's shares as if these were ``weight`` more texts."""
    return F.transform(counts, lambda n, i: (n + weight * F.get(parent, i)) / (_total(F.col(counts)) + weight))


def _counts(languages: int) -> Column:
    """An array with the number of texts of each ``best`` language."""
    return F.array(*[F.sum(F.when(F.col("best") == i, 1.0).otherwise(0.0)) for i in range(languages)])


def identify_languages(texts: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       host_col: str | None = None, declared_col: str | None = None,
                       min_probability: float = 0.5, lean: float = 20.0) -> DataFrame:
    """One row per text: ``id``, ``text_hash``, ``host``, ``declared``, ``language``, ``probability`` and ``accepted``.

    ``lean`` is the number of texts that a host or suffix needs for its own shares to outweigh those above it.
    """
    log_share, n = model.log_share, len(model.languages)

    @F.pandas_udf("n_letters bigint, logs array<double>")
    def read(column: pd.Series) -> pd.DataFrame:
        out = []
        for text in column:
            found = _trigrams(text or "")
            out.append((sum(map(str.isalpha, text or "")), [float(row[found].sum(dtype=float)) / OVERLAP for row in log_share]))
        return pd.DataFrame(out, columns=["n_letters", "logs"])

    own = lambda name: F.lower(F.col(name).cast("string")) if name else F.lit(None).cast("string")
    seen = texts.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), own(host_col).alias("host"),
                        own(declared_col).alias("declared"), read(F.col(text_col)).alias("e"))
    if not n:
        return seen.select("id", "text_hash", "host", "declared", F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"), (F.col("e.n_letters") > 0).alias("accepted"))
    best = F.array_position("e.logs", F.array_max("e.logs")).cast("int") - 1
    seen = stored(seen.select("id", "text_hash", "host", "declared", "e.*", best.alias("best")), "language-evidence")
    lettered = seen.where("n_letters > 0")

    everywhere = [x or 0.0 for x in lettered.agg(_counts(n).alias("n")).first().n]
    shares = F.array(*[F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere])
    hosts = stored(lettered.where("host is not null").groupBy("host").agg(_counts(n).alias("n"))
                   .withColumn("suffix", F.substring_index("host", ".", -1)), "language-hosts")
    suffixes = hosts.groupBy("suffix").agg(F.array(*[F.sum(F.get("n", i)) for i in range(n)]).alias("n")).withColumn("above", shares)
    suffixes = suffixes.select("suffix", _leaning("n", "above", lean).alias("above"))
    priors = hosts.join(suffixes, "suffix").select("host", _leaning("n", "above", lean).alias("prior"))
    markup = lettered.where("declared is not null").groupBy("declared").agg(_counts(n).alias("n"))
    markup = markup.select("declared", F.array(*[(F.get("n", i) + 0.1) / (everywhere[i] + 1) for i in range(n)]).alias("markup"))

    fused = (seen.join(broadcast_if_small(stored(priors, "language-priors")), "host", "left")
             .join(broadcast_if_small(stored(markup, "language-markup")), "declared", "left"))
    score = F.transform("logs", lambda x, i: x + F.log(F.get(F.coalesce("prior", shares), i)) + F.coalesce(F.log(F.get("markup", i)), F.lit(0.0)))
    fused = fused.withColumn("score", score).withColumn("top", F.array_max("score"))
    fused = fused.withColumn("probability", 1 / _total(F.transform("score", lambda x: F.exp(x - F.col("top")))))
    name = F.get(F.array(*map(F.lit, model.languages)), F.array_position("score", F.col("top")).cast("int") - 1)
    known = F.col("n_letters") > 0
    return fused.select("id", "text_hash", "host", "declared", F.when(known, name).alias("language"), F.when(known, F.col("probability")).alias("probability"),
                        (known & (F.col("probability") >= min_probability)).alias("accepted"))


def keep_identified(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    found = identify_languages(docs, model, id_col, text_col, **options)
    rejected = stored(found.where(~F.col("accepted")).select("id", "text_hash").distinct(), "language-rejected")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"))
    return rows.join(broadcast_if_small(rejected), same(rows.row_id, rejected.id) & (rows.row_hash == rejected.text_hash), "left_anti").select("doc.*")
