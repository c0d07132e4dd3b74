"""Removal of boilerplate lines by a log-template tree.

A line is parsed down a tree: first by its number of tokens, then token by token.
A token with a digit is a variable field and takes the wildcard branch.  The leaf
is the line's template.  Templates found in many documents are boilerplate,
unless more than half of their tokens are variable, as in rows of numbers.  A long
line is also compared by its whole text, and is a repeated passage as soon as a
second document holds it.  Recurring lines are dropped from all but the first
document that holds them, the one with the smallest id.  So of a group of copies
one stays whole.

Defined results for odd input: a null text stays null and has no lines; lines of
fewer tokens than ``min_tokens`` are never dropped; a line that repeats inside
one document counts once; a repeated row counts as the same document; different
texts under one id, or under none, are different documents, and null ids come
first; a document that loses all its lines has an empty text; an empty table
gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import broadcast_if_small, same, stored

VARIABLE = re.compile(r"\d")
WILDCARD = "<*>"
#: Marks a line without a template, or too short to be compared by its whole text.
NO_TEMPLATE = 0


def template_of(line: str, min_tokens: int) -> int:
    """The leaf of a line, as a signed 64-bit hash of its token count and tokens."""
    tokens = line.split()
    if len(tokens) < min_tokens:
        return NO_TEMPLATE
    branch = [WILDCARD if VARIABLE.search(t) else t for t in tokens]
    if 2 * branch.count(WILDCARD) > len(tokens):
        return NO_TEMPLATE
    return xxhash.xxh64_intdigest(f"{len(tokens)} {' '.join(branch)}".encode("utf-8", "surrogatepass")) - (1 << 63) or 1


def passage_of(line: str, long_tokens: int) -> int:
    """A long line's whole text, up to blanks, as a signed 64-bit hash."""
    tokens = line.split()
    if len(tokens) < long_tokens:
        return NO_TEMPLATE
    return xxhash.xxh64_intdigest(" ".join(tokens).encode("utf-8", "surrogatepass")) - (1 << 63) or 1


def _keys(hashes: Column, whole: bool) -> Column:
    """An array of hashes with their places; ``whole`` tells passages from templates."""
    return F.transform(hashes, lambda x, i: F.struct(i.alias("line"), F.lit(whole).alias("whole"), x.alias("key")))


def drop_boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_tokens: int = 4, min_docs: int = 10, long_tokens: int = 20) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``.

    A template recurs from ``min_docs`` documents on, and a line of ``long_tokens`` or more from two on.
    Returns a struct ``doc`` with the input's columns, and ``n_lines`` and ``n_dropped``.
    """
    @F.pandas_udf("templates array<bigint>, passages array<bigint>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        lines = [None if t is None else t.split("\n") for t in texts]
        return pd.DataFrame({"templates": [own and [template_of(x, min_tokens) for x in own] for own in lines],
                             "passages": [own and [passage_of(x, long_tokens) for x in own] for own in lines]})

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, dropped):
            lines = [] if text is None else text.split("\n")
            gone = np.zeros(len(lines), bool)
            if drop is not None:
                gone[drop] = True
            if gone.any():
                text = "\n".join(x for x, g in zip(lines, gone) if not g)
            out.append((text, len(lines), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]
    parsed = stored(docs.select(*key, parse(F.col(text_col)).alias("parsed")).select("id", "text_hash", "parsed.*"), "line-templates")
    holders = parsed.distinct().select(F.struct("id", "text_hash").alias("holder"), "templates", "passages")
    placed = F.concat(_keys(F.col("templates"), False), _keys(F.col("passages"), True))
    once = F.concat(_keys(F.array_distinct("templates"), False), _keys(F.array_distinct("passages"), True))
    lines, held = [holders.select("holder", F.explode(keys).alias("x")).select("holder", "x.*").where(F.col("key") != NO_TEMPLATE) for keys in (placed, once)]
    counted = held.groupBy("whole", "key").agg(F.count("*").alias("n"), F.min("holder").alias("first"))
    recurs = F.col("n") >= F.when(F.col("whole"), 2).otherwise(min_docs)
    recurring = broadcast_if_small(stored(counted.where(recurs).select("whole", "key", "first"), "recurring-lines"))
    repeats = lines.join(recurring, ["whole", "key"]).where(~same(F.col("holder"), F.col("first")))
    dropped = stored(repeats.groupBy("holder.id", "holder.text_hash").agg(F.collect_set("line").alias("dropped")), "boilerplate-lines")

    rows = docs.select(F.struct("*").alias("doc"), *key)
    # What to drop grows with the texts, so both sides are shuffled at any size.
    marked = rows.join(dropped.hint("merge"), same(rows.id, dropped.id) & (rows.text_hash == dropped.text_hash), "left")
    cleaned = marked.select("doc", without(F.col("doc").getField(text_col), "dropped").alias("new"))
    columns = [F.col("new.text").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return cleaned.select(F.struct(*columns).alias("doc"), "new.n_lines", "new.n_dropped")
