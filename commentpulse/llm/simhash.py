"""Near-duplicate documents by 64-bit SimHash and pivot distance tables.

A document's fingerprint has a bit set when that bit is set in more than half
of its shingles' XXH64 hashes.  Fingerprints that differ in few bits are linked,
and linked documents form groups.

Links are found among distinct fingerprints only.  With ``max_bits`` = d, the 64
bits are cut into d + 3 blocks; two fingerprints within d bits agree in at least
three whole blocks, so each fingerprint is filed once per choice of three
blocks.  Inside a file, every fingerprint has a table of its distances to fixed
pivots.  By the triangle inequality, distances of linked fingerprints to any
pivot differ by at most d, so a pair with a larger difference at some pivot is
discarded; the rest is verified by its true distance.

Defined results for odd input: a null, empty or blank text has fingerprint 0 and
is linked like any other; a text with fewer words than a shingle is one shingle;
repeated rows get the same group; a null id takes part in a group, but names it
only when the whole group has null ids; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from commentpulse.llm.common import same, stored
from commentpulse.llm.components import connected_components

HASH_SEED = 42
N_PIVOTS = 24
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}".encode(), HASH_SEED) for i in range(N_PIVOTS)], np.uint64)
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1:]
    n = len(ends)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + SHINGLES_AT_ONCE].tolist(), ends[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The id and SimHash of each document, as columns ``id`` and ``fp``."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp"))


def _block_masks(max_bits: int) -> list[int]:
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, 3)]


def _linked_pairs(group: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``max_bits`` of each other; rows of a group are adjacent and in order of their first pivot distance."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    a, lag = np.arange(len(fps)), 0
    while len(a):
        lag += 1
        a = a[a + lag < len(fps)]
        b = a + lag
        near = (group[a] == group[b]) & (table[b, 0] - table[a, 0] <= max_bits)
        a, b = a[near], b[near]
        passed = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        x, y = a[passed], b[passed]
        true = np.bitwise_count(fps[x] ^ fps[y]) <= max_bits
        left.append(x[true])
        right.append(y[true])
    return np.concatenate(left or [a]), np.concatenate(right or [a])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each index's smallest connected index."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    Connected fingerprints of one file come out as a star, not as all their
    pairs, so the output is linear in the number of fingerprints.
    """
    first_pivot = int(PIVOTS[0].astype(np.int64))
    files = F.explode(F.array(*[F.struct(F.lit(i).alias("n"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                                for i, m in enumerate(_block_masks(max_bits))]))
    filed = (fps.select("fp").distinct().select("fp", files.alias("f"))
             .select(F.xxhash64("f.n", "f.key").alias("file"), "fp",
                     F.bit_count(F.col("fp").bitwiseXOR(F.lit(first_pivot))).alias("d"))
             .repartition("file").sortWithinPartitions("file", "d", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_f, rest_x = np.empty(0, np.int64), np.empty(0, np.int64)

        def out(group: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
            shared = np.zeros(len(group), bool)
            again = group[1:] == group[:-1]
            shared[1:] |= again
            shared[:-1] |= again
            group, x = group[shared], x[shared]
            root = _forest(len(x), *_linked_pairs(group, x.view(np.uint64), max_bits))
            child = root != np.arange(len(x))
            return pa.record_batch([pa.array(x[child]), pa.array(x[root[child]])], names=["a", "b"])

        for batch in batches:
            group = np.concatenate((rest_f, batch.column("file").to_numpy(zero_copy_only=False)))
            x = np.concatenate((rest_x, batch.column("fp").to_numpy(zero_copy_only=False)))
            if not len(group):
                continue
            whole = int(np.flatnonzero(group == group[-1])[0])  # the last file may go on in the next batch
            rest_f, rest_x = group[whole:], x[whole:]
            if whole:
                yield out(group[:whole], x[:whole])
        if len(rest_f) > 1:
            yield out(rest_f, rest_x)

    return filed.select("file", "fp").mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fp`` and ``group_id``, the smallest id of its group."""
    fps = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    root = connected_components(fingerprint_links(fps, max_bits))
    firsts = fps.groupBy("fp").agg(F.min("id").alias("first"))
    rooted = firsts.join(root, firsts.fp == root.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    groups = stored(rooted.join(lowest, "root").select("fp", "group_id"), "simhash-groups")
    return fps.join(groups, "fp").select("id", "fp", "group_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    A row without an id stays when its whole group has none.  Different texts under
    one id are different documents, and of repeated rows one stays.
    """
    text_hash = F.xxhash64(text_col)
    row = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), text_hash.alias("text_hash"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words, max_bits)
    firsts = groups.select("group_id.id", "group_id.text_hash").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("row_id"), text_hash.alias("row_hash"))
    kept = rows.join(firsts, same(rows.row_id, firsts.id) & (rows.row_hash == firsts.text_hash), "left_semi")
    return kept.dropDuplicates(["row_id", "row_hash"]).select("doc.*")
