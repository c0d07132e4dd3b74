"""Removal of long byte strings that already occurred earlier, by suffix arrays in shards.

A byte goes when a string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or earlier in the same one.  Strings never cross
documents, and all of them are judged on the input.

Equal strings have to meet in one shard.  For this each string is filed under its
anchor, the gram with the smallest hash inside it, which equal strings share.
Neighbouring strings mostly have the same anchor and travel together.  A first
pass counts the anchors; anchors found only once have no equal string, and a
bitmap of fixed size keeps most of them from being sent at all.  Inside a shard
the suffixes are sorted by Larsson-Sadakane refinement: groups of suffixes that
are still equal are sorted again by the ranks further on, and the compared
length doubles each time.

Defined results for odd input: a null or empty text has no bytes; rows that repeat
an id and a text count as one document and get the same result; documents with the
same id come in the order of a hash of their texts, and those without an id come
first; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from commentpulse.llm.common import same

GRAM = 32
#: The low bits of a search key hold the position, so that the leftmost of equal grams is the anchor.
PLACE = np.uint64((1 << 28) - 1)
BASE = 0x9E3779B97F4A7C15
BITMAP_BITS = 27


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` and of its inverse modulo 2**64, up to 2**bits of them."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of string starts with one anchor: its first and last start, and the anchor's hash."""
    if len(raw) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    power, inverse = _powers(max(12, len(raw).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)], dtype=np.uint64)))
    grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[:len(raw) - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    low, width, window = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < window:
        low = np.minimum(low[:width - window], low[window - width:])
    place = (low & PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    # Smallest hashes are small, so they are mixed once more: the bitmap goes by their high bits.
    return first, np.concatenate((first[1:], [len(place)])) - 1, grams[place[first]] * np.uint64(BASE)


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, the same for two starts exactly when ``length`` bytes from there are equal.

    ``length`` is from 16 to 128, and the text goes on for ``length`` bytes after each start.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(128, np.uint8))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:n + i]
    order = np.argsort(key)
    slots, rank, depth = np.arange(n), np.zeros(n + 128, np.int64), 8
    key, part = key[order], order
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[part] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        if 2 * depth > length:
            break
        # Suffixes alone in their group are in place; the others are compared twice as far.
        open_group = ~(new & np.concatenate((new[1:], [True])))
        slots, part = slots[open_group], part[open_group]
        if not len(part):
            break
        key = rank[part] << 32 | rank[part + depth]
        again = np.argsort(key)
        key, part, depth = key[again], part[again], 2 * depth
    return rank[starts] << 32 | rank[starts + max(0, length - depth)]


def _repeated_runs(rows: pd.DataFrame, carried: int, length: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Byte ranges of ``rows`` covered by strings that an earlier row or start holds; and which rows hold a string first.

    The first ``carried`` rows were judged before and only serve for comparison.
    """
    sizes = rows["bytes"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    n_starts = sizes - length + 1
    row = np.repeat(np.arange(len(rows)), n_starts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
    found = equal_strings(np.frombuffer(b"".join(rows["bytes"]), np.uint8), begins[row] + inside, length)
    again = np.ones(len(found), bool)
    again[np.unique(found, return_index=True)[1]] = False
    holds_first = np.bincount(row[~again], minlength=len(rows)) > 0
    at = np.flatnonzero(again & (row >= carried))
    if not len(at):
        return rows.iloc[:0][["id", "text_hash"]].assign(begin=0, end=0), holds_first
    edge = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
    first, last = at[np.concatenate(([True], edge))], at[np.concatenate((edge, [True]))]
    origin = rows["first"].to_numpy()[row[first]]
    out = rows.iloc[row[first]][["id", "text_hash"]]
    return out.assign(begin=origin + inside[first], end=origin + inside[last] + length), holds_first


def _repeats(files: DataFrame, length: int, shard_rows: int) -> DataFrame:
    """``id``, ``text_hash``, ``begin`` and ``end`` of repeated byte ranges, from rows sorted by anchor, document and place.

    A shard ends after about ``shard_rows`` rows.  When its last anchor goes on, the rows of it that hold a string first
    are carried into the next shard, so memory follows the different strings of one anchor, not its occurrences.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, carried = [], 0

        def shard(ended: bool) -> tuple[list[pd.DataFrame], pd.DataFrame]:
            rows = pd.concat(held, ignore_index=True).drop_duplicates(["anchor", "id", "text_hash", "first"])
            own = rows["anchor"].to_numpy()
            again = own[1:] == own[:-1]
            going_on = (own == own[-1:]) & (not ended)
            needed = np.append(again, False) | np.insert(again, 0, False) | going_on if len(own) else going_on
            rows = rows[needed]
            if not len(rows):
                return [], rows
            # A row that equals an earlier one of its anchor is repeated as a whole and needs no sorting.
            copy = rows.duplicated(["anchor", "bytes"]).to_numpy()
            copies = rows.loc[copy, ["id", "text_hash"]].assign(begin=rows["first"], end=rows["first"] + rows["bytes"].map(len))
            going_on, rows = going_on[needed][~copy], rows[~copy]
            found, holds_first = _repeated_runs(rows, int(needed[:carried].sum()), length)
            return [copies, found], rows[going_on & holds_first]

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= carried + shard_rows:
                found, rest = shard(False)
                held, carried = [rest], len(rest)
                yield from found
        if held:
            yield from shard(True)[0]

    id_type = files.schema["id"].dataType.simpleString()
    return files.mapInPandas(search, f"id {id_type}, text_hash bigint, begin bigint, end bigint")


def _encoded(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                            shard_rows: int = 15_000) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_anchors(_encoded(t.as_py()), length)[2] for t in batch.column("text")]
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    # The bitmap has a fixed size and comes in parts of 4 KB.  A fuller one lets more single anchors pass, and loses none.
    slot = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS) + 1
    counted = rows.select("text").mapInArrow(hashes, "anchor bigint").groupBy("anchor").count().where("count > 1")
    parts = (counted.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("at")).repartition("part")
             .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    bitmap = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    for part in parts:
        bitmap[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    shared_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared_bitmap.value
        for batch in batches:
            doc, anchor, begin, strings = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                raw = (text.as_py() or "").encode("utf-8")
                first, last, own = _anchors(np.frombuffer(raw, np.uint8), length)
                at = own >> np.uint64(64 - BITMAP_BITS)
                known = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                doc.append(np.full(len(known), i))
                anchor.append(own[known])
                begin.append(first[known])
                strings += [raw[a:b] for a, b in zip(first[known].tolist(), (last[known] + length).tolist())]
            doc = pa.array(np.concatenate(doc))
            yield pa.record_batch([pa.array(np.concatenate(anchor).view(np.int64)), batch.column("id").take(doc), batch.column("text_hash").take(doc),
                                   pa.array(np.concatenate(begin)), pa.array(strings, pa.binary())], names=["anchor", "id", "text_hash", "first", "bytes"])

    id_type = rows.schema["id"].dataType.simpleString()
    files = rows.mapInArrow(file, f"anchor bigint, id {id_type}, text_hash bigint, first bigint, bytes binary")
    files = files.repartition("anchor").sortWithinPartitions("anchor", "id", "text_hash", "first")
    ranges = _repeats(files, length, shard_rows).groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("ranges"))
    # The ranges grow with the texts, so both sides are shuffled at any size.
    ranges = ranges.select(F.col("id").alias("cut_id"), F.col("text_hash").alias("cut_hash"),
                           F.col("ranges.begin").alias("begin"), F.col("ranges.end").alias("end")).hint("merge")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, begin, end in zip(texts, begins, ends):
            raw = _encoded(text)
            if begin is None:
                out.append((len(raw), 0, 0, raw.tobytes()))
                continue
            depth = np.bincount(begin, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(ranges, same(rows.id, ranges.cut_id) & (rows.text_hash == ranges.cut_hash), "left")
    return joined.select("id", cut("text", "begin", "end").alias("x")).select("id", "x.*")
