"""Packing of tokenised documents into training sequences, online and in bounded space.

Each partition reads its documents once and keeps a fixed number of open
sequences.  Whole blocks of a document fill sequences of their own; the
remainder goes into the open sequence it fits best.  When it fits none, the
fullest one is topped up with the remainder's first tokens and emitted, so that
emitted sequences carry no padding.  The sequences still open at the end of all
partitions are laid end to end and cut anew; only the last one may be padded.

Defined results for odd input: a null or empty text is its end token alone;
repeated rows are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from commentpulse.llm.common import stored
from commentpulse.llm.tokens import encode, encoder

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"
#: Sequence numbers of a partition start at its number times this.
PER_PARTITION = 1 << 32
#: The sequences made of what partitions left open start here, above all others.
LEFTOVERS = 1 << 62
BATCH_BYTES = 8 << 20


class _Packer:
    """The open sequences of one partition; pieces leave as rows in the order of ``PIECES``, after the document's id."""

    def __init__(self, size: int, n_open: int, first_id: int):
        self.size, self.n_open, self.next_id = size, n_open, first_id
        self.open: dict[int, list] = {}
        self.used: dict[int, int] = {}

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _put(self, at: int, piece: tuple) -> None:
        self.open[at].append((piece, self.used[at]))
        self.used[at] += len(piece[2])

    def _emit(self, at: int, still_open: bool = False) -> Iterator[tuple]:
        self.used.pop(at)
        for (doc, start, ids, total), offset in self.open.pop(at):
            yield doc, start, len(ids), ids.tobytes(), total, at, offset, still_open

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        total, whole = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield doc, start, self.size, ids[start:start + self.size].tobytes(), total, self._new(), 0, False
        start = whole
        while start < total:
            left = total - start
            fits = [(used, at) for at, used in self.used.items() if used + left <= self.size]
            if fits:
                at, take = max(fits)[1], left
            elif len(self.used) < self.n_open:
                at, take = self._new(), left
                self.open[at], self.used[at] = [], 0
            else:
                at = max(self.used, key=self.used.get)
                take = self.size - self.used[at]
            self._put(at, (doc, start, ids[start:start + take], total))
            start += take
            if self.used[at] == self.size:
                yield from self._emit(at)

    def close(self) -> Iterator[tuple]:
        for at in list(self.open):
            yield from self._emit(at, True)


def _packed_by_partition(docs: DataFrame, id_col: str, text_col: str, ranks_path: str, end_id: int,
                         size: int, n_open: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECES}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = encoder(ranks_path)
        packer = _Packer(size, n_open, TaskContext.get().partitionId() * PER_PARTITION)
        id_type, out, held = pa.null(), [], 0

        def batch() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                   names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "open"])

        for rows_in in batches:
            id_type = rows_in.column("doc_id").type
            for doc, text in zip(rows_in.column("doc_id").to_pylist(), rows_in.column("text")):
                for piece in packer.add(doc, np.append(encode(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")):
                    out.append(piece)
                    held += len(piece[3]) + 64
                if held > BATCH_BYTES:
                    yield batch()
                    out, held = [], 0
        out += packer.close()
        if out:
            yield batch()

    return rows.mapInArrow(pack, schema)


def _merge_leftovers(pieces: DataFrame, size: int) -> DataFrame:
    """Lay the open sequences end to end and cut them every ``size`` tokens.

    The running token count is taken inside each partition's leftovers, which
    are few by construction, and over one total per partition.
    """
    part = pieces.withColumn("part", F.floor(F.col("sequence_id") / PER_PARTITION))
    totals = part.groupBy("part").agg(F.sum("length").alias("tokens"))
    before = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    inside = Window.partitionBy("part").orderBy("sequence_id", "offset")
    at = part.withColumn("inside", F.sum("length").over(inside) - F.col("length")).join(before, "part")
    at = at.withColumn("at", F.col("before") + F.col("inside"))
    cut = at.withColumn("seq", F.explode(F.expr(f"sequence(at div {size}, (at + length - 1) div {size})")))
    low, high = F.greatest("at", F.col("seq") * size), F.least(F.col("at") + F.col("length"), (F.col("seq") + 1) * size)
    cut = cut.withColumn("low", low).withColumn("n", high - low)
    skipped = F.col("low") - F.col("at")
    return cut.select("doc_id", (F.col("start") + skipped).alias("start"), F.col("n").alias("length"),
                      F.substring("ids", (skipped * 4 + 1).cast("int"), (F.col("n") * 4).cast("int")).alias("ids"),
                      "doc_tokens", (F.col("seq") + LEFTOVERS).alias("sequence_id"),
                      (F.col("low") % size).alias("offset"))


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 0, size: int = 1024, n_open: int = 64) -> DataFrame:
    """One row per piece of a document: where it comes from, its token ids and its place in a sequence.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers.  The
    pieces of a ``sequence_id`` follow each other by ``offset``, from 0 without gaps.
    """
    packed = stored(_packed_by_partition(docs, id_col, text_col, ranks_path, end_id, size, n_open), "packed")
    return packed.where("not open").drop("open").union(_merge_leftovers(packed.where("open"), size))
