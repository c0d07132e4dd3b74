"""Token counts of the sections of documents, from one encoding of each whole text.

The fields of a document are joined by line breaks and encoded once.  Each
token's span is then looked up among the spans of the sections: a field's lines,
each with the line break that ends it.  A token that crosses a boundary counts
for the section that holds its middle byte (the earlier one of two middle bytes),
so the sections of a document add up to the tokens of its text.

Defined results for odd input: null fields are empty; an empty text is one
section without tokens; repeated rows are counted once each; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from commentpulse.llm.tokens import encode, encoder

DOCS_AT_ONCE = 500


def _sections(fields: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, field number and line number of each line of the joined fields."""
    starts, field, line, at = [], [], [], 0
    for number, text in enumerate(fields):
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        own = np.concatenate(([0], np.flatnonzero(raw == 10) + 1))
        starts.append(own + at)
        field.append(np.full(len(own), number))
        line.append(np.arange(len(own)))
        at += len(raw) + 1
    return np.concatenate(starts), np.concatenate(field), np.concatenate(line)


def count_section(text_sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of these reach into another section; ``text_sizes`` are the tokens' bytes."""
    ends = np.cumsum(text_sizes)
    begins = ends - text_sizes
    middle = np.searchsorted(starts, begins + (text_sizes - 1) // 2, side="right") - 1
    crossing = np.searchsorted(starts, begins, side="right") != np.searchsorted(starts, ends - 1, side="right")
    return np.bincount(middle, minlength=len(starts)), np.bincount(middle[crossing], minlength=len(starts))


def section_token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                         fields: Sequence[str] = ("text",)) -> DataFrame:
    """One row per line of each field: ``doc_id``, ``field``, ``line`` (from 0), ``n_tokens`` and ``n_crossing``."""
    names = list(fields)
    rows = docs.select(F.col(id_col).alias("doc_id"), *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f"f{i}")
                                                        for i, f in enumerate(names)])
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, field string, line bigint, n_tokens bigint, n_crossing bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = encoder(ranks_path)
        field_names = pa.array(names)
        for whole in batches:
            for first in range(0, len(whole), DOCS_AT_ONCE):
                batch = whole.slice(first, DOCS_AT_ONCE)
                found = []
                for texts in zip(*(column.to_pylist() for column in batch.columns[1:])):
                    starts, field, line = _sections(texts)
                    found.append((field, line, *count_section(sizes[encode(encoding, "\n".join(texts))], starts)))
                which = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                field, line, n, crossing = (np.concatenate(c) for c in zip(*found))
                yield pa.record_batch([batch.column(0).take(pa.array(which)), field_names.take(pa.array(field)),
                                       pa.array(line), pa.array(n), pa.array(crossing)],
                                      names=["doc_id", "field", "line", "n_tokens", "n_crossing"])

    return rows.mapInArrow(count, schema)
