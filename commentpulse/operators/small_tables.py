"""Guard for the small side tables that are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A word list above this many rows is joined with a shuffle instead.
WORDS_BROADCAST_ROWS = 1_000_000


def broadcast_words(words: DataFrame, limit: int = WORDS_BROADCAST_ROWS) -> DataFrame:
    """A word list of at most ``limit`` rows, read once and broadcast by every later plan; a longer one as it is."""
    rows = words.limit(limit + 1).toArrow()
    return F.broadcast(words.sparkSession.createDataFrame(rows, words.schema)) if rows.num_rows <= limit else words
