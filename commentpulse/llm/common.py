"""Helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.session import job_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: The written tables of this process that are still there: their file system and path.
_tables: dict[DataFrame, tuple] = {}


def remove_stored(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote, once nothing reads it any more."""
    if table in _tables:
        fs, path = _tables.pop(table)
        fs.delete(path, True)


@atexit.register
def _remove_all() -> None:
    """The file systems outlive a stopped session, so tables go even then."""
    with contextlib.suppress(Py4JError, OSError):  # the JVM itself has gone
        for table in list(_tables):
            remove_stored(table)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The written table cuts the lineage, so a lost executor costs only the tasks
    it was running, and its true size is known to the planner.  It is removed
    when the Python process ends, or earlier by ``remove_stored``.
    """
    spark = df.sparkSession
    path = job_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    _tables[table] = (hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath)
    return table


def broadcast_if_small(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast of a stored table only when its row count is within the bound.

    Larger tables go without the hint, and the join shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def same(left: Column, right: Column) -> Column:
    """Equality under which two nulls match."""
    return left.eqNullSafe(right)


def word_grams(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words of an array column; it must be a stored column, as its parts are read one by one."""
    grams = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))
    return F.slice(grams, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
