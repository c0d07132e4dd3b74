"""Keyed tables in buckets, of which a merge reads and rewrites only those that it touches.

Each table's rows are dealt to buckets by a hash of their key.  One small file
lists which folder holds each bucket of each table at present.  A commit writes
the new buckets to folders of their own and then replaces that file, so readers
see all tables before the commit or all of them after it.

One writer at a time may commit to a folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from commentpulse.sources.store import file_system, read_pointer, write_pointer

BUCKETS = 32
#: Commits after which a replaced folder goes; until then, readers may still hold it.
KEPT_COMMITS = 3
# Folders that this process wrote and has since replaced, oldest commit first.
_replaced: dict[str, list[list[str]]] = {}
_made: set[str] = set()


class BucketedTables:
    """The keyed tables below ``root``.

    ``keys`` names the columns that decide a row's bucket, for each table.  The
    number of buckets is fixed by the first commit; choose it so that one bucket
    is a sensible amount to rewrite.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, list[str]], buckets: int = BUCKETS):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        listed = read_pointer(spark, self.root)
        state = json.loads(listed) if listed else {"buckets": buckets, "tables": {}}
        self.buckets, self.folders = state["buckets"], state["tables"]

    def bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(*self.keys[table]), F.lit(self.buckets)).cast("int")

    def touched(self, table: str, rows: DataFrame) -> list[int]:
        """The buckets that ``rows``, which have the table's key columns, belong to."""
        return sorted(r[0] for r in rows.select(self.bucket(table)).distinct().collect())

    def read(self, table: str, schema: str | StructType, buckets: list[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some buckets."""
        listed = self.folders.get(table, {})
        paths = [f"{self.root}/{folder}" for b, folder in listed.items() if buckets is None or int(b) in buckets]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, changes: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Replace buckets of one or more tables in one step.

        A change is all rows that the buckets in its list hold from now on.
        """
        fs, path = file_system(self.spark, self.root)
        folders, version = {t: dict(f) for t, f in self.folders.items()}, f"v-{uuid.uuid4().hex}"
        gone = []
        for table, (rows, buckets) in changes.items():
            if not buckets:
                continue
            target = f"{version}/{table}"
            # Rebalancing splits large buckets over tasks and files, and joins small ones.
            (rows.withColumn("bucket", self.bucket(table)).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/{target}"))
            listed = folders.setdefault(table, {})
            gone += [listed.pop(str(b)) for b in buckets if str(b) in listed]
            written = {s.getPath().getName() for s in fs.listStatus(path(f"{self.root}/{target}"))}
            new = {str(b): f"{target}/bucket={b}" for b in buckets if f"bucket={b}" in written}
            listed |= new
            _made.update(f"{self.root}/{folder}" for folder in new.values())
        write_pointer(self.spark, self.root, json.dumps({"buckets": self.buckets, "tables": folders}))
        self.folders = folders
        waiting = _replaced.setdefault(self.root, [])
        waiting.append([f for f in (f"{self.root}/{g}" for g in gone) if f in _made])
        while len(waiting) > KEPT_COMMITS:
            for folder in waiting.pop(0):
                fs.delete(path(folder), True)
                _made.discard(folder)
