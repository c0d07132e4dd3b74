"""Result stores on plain Parquet folders.

* ``append_new``      -- append rows whose key is not stored yet, so a rerun
                         adds nothing;
* ``write_batch``     -- write a micro-batch of a stream to a folder of its own,
                         so a re-delivered one adds nothing; ``read_batches``
                         reads them all;
* ``replace_table``   -- write a new version of a table and switch readers to
                         it with one atomic rename of a pointer file;
* ``read_table_current`` -- read the version the pointer names.

The MongoDB and Kafka sinks of a deployment take the same DataFrames through
``df.write.format(fmt).options(**opts)``; they are not exercised here.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that turns strings into its paths."""
    fs, _, jvm = _fs(spark, path)
    return fs, jvm.org.apache.hadoop.fs.Path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed data files; some clusters write no _SUCCESS marker."""
    fs, hpath, jvm = _fs(spark, path.rstrip("/") + "/{_SUCCESS,_spark_metadata,part-*,*=*}")
    return bool(fs.globStatus(hpath))


def append_new(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    Idempotent: running it again with the same rows appends nothing.  The
    check is an anti join against the stored keys only (column pruning reads
    just the key columns).  Each write is one Spark job commit, so a failed
    attempt leaves no partial files behind and is simply retried.
    """
    spark = df.sparkSession
    fresh = df
    if has_data(spark, path):
        stored = spark.read.format(fmt).load(path).select(*keys)
        fresh = df.join(stored, keys, "left_anti")
    fresh.dropDuplicates(keys).write.mode("append").format(fmt).save(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Store one micro-batch of the running streaming query below ``path``.

    Its cost does not depend on what is stored already.  The batch appears in one
    rename under the query's id and its own number; a batch that is there already
    was delivered again and is left as it is.  The id lives in the query's
    checkpoint: a query that starts afresh needs a fresh store.
    """
    spark = df.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    target, staged = f"{path.rstrip('/')}/batch={query}-{batch_id}", f"{path.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    if path_exists(spark, target):
        return
    df.write.format(fmt).save(staged)
    fs, hpath, jvm = _fs(spark, staged)
    if not fs.rename(hpath, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {staged} to {target}")


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All rows that ``write_batch`` stored at ``path``."""
    return spark.read.format(fmt).load(path).drop("batch")


#: Versions of each table that this process wrote and has not removed, oldest first.
_written: dict[str, list[str]] = {}
KEPT_VERSIONS = 3


def _pointer(root: str) -> str:
    return root.rstrip("/") + "/_CURRENT"


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and point readers at it (see ``replace_tables``)."""
    return replace_tables({"": df}, root, fmt, partition_by)


def replace_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write tables as the folders of one new version under ``root`` and point readers at it.

    The data goes to a fresh version folder first; only after that write has
    committed is the pointer file replaced, by writing a temporary file and
    renaming it over the old one.  Readers therefore see the old version or
    the new one, never a partial rewrite.  The last few versions stay for readers
    still holding them; older ones that this process wrote are removed.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    target = f"{root.rstrip('/')}/{version}"
    for name, df in tables.items():
        df.write.format(fmt).partitionBy(*partition_by).save(f"{target}/{name}".rstrip("/"))
    write_pointer(spark, root, version)
    fs, _, jvm = _fs(spark, root)
    versions = _written.setdefault(root.rstrip("/"), [])
    versions.append(target)
    while len(versions) > KEPT_VERSIONS:
        fs.delete(jvm.org.apache.hadoop.fs.Path(versions.pop(0)), True)
    return target


def write_pointer(spark: SparkSession, root: str, text: str) -> None:
    """Replace the file that tells readers what is current under ``root``, in one atomic rename."""
    fs, _, jvm = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_CURRENT.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    pointer = jvm.org.apache.hadoop.fs.Path(_pointer(root))
    # FileContext rename with OVERWRITE is atomic on HDFS and local file systems.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        pointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(tmp, pointer, arr)


def read_pointer(spark: SparkSession, root: str) -> str | None:
    """What ``write_pointer`` wrote last under ``root``; None if nothing yet."""
    fs, _, jvm = _fs(spark, root)
    pointer = jvm.org.apache.hadoop.fs.Path(_pointer(root))
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line.strip()


def current_version(spark: SparkSession, root: str) -> str | None:
    version = read_pointer(spark, root)
    return version and f"{root.rstrip('/')}/{version}"


def read_table_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the version of a replaced table that its pointer names."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def content_version(*tables: DataFrame) -> str:
    """A short name for the contents of small tables, whatever the order of their rows.

    Results that depend on these tables are stored under it, so that a change
    gives new results instead of the stored ones.
    """
    parts = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha1(repr([tuple(p) for p in parts]).encode()).hexdigest()[:12]
