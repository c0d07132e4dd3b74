"""Tables sorted once, from which any page is read without reading the pages before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from commentpulse.operators.ranking import global_rank
from commentpulse.sources.store import current_version, path_exists, replace_table

# Ranks in one folder.  Readers work out a page's folder from it, so a sorted table keeps the number it was written with.
BLOCK_ROWS = 100_000


def sort_rows(rows: DataFrame, order: list[Column], root: str, block_rows: int = BLOCK_ROWS) -> int:
    """Rank ``rows`` by ``order``, a strict total order, store them at ``root`` in blocks of ranks and return their number.

    Readers see the former table until the new one is complete.
    """
    ranked = global_rank(rows, order)
    replace_table(ranked.withColumn("block", F.floor((F.col("rank") - 1) / block_rows)), root, partition_by=("block",))
    return ranked.count()


def read_page(spark: SparkSession, root: str, schema: StructType, page: int, size: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of one page, in the columns of ``schema`` and with their ``rank``; a page beyond the last is empty.

    Only the blocks that the page lies in are opened.
    """
    schema = StructType([*schema.fields, StructField("rank", LongType())])
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    table = current_version(spark, root)
    if table is None:
        raise FileNotFoundError(f"no sorted table under {root}")
    first, last = (page - 1) * size + 1, page * size
    paths = [f"{table}/block={b}" for b in range((first - 1) // block_rows, (last - 1) // block_rows + 1)]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).where(F.col("rank").between(first, last))
