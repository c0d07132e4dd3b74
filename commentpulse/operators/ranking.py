"""Ranks over a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a strict total order).

    A global ``row_number()`` window would move every row into one task.
    Instead the rows are range-partitioned by the order and sorted inside each
    partition, then written out with a reliable ``checkpoint`` so that the
    partition layout is fixed.  A row's rank is its position inside its
    partition plus the rows of the partitions before.  These offsets are one
    small row per shuffle partition, so they can be broadcast at any table size.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = sorted_df.select("*", F.spark_partition_id().alias("__part"),
                              F.monotonically_increasing_id().alias("__mid")).checkpoint(eager=True)
    up_to_here = F.sum("count").over(Window.orderBy("__part"))
    offsets = staged.groupBy("__part").count().select("__part", (up_to_here - F.col("count")).alias("__before"))
    # monotonically_increasing_id = (partition << 33) + index inside the partition.
    index = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    return (staged.join(F.broadcast(offsets), "__part")
            .select(*df.columns, (F.col("__before") + index + 1).alias(rank_col)))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with ranks 1..k.

    Planned as a distributed top-k (each task keeps k rows) followed by a
    window over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
