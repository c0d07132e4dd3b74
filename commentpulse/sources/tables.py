"""Declared-schema readers for the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse import schemas
from commentpulse.session import apply_settings

# Rows that one task may read however many tasks there could be; sharing out fewer costs more than it saves.
SMALL_SHARE = 5_000
# Rows of a task once a table has been shared out.
TASK_ROWS = 250_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (never inferred), under the settings that the jobs rely on."""
    apply_settings(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def share_out(table: DataFrame, key: str) -> DataFrame:
    """``table`` with its rows dealt to all tasks by ``key``, if few tasks would read most of them.

    A Parquet row group is read by one task, so a file with one large row group
    would keep all later work in that task.  The rows are counted from the
    files' footers; a table that is spread already is not shuffled.
    """
    tasks = table.sparkSession.sparkContext.defaultParallelism
    read = table.select(F.spark_partition_id().alias("task")).groupBy("task").agg(F.count(F.lit(1)).alias("rows"))
    rows, largest = read.agg(F.sum("rows"), F.max("rows")).first()
    if (largest or 0) <= max(SMALL_SHARE, 1.5 * (rows or 0) / tasks):
        return table
    return table.repartition(max(tasks, rows // TASK_ROWS), key)
