"""Reading tables with all tasks."""

from pyspark.sql import functions as F

from commentpulse.plans.training import _reviews
from commentpulse.sources.tables import share_out


def _rows_by_task(df):
    return [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_one_large_row_group_is_shared_out(spark, tmp_path):
    spark.range(100_000).withColumnRenamed("id", "seq").coalesce(1).write.parquet(str(tmp_path / "one"))
    one = spark.read.parquet(str(tmp_path / "one"))
    shared = share_out(one, "seq")
    assert max(_rows_by_task(one)) == 100_000
    assert max(_rows_by_task(shared)) < 40_000
    assert shared.count() == shared.distinct().count() == 100_000
    spread = spark.range(0, 100_000, 1, 8)
    assert share_out(spread, "id") is spread  # no needless shuffle
    assert share_out(one.where("seq < 0"), "seq").count() == 0


def test_training_rows_are_shared_out(spark, tmp_path):
    rows = spark.range(20_000).select(F.col("id").alias("review_id"), F.lit("made up for the test").alias("text"),
                                      F.lit(0.0).alias("label"), F.current_timestamp().alias("rated_at"))
    rows.coalesce(1).write.parquet(str(tmp_path / "labelled_texts.parquet"))
    assert max(_rows_by_task(_reviews(spark, str(tmp_path)))) < 10_000
