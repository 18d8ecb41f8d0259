"""Task count must scale with table size so that the data per task stays bounded."""

from pyspark.sql import functions as F

from tests.support import small_tasks
from tillhouse.operators import skew


def test_join_does_not_inflate_partition_estimate(spark):
    df = spark.range(10_000)
    with small_tasks(spark, 30_000):
        assert skew.estimate_partition_count(
            df.join(df.withColumn("one", F.lit(1)), "id")
        ) <= 2 * skew.estimate_partition_count(df)


def test_small_or_unknown_size_tables_use_default_partition_count(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "id bigint, name string"
    ).select("id")
    assert skew.estimate_partition_count(spark.range(10)) is None
    assert skew.estimate_partition_count(unknown_size_df) is None
