"""Settings that every job runs under."""

from pyspark.sql import functions as F

from shoplens.session import prepare


def test_tasks_get_small_partitions(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        # 128 MB of texts that hardly compress.
        texts = prepare(spark).range(1_000_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))
        assert texts.groupBy("text").count().rdd.getNumPartitions() >= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
