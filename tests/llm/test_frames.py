from pyspark.sql.functions import count, spark_partition_id

from emberline.llm.frames import with_group_aggregates
from emberline.session import clone_session


def test_skewed_group_is_split_across_partitions(spark):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    df = clone_session(spark, scaled_down_conf).range(90_000, numPartitions=12)
    df = df.selectExpr("xxhash64(id) AS value", "if(id % 3 = 0, 0, id) AS key")
    result_df = with_group_aggregates(df, ["key"], count("*").alias("size")).withColumn(
        "task", spark_partition_id()
    )
    result_pdf = result_df.toPandas()
    assert result_pdf["size"].value_counts().to_dict() == {1: 60_000, 30_000: 30_000}
    assert result_pdf["task"].value_counts().max() < 9000
