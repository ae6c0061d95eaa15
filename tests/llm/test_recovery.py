"""Test recovery from executor loss: recomputed shuffle outputs must be consistent with the surviving ones."""

import numpy as np
import pytest

from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.neighbour_search import VectorIndex
from emberline.llm.packing import pack_chunks
from emberline.llm.substring_dedup import remove_repeated_passages
from emberline.session import setting
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows


def make_near_duplicates_df(spark):
    return documents(
        spark,
        [
            (n, f"{generate_text(120, n % 17)} {generate_text(5, n)}")
            for n in range(200)
        ],
    ).repartition(4)


def passages(spark):
    return remove_repeated_passages(
        make_near_duplicates_df(spark), block_bytes=10_000
    ).drop("kept")


def components(spark):
    return JaccardJoin(make_near_duplicates_df(spark), block_bytes=10_000).components()


def sequences(spark):
    return pack_chunks(
        spark.range(3000).selectExpr("id", "1 + id % 7 * 300 AS length").repartition(4)
    )


def neighbours(spark):
    embeddings = np.random.default_rng(0).normal(size=(1500, 8)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<double>"
    ).repartition(4)
    return VectorIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))


@pytest.mark.parametrize("operator", [passages, components, sequences, neighbours])
def test_result_is_unchanged_after_losing_half_of_shuffle_outputs(spark, operator):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    new_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = operator(spark)
        first_shuffle_id = new_shuffle_id()
        expected = result_df.collect()
        output_counts = {
            shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in range(first_shuffle_id, new_shuffle_id())
        }
        for shuffle_id, num_outputs in output_counts.items():
            for map_index in range(0, num_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
        num_remaining = sum(map(tracker.getNumAvailableOutputs, output_counts))
        assert_rows(result_df, expected)
    assert 0 < num_remaining < sum(map(tracker.getNumAvailableOutputs, output_counts))
