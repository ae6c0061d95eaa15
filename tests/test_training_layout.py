"""Test that the tasks, shuffles and cached rows of a model fit are bounded by cluster size (two cores here)."""

import pytest

from emberline.ml import mllib


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(mllib, "_MIN_TASK_ROWS", 10)
    return spark.range(400).selectExpr(
        "id", "double(id % 7) AS x", "int(id % 7 > 2) AS y"
    )


def test_partitions_too_large_to_cache_are_split_into_multiple_of_core_count(
    rows, monkeypatch
):
    monkeypatch.setattr(mllib, "_MAX_TASK_ROWS", 150)
    training_df = mllib.repartition_for_training(rows)
    assert (training_df.rdd.getNumPartitions(), training_df.count()) == (4, 400)


def test_partition_count_is_unchanged_with_ten_times_the_rows(rows):
    small_partition_count, large_partition_count = (
        mllib.repartition_for_training(df).rdd.getNumPartitions()
        for df in (rows.filter("id < 40"), rows)
    )
    assert small_partition_count == large_partition_count
