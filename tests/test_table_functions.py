from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from emberline.operators.table_functions import (
    apply_table_function,
    apply_to_groups,
    wrap_pandas_function,
    register_table_function,
)
from emberline.plans.user_functions import WORD_COUNT_SCHEMA, WordCount
from tests.support import assert_rows, get_physical_plan


def test_udtf_accepts_literals_and_columns_in_sql(spark):
    register_table_function(spark, "count_words", WordCount, WORD_COUNT_SCHEMA)
    assert_rows(
        spark.sql("SELECT * FROM count_words('b a b')"),
        [("a", 1), ("b", 2), ("partition_total", 3)],
    )
    lateral_df = spark.sql(
        "SELECT text, word, word_count FROM VALUES ('x x') AS t(text), LATERAL count_words(text)"
    )
    assert ("x x", "x", 2) in lateral_df.collect()


def test_merge_shuffles_only_rows_emitted_by_terminate(spark):
    texts_df = spark.range(40, numPartitions=4).selectExpr(
        "'hot' AS k", "'a b' AS text"
    )
    merge_aggs = {"word_count": F.sum("word_count")}
    result_df = apply_table_function(
        texts_df,
        WordCount,
        ["text"],
        WORD_COUNT_SCHEMA,
        partition_by=["k"],
        merge=merge_aggs,
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_rows(
        result_df,
        [("hot", word, 1, False) for word in "ab"] * 40
        + [("hot", "partition_total", 80, True)],
    )


def test_non_additive_handler_terminates_once_per_group(spark):
    class DistinctCount:
        def __init__(self):
            self.seen = set()

        def eval(self, value):
            self.seen.add(value)

        def terminate(self):
            yield (len(self.seen),)

    df = spark.range(48_000, numPartitions=4).selectExpr(
        "id % 12000 AS k", "id DIV 24000 AS v"
    )
    result_df = apply_table_function(
        df, DistinctCount, ["v"], "n int", partition_by=["k"]
    )
    assert_rows(result_df, [(key, 2, True) for key in range(12_000)])


def test_ordered_handler_state_resets_for_each_group(spark):
    class CumulativeList:
        def __init__(self):
            self.seen = []

        def eval(self, value):
            self.seen = [*self.seen, value]
            yield (self.seen,)

    df = spark.createDataFrame(
        [(None, 2, 5), ("a", 2, None), (None, 1, 4), ("a", 1, 7)],
        "k string, n int, v int",
    )
    result_df = apply_table_function(
        df,
        CumulativeList,
        ["v"],
        "seen array<int>",
        partition_by=["k"],
        order_by=["n"],
        keep=["n"],
    )
    assert_rows(
        result_df.drop("closing"),
        [(None, 1, [4]), (None, 2, [4, 5]), ("a", 1, [7]), ("a", 2, [7, None])],
    )


def test_pandas_group_functions_preserve_nulls_and_bigint_precision(spark):
    df = spark.createDataFrame(
        [(None, 2**60 + 1), (None, None), ("a", 1)], "k string, v bigint"
    )
    add_group_size = wrap_pandas_function(lambda group: group.assign(size=len(group)))
    schema = "k string, v bigint, size bigint"
    assert_rows(
        apply_to_groups(df, ["k"], add_group_size, schema),
        [(None, 2**60 + 1, 2), (None, None, 2), ("a", 1, 1)],
    )


def test_large_group_is_passed_as_table_or_batch_iterator(spark):
    def count_table_rows(group: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(group)]})

    def count_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"rows": [sum(map(len, batches))]})

    single_group_df = spark.range(30_000).selectExpr("id * 0 AS k")
    for function in (count_table_rows, count_batch_rows):
        assert_rows(
            apply_to_groups(single_group_df, ["k"], function, "rows long"), [(30_000,)]
        )
