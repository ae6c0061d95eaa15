import pytest
from pyspark.sql.functions import expr

from emberline import storage
from emberline.llm.stages import run_stages
from emberline.sources.parquet import read_table
from tests.support import assert_rows


def make_tracked_stages(calls, doubled_expr):
    def filter_even_ids(spark, docs_df, data_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0").select("doc_id")

    def select_doubled(spark, docs_df, data_dir):
        calls.append("double")
        return docs_df.select(expr(doubled_expr).alias("doubled"))

    return [("even", filter_even_ids), ("double", select_doubled)]


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data, remote_folder
):
    calls = []
    with pytest.raises(Exception, match="cut short"):
        run_stages(
            spark,
            make_tracked_stages(calls, "if(doc_id < 9, 0, raise_error('cut short'))"),
            small_data,
            remote_folder,
        )
    expected = (
        read_table(spark, small_data, "documents")
        .filter("doc_id % 2 = 0")
        .selectExpr("2 * doc_id")
        .collect()
    )
    for _ in range(2):
        assert_rows(
            run_stages(
                spark,
                make_tracked_stages(calls, "2 * doc_id"),
                small_data,
                remote_folder,
            ),
            expected,
        )
    assert calls == ["even", "double", "double"]
    assert storage.read_json(f"{remote_folder}/double.json")["rows"] == len(expected)


def test_checkpoints_are_not_reused_for_different_input(
    spark, small_data, data, tmp_path
):
    calls = []
    counts = [
        run_stages(
            spark, make_tracked_stages(calls, "1"), data_dir, str(tmp_path)
        ).count()
        for data_dir in (small_data, data)
    ]
    assert calls == ["even", "double"] * 2 and counts[0] < counts[1]
