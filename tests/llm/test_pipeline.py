import pytest
from pyspark.sql.functions import coalesce, lit

import corpus_pipeline
from emberline.session import materialize
from emberline.sources.parquet import read_table
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture(scope="module")
def given(spark, small_data):
    return read_table(spark, small_data, "documents")


def test_each_stage_processes_previous_stage_output(spark, small_data, given):
    high_quality_df = given.join(
        read_table(spark, small_data, "labels").filter("quality = 1"), "doc_id"
    )
    prose_rows = (
        high_quality_df.filter("n_chars > 2000 AND text NOT RLIKE '[0-9:=]'")
        .select("text")
        .distinct()
        .orderBy("text")
        .take(3)
    )
    text_a, text_b, text_c = (
        " ".join(reversed(row.text.split(" "))) for row in prose_rows
    )
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    # The password is synthetic test data.
    injected_rows = [
        (1001, text_a),
        (1002, text_a + " more"),
        (1001, text_a),
        (None, text_a),
        (1003, "SPAM!!! " * 80),
    ]
    injected_rows += [
        (1004, None),
        (1005, ""),
        (1006, f"{text_b} {benchmark_text}"),
        (1007, f"{text_c} password=madeup123"),
    ]
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], given.schema
    )
    docs = with_conflicting_columns(given.union(injected_df))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, small_data))
        assert docs.dtypes == stage_input.dtypes or stage is corpus_pipeline.pack
        ids = docs.select(coalesce("doc_id", lit(1000))).collect()
        ids_by_stage.append(sorted(doc_id for (doc_id,) in ids if doc_id >= 1000))
    assert ids_by_stage[:4] == [
        [1000, 1001, 1001, 1002, 1006, 1007],
        [1001, 1006, 1007],
        [1001, 1007],
        [1001, 1007],
    ]
    redacted = stage_input.filter("doc_id = 1007").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{text_c} password=[REDACTED]",
        len(text_c) + 20,
    )
    assert docs.filter("piece = 0").count() == stage_input.count() > 0.6 * given.count()


def test_empty_input(spark, small_data, given, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
