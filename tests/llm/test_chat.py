"""The chat turns in this file are synthetic test data."""

from itertools import product

from pyspark.sql.functions import col, spark_partition_id

from emberline.llm import chat, queries, queries_sql
from emberline.sources.parquet import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def parse_examples(examples):
    return examples.select(
        "conv_id", chat.parse_turns(col("text")), chat.trainable_text()
    )


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 3, "assistant", "😀d"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b"),
        (1, 2, "user", "c"),
    ]
    first_text = "<|user|>\na</s>\n<|assistant|>\nb</s>\n"
    second_text = first_text + "<|user|>\nc</s>\n<|assistant|>\n😀d</s>\n"
    examples = chat.build_prefix_target_examples(
        turns(spark, [*rows, (1, 4, "user", "unanswered")])
    ).collect()
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ]
    assert_rows(actual, [(2, first_text, "b"), (4, second_text, "😀d")])


def test_escapes_control_strings_to_prevent_turn_injection(spark):
    fragments = ["", "\\", "<", "|", ">", "\n", "/s>", *chat.CONTROL_STRINGS]
    texts = sorted(set(map("".join, product(fragments, repeat=3))))
    rows = [
        (n, *turn)
        for n, text in enumerate(texts)
        for turn in [(0, text, text), (1, "assistant", text)]
    ]
    examples = chat.build_prefix_target_examples(turns(spark, rows))
    assert_rows(
        parse_examples(examples),
        [
            (n, [(text, text), ("assistant", text)], text)
            for n, text in enumerate(texts)
        ],
    )
    counts = {
        tuple(map(row.text.count, ("</s>", "<s>", "[INST]", "[/INST]")))
        for row in examples.collect()
    }
    assert counts == {(2, 0, 0, 0)}


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = "word " * 100_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 5, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(2, 0, "assistant", None)] * 2
    examples = chat.build_prefix_target_examples(
        with_conflicting_columns(turns(spark, rows)), keep_unanswered=True
    )
    expected = [
        (None, [("", ""), ("assistant", long_text)], long_text),
        (1, [("user", "a"), ("user", "b")], ""),
    ]
    assert_rows(
        parse_examples(examples),
        expected + [(2, [("assistant", "")] * count, "") for count in (1, 2)],
    )
    assert_rows(examples.where("NOT is_trainable").select("conv_id"), [(1,)])
    assert chat.build_prefix_target_examples(turns(spark, [])).collect() == []


def test_long_conversation_is_split_across_partitions(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", str(n)) for n in range(200)] + [
        (2, 0, "user", "")
    ] * 20
    examples = chat.build_prefix_target_examples(turns(spark, rows), replies_per_task=8)
    actual = examples.select(
        "n_turns", chat.trainable_text(), spark_partition_id()
    ).collect()
    assert_rows(
        [row[:2] for row in actual], [(n + 1, str(n)) for n in range(1, 200, 2)]
    )
    assert len({row[2] for row in actual}) > 3


def test_report_matches_sql_and_uses_no_python_udfs(spark, data):
    report = queries.summarize_conversations(read_table(spark, data, "conversations"))
    assert_matches_sql(
        report.drop("formatted_chars", "n_examples"),
        queries_sql.CONVERSATION_DIGESTS_SQL,
        data,
    )
    assert not any(
        keyword in get_physical_plan(report)
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )
