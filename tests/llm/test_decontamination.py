import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import arrays, queries
from emberline.llm.decontamination import drop_contaminated, find_contamination
from emberline.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, connect_duckdb

token_lists = st.lists(st.integers(0, 2), max_size=25)


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def reference_greedy_tiling(text, pattern, min_length):
    text = list(text)
    pattern = list(pattern)
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                pairs = [*zip(pattern[pattern_start:], text[text_start:]), (0, 1)]
                length = next(i for i, (a, b) in enumerate(pairs) if a != b)
                best = max(
                    best, (text_start, pattern_start, length), key=lambda tile: tile[2]
                )
        text_start, pattern_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        (
            text[text_start : text_start + length],
            pattern[pattern_start : pattern_start + length],
        ) = [-1] * length, [-2] * length


@given(token_lists, token_lists, st.integers(1, 4))
@settings(deadline=None, max_examples=200)
def test_tiling_matches_reference_implementation(text, pattern, min_length):
    hashed = (arrays.mix64(np.array(tokens, np.uint64)) for tokens in (text, pattern))
    assert greedy_string_tiling(*hashed, min_length) == reference_greedy_tiling(
        text, pattern, min_length
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_coverage_matches_brute_force_tiling(spark, shard_bytes):
    rng = np.random.default_rng(0)
    texts = [rng.choice(list("abc"), size).tolist() for size in range(40)]
    patterns = [rng.choice(list("abc"), size).tolist() for size in range(8, 20)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = items(spark, enumerate(map(" ".join, patterns)))
    matches_df = find_contamination(
        docs, benchmark, shard_bytes=shard_bytes
    ).selectExpr("doc_id", "inline(matches)")
    expected = [
        (doc_id, coverage, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(patterns)
        if (
            coverage := sum(
                tile[2] for tile in reference_greedy_tiling(text, pattern, 4)
            )
            / len(pattern)
        )
        >= 0.5
    ]
    assert len(expected) > 20
    assert_rows(matches_df.drop("tiles"), expected)


def test_detects_reordered_reformatted_and_embedded_items(spark):
    item = words(30, 1)
    contaminated = [
        " ".join([*item[20:], "and", *item[:10], "then", *item[10:20]]),
        "“" + ", ".join(item).upper() + "”",
        f"{generate_text(100_000, 2)} {' '.join(item)}",
    ]
    clean = [
        None,
        "",
        "ok",
        generate_text(500, 3),
        generate_text(500, 3),
        " ".join(item[:8] * 9),
        " ".join(reversed(item)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in contaminated + clean])
    )
    benchmark = items(
        spark, [(None, " ".join(item))] * 2 + [(1, None), (2, ""), (3, "ok")]
    )
    rows = find_contamination(docs, benchmark).collect()
    assert [[match.coverage for match in row.matches] for row in rows] == [
        [1.0]
    ] * 3 + [[]] * 7
    matched_spans = [
        contaminated[0].encode()[tile.start : tile.end].decode().split()
        for tile in rows[0].matches[0].tiles
    ]
    assert matched_spans == [item[20:], item[:10], item[10:20]]
    assert_rows(
        drop_contaminated(docs, benchmark),
        [(None, text, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for text in clean],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "a b c d")]), items(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(documents(spark, []), items(spark, [(1, "a b c d")])).count()
        == 0
    )


def test_report_flags_documents_containing_benchmark_items(spark, data):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = {
        doc_id for (doc_id,) in connect_duckdb(data).sql(exact_match_sql).fetchall()
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data).collect()
        if row.contaminated
    }
    assert expected and expected <= flagged and len(flagged) <= 1.2 * len(expected)
