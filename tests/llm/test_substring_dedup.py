import hashlib
import math
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.blocks import BlockedCorpus
from emberline.llm.substring_dedup import remove_repeated_passages
from emberline.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from emberline.llm.texts import TextBatch
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, connect_duckdb

repetitive_texts = st.lists(
    st.tuples(st.text("\0ab", max_size=7), st.integers(1, 60)), max_size=6
).map(lambda runs: "".join(pattern * count for pattern, count in runs).encode())


def make_suffix_sorter(content):
    return SuffixSorter(
        TextBatch(np.frombuffer(content, np.uint8), np.array([0, len(content)]))
    )


def brute_force_dedup(rows, length):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts, reverse=True):
        first_seen.update(
            (text[start : start + length], sort_key)
            for start in range(len(text) - length + 1)
        )
    for (doc_id, _), (sort_key, text) in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < sort_key:
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(repetitive_texts, st.integers(5, 200))
@settings(deadline=None, max_examples=60)
def test_concatenated_buckets_equal_suffix_array(content, bucket_size):
    buckets = make_suffix_sorter(content).buckets(np.arange(len(content)), bucket_size)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(content)), key=lambda i: content[i:]
    )


def test_single_repeated_byte_yields_bounded_buckets_and_one_run():
    sorter = make_suffix_sorter(b"a" * 300_000)
    positions = np.arange(299_951)
    assert max(map(len, sorter.buckets(positions, 10_000))) < 20_000
    assert [
        len(suffixes) for suffixes, _ in sorter.repeats(positions, 50) if len(suffixes)
    ] == [len(positions)]


@given(repetitive_texts, st.integers(1, 70))
@settings(deadline=None, max_examples=60)
def test_repeats_match_groups_of_identical_windows(content, length):
    def get_window(start):
        return content[start : start + length]

    positions = np.arange(max(len(content) - length + 1, 0))
    runs = [
        run
        for suffixes, run_starts in make_suffix_sorter(content).repeats(
            positions, length
        )
        for run in np.split(suffixes, run_starts)
    ]
    groups = [
        list(group)
        for _, group in groupby(sorted(positions, key=get_window), get_window)
    ]
    assert [sorted(run) for run in runs if len(run)] == [
        group for group in groups if len(group) > 1
    ]


@pytest.mark.parametrize(
    ("length", "crowded", "fan_out"),
    [(50, 1024, 512), (50, 3, 5), (1, 1024, 512), (9, 5, 20), (130, 4, 512)],
)
def test_dedup_matches_brute_force(spark, length, crowded, fan_out, monkeypatch):
    monkeypatch.setattr("emberline.llm.parcels.FAN_OUT", fan_out)
    rng = random.Random(length)
    passages = [generate_text(40, seed) for seed in range(6)]

    def sample_excerpt():
        return rng.choice(passages)[rng.randrange(60) :][
            : rng.choice([20, 49, 50, 51, 200])
        ]

    rows = [
        (
            rng.randrange(-5, 70),
            sample_excerpt()
            + generate_text(rng.randrange(9), 100 + n)
            + sample_excerpt(),
        )
        for n in range(120)
    ]
    rows += [
        (80, None),
        (81, ""),
        (None, passages[0]),
        (None, None),
        (82, "a" * 400),
        (83, "a" * 70),
        (84, "\0" * 60),
    ]
    rows += [(85, generate_text(30, 7))] * 3 + [
        (86, generate_text(30, 8) * 2),
        (87, generate_text(30_000, 9)),
        (88, generate_text(30_000, 9)[-999:]),
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), length, 4000, crowded
    )
    assert_rows(result_df.drop("text"), brute_force_dedup(rows, length))


def test_each_segment_shuffle_is_smaller_than_corpus(spark, monkeypatch):
    payload_sizes = []
    original_ask_buckets = BlockedCorpus.ask_buckets

    def spy_ask_buckets(corpus, payloads_df, *args):
        payload_sizes.append(payloads_df.selectExpr("sum(length(payload))").first()[0])
        return original_ask_buckets(corpus, payloads_df, *args)

    monkeypatch.setattr(BlockedCorpus, "ask_buckets", spy_ask_buckets)
    rows = [(n, random.Random(n % 4).randbytes(50_000).hex()) for n in range(8)]
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=100_000)
    assert_rows(result_df.drop("text"), brute_force_dedup(rows, 50))
    assert max(payload_sizes) < sum(len(text) for _, text in rows)


def test_matches_do_not_span_documents_and_split_utf8_character_is_replaced(spark):
    passage = "".join(chr(33 + n) for n in range(60))
    rows = [
        (1, passage[:30]),
        (2, passage[30:]),
        (3, passage + "é"),
        (4, passage + "è!"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows).coalesce(1))
    assert_rows(result_df.select("doc_id", "text"), [*rows[:3], (4, "�!")])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows(
        remove_repeated_passages(documents(spark, rows)).drop("text"),
        brute_force_dedup(rows, 50),
    )


def test_repeated_passages_query_matches_brute_force(spark, small_data):
    rows = (
        connect_duckdb(small_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(rows, 50)
    ]
    assert_rows(queries.repeated_passages(spark, small_data), expected)
