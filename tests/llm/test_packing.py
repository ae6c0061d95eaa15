import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import packing, queries, tokens
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, connect_duckdb

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)

text_fragments = st.sampled_from(
    [*" \n\t.,'`sAΣé́ \x1c1", "ll", "<|endoftext|>"]
) | st.text(max_size=2)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return tokens.TokenEncoder(Path(WORD_TOKENIZER).read_text())


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        bin_loads.append(0)
        bin_loads[
            bin_loads.index(
                max(load for load in bin_loads if load + length <= capacity)
            )
        ] += length
    return sorted(load for load in bin_loads if load)


def get_sequence_lengths(placements):
    """Return the sorted token counts of the sequences, asserting that their chunks have no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@given(
    st.lists(st.lists(text_fragments, max_size=30).map("".join), min_size=1, max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.by_word
        and [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    )


def test_encoding_is_correct_after_cache_eviction(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 50)
    for text in (generate_text(40, seed) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    ids, _ = tokens.TokenEncoder(tokenizer_json).encode(pa.array(["two  words\n"]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("two  words\n").ids


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 12)))
@settings(deadline=None, max_examples=200)
def test_packing_plan_matches_reference_implementation(counts):
    plan = packing.PackingPlan(counts, 60)
    placements = [
        (
            placement.sequence + n // placement.each,
            placement.offset + n % placement.each * placement.length,
            placement.length,
        )
        for placement in plan.placements
        for n in range(placement.count)
    ]
    assert Counter(length for _, _, length in placements) == counts
    assert get_sequence_lengths(placements) == reference_packing(
        list(Counter(counts).elements()), 60
    )


def test_plan_size_does_not_grow_with_chunk_count():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    assert len(packing.PackingPlan(counts, 2048).placements) < 20_000


def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer):
    rows = [(n, generate_text(n % 40, n)) for n in range(150)] + [
        (None, None),
        (200, "a " * 63),
        (201, "a " * 64),
    ]
    rows += [(202, generate_text(9000, 1))] + [(203, "the same")] * 300
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)), WORD_TOKENIZER, 64
    )
    packed_df = packing.pack_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset :][: p.length].tolist(),
        )
        for p in placements
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert_rows(actual, expected)
    sequence_lengths = get_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in placements
    )
    assert sequence_lengths == reference_packing([p.length for p in placements], 64)


def test_handles_empty_input_and_invalid_chunk_lengths(spark):
    assert (
        packing.pack_chunks(
            queries.build_checksummed_chunks(documents(spark, []))
        ).collect()
        == []
    )
    chunks_df = spark.createDataFrame(
        [(None, 7), (0, 7), (9, 7), (8, 7)], "length int, offset int"
    )
    packed_df = packing.pack_chunks(chunks_df, 8).select(
        "length", "sequence_id", "offset"
    )
    assert_rows(
        packed_df, [(None, None, None), (0, None, None), (9, None, None), (8, 0, 0)]
    )


def test_report_checksums_and_packing_efficiency(spark, small_data, tokenizer):
    texts = dict(
        connect_duckdb(small_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    rows = queries.packed_documents(spark, small_data).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sum(lengths) == sum(map(len, ids.values())) and len(
        lengths
    ) <= 1.03 * math.ceil(sum(lengths) / 2048)
