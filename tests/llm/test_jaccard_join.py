import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import arrays, queries, queries_sql
from emberline.llm.components import connected_components, spanning_forest_edges
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.partenum import Signatures
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate texts with progressively mutated copies, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (4, 12, 33, 66, 130, 260, 1030):
        variants = [words(size, size)]
        for i in range(17):
            variant = list(rng.choice(variants))
            position = rng.randrange(size)
            variant[position : position + rng.randrange(size // 12 + 1)] = words(
                rng.randrange(size // 12 + 2), i
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@given(
    st.integers(1, 600),
    st.fractions(Fraction(1, 5), 1, max_denominator=20),
    st.floats(0, 1),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_threshold_share_a_signature(
    num_common, threshold, left_fraction, seed
):
    num_different = int(num_common / threshold) - num_common
    elements = np.random.default_rng(seed).integers(
        1 << 64, size=num_common + num_different, dtype=np.uint64
    )
    num_left_only = int(left_fraction * num_different)
    sets = [
        np.sort(elements[: num_common + num_left_only]),
        np.sort(elements[num_left_only:]),
    ]
    signatures = Signatures.of(
        np.concatenate(sets), arrays.lengths_to_offsets(list(map(len, sets))), threshold
    )
    _, inverse, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    join_keys = signatures.keys[signatures.to_join_on(counts[inverse])]
    assert len(set(join_keys)) < len(join_keys)


@pytest.mark.parametrize(
    ("size", "threshold", "tile_weight"), [(3, 0.9, 1 << 18), (5, 0.8, 1500)]
)
def test_pairs_and_components_match_brute_force(spark, size, threshold, tile_weight):
    texts = [
        *generate_near_duplicates(size),
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a " * 9,
        "a " * 900,
    ]
    texts += [generate_text(20_000, 1), generate_text(20_300, 1)]
    sets = [shingles(text, size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] & sets[b]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    labels = reference_connected_components(range(len(sets)), edges)
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]

    join = JaccardJoin(
        documents(spark, enumerate(texts)), size, threshold, 20_000, tile_weight
    )
    assert_rows(
        join.components(),
        [
            (doc_id, len(shingle_set), labels[doc_id])
            for doc_id, shingle_set in enumerate(sets)
        ],
    )
    assert_rows(join.members(), enumerate(canonical_ids))
    assert_rows(
        join.pairs(),
        [(a, b) for a, b in edges if (a, b) == (canonical_ids[a], canonical_ids[b])],
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (None, text_c),
        (9, text_b),
        (7, None),
        (7, None),
        (8, ""),
    ]
    join = JaccardJoin(with_conflicting_columns(documents(spark, rows)))
    expected_components = [5, 5, 5, 5, None, 5, 7, 7, 8]
    assert_rows(
        join.components().drop("n_shingles"),
        zip([row[0] for row in rows], expected_components),
    )
    expected_rows = [(5, text_a), (5, text_b), (None, text_c), (7, None), (8, "")]
    assert_rows(
        join.survivors(),
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected_rows],
    )


def test_large_near_duplicate_cluster_forms_one_component(spark):
    rows = [(doc_id, f"{generate_text(80, 0)} page{doc_id}") for doc_id in range(3000)]
    assert_rows(
        JaccardJoin(documents(spark, rows))
        .components()
        .groupBy("component_id")
        .count(),
        [(0, 3000)],
    )


def test_shingle_sets_are_never_broadcast(spark, stored_plans):
    JaccardJoin(
        documents(
            spark,
            [(doc_id, f"{generate_text(80, 0)} page{doc_id}") for doc_id in range(20)],
        )
    )
    [comparison_plan] = [plan for plan in stored_plans if "array_intersect" in plan]
    assert "Broadcast" not in comparison_plan


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.survivors().collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "left long, right long")),
        expected,
    )
    roots, nodes = spanning_forest_edges(*np.array(edges).T)
    assert_rows(zip(nodes.tolist(), roots.tolist()), expected)


def test_similar_documents_report_matches_sql(spark, data):
    assert_matches_sql(
        queries.similar_documents(spark, data), queries_sql.SIMILAR_DOCUMENTS_SQL, data
    )
