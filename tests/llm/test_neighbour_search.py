import math

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm.kmeans_tree import KMeansTree
from emberline.llm.neighbour_search import VectorIndex
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[
        rng.integers(30, size=count)
    ] + spread * rng.normal(size=(count, 16))


def test_best_bin_first_visits_every_leaf_once():
    points = generate_clustered_vectors(2000, 0.3)
    tree = KMeansTree(points, branching=4, leaf_size=20)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.leaves))
    assert np.bincount(tree.leaves_of(points)).max() <= 20
    assert KMeansTree(np.ones((50, 3)), branching=4, leaf_size=5).leaves == 1


@pytest.mark.parametrize(("spread", "most_visited"), [(0.2, 0.2), (5, 0.8)])
def test_recall_against_brute_force(spark, spread, most_visited):
    points = generate_clustered_vectors(6000, spread)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = VectorIndex(vectors_df, sample_rows=3000)
    results = index.search(
        vectors_df.filter("vec_id % 20 = 0"), calibration_queries=100
    ).toArrow()
    results = results.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    ids, scores = (
        results[name].to_numpy().reshape(300, 20) for name in ("vec_id", "score")
    )

    exact_scores = points[::20] @ points.T
    exact_scores[np.arange(300), np.arange(0, 6000, 20)] = -math.inf
    assert scores == pytest.approx(
        np.take_along_axis(exact_scores, ids, axis=1), rel=1e-12
    )
    assert np.all(np.diff(scores) <= 0)
    assert (
        np.mean(
            [
                np.isin(true_ids, row).mean()
                for true_ids, row in zip(np.argsort(-exact_scores)[:, :20], ids)
            ]
        )
        >= 0.9
    )

    sample = pa.table(
        {"vec_id": range(100), "embedding": points[:100].tolist(), "row": range(100)}
    )
    low_recall, high_recall, exhaustive = (
        index.calibrate(sample, 20, recall) for recall in (0.6, 0.95, 2)
    )
    assert low_recall.visits < high_recall.visits < most_visited * exhaustive.visits


def test_handles_skew_from_duplicate_vectors(spark):
    points = np.vstack([np.full((700, 16), 3.1), generate_clustered_vectors(1400, 1)])
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    result_df = (
        VectorIndex(vectors_df)
        .search(vectors_df.filter("vec_id IN (3, 600)"), k=5)
        .drop("score")
    )
    expected = {3: [0, 1, 2, 4, 5], 600: [0, 1, 2, 3, 4]}
    assert_rows(
        result_df,
        [
            (query_id, *ranked)
            for query_id, top_ids in expected.items()
            for ranked in enumerate(top_ids, 1)
        ],
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 1, -3.0),
    ]
    assert_rows(
        VectorIndex(vectors_df).search(vectors_df),
        expected + [(3, 1, 1, 2.0), (3, 2, 2, 0.0)] * 2,
    )


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    index = VectorIndex(single_row_df)
    assert (
        VectorIndex(empty_df).search(single_row_df).collect()
        == index.search(empty_df).collect()
        == []
    )
    assert index.search(single_row_df).collect() == []
