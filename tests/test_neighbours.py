import numpy as np
import pandas as pd
import pytest

from emberline.operators.neighbours import (
    to_donors,
    make_knn_imputer,
    find_imputation_donors,
    summarize_donors,
)
from emberline.plans import shop
from emberline.session import materialize
from tests.support import assert_rows, connect_duckdb, disable_broadcast_joins


def _compute_distances(values, row_idx, feature_idx):
    """Return the distances from one row to all rows, with infinity for rows that cannot be donors for the feature."""
    squared_diffs = (values - values[row_idx]) ** 2
    shared_feature_counts = (~np.isnan(squared_diffs)).sum(axis=1)
    is_eligible = (shared_feature_counts > 0) & ~np.isnan(values[:, feature_idx])
    return np.where(
        is_eligible,
        np.sqrt(
            np.nansum(squared_diffs, axis=1) / np.maximum(shared_feature_counts, 1)
        ),
        np.inf,
    )


@pytest.mark.parametrize(
    ("shape", "distinct_values"),
    [((400, 2), 60), ((400, 2), 4), ((6, 2), 10), ((90, 11), 3)],
)
def test_exact_knn_breaks_ties_by_smallest_id(
    spark, shape, distinct_values, monkeypatch
):
    monkeypatch.setattr("emberline.operators.neighbours._TILE_ROWS", 40)
    rng = np.random.default_rng(shape[0])
    features = list("abcdefghijk"[: shape[1]])
    values = np.where(
        rng.random(shape) < 0.35, np.nan, rng.integers(0, distinct_values, shape)
    )
    expected = []
    for row_idx, feature_idx in np.argwhere(np.isnan(values)).tolist():
        distances = _compute_distances(values, row_idx, feature_idx)
        donors = [
            i
            for i in np.argsort(distances, kind="stable")[:5].tolist()
            if distances[i] < np.inf
        ]
        expected.append(
            (
                row_idx,
                features[feature_idx],
                donors,
                (
                    values[donors, feature_idx].mean()
                    if donors
                    else np.nanmean(values[:, feature_idx])
                ),
            )
        )
    df = spark.createDataFrame(pd.DataFrame(values, columns=features).reset_index())
    assert_rows(find_imputation_donors(df, "index", features), expected)


@pytest.mark.parametrize("distinct_values", [6, 200])
def test_two_feature_imputer_supports_any_number_of_donors(
    spark, distinct_values, monkeypatch
):
    monkeypatch.setattr("emberline.operators.neighbours._DONORS_PER_FILE", 7)
    rng, shape = np.random.default_rng(0), (250, 2)
    values = np.where(
        rng.random(shape) < 0.3, np.nan, rng.integers(0, distinct_values, shape)
    )
    expected = values.copy()
    for row_idx, feature_idx in np.argwhere(np.isnan(values)):
        distances = _compute_distances(values, row_idx, feature_idx)
        nearest = [
            i for i in np.argsort(distances, kind="stable")[:5] if distances[i] < np.inf
        ]
        expected[row_idx, feature_idx] = (
            values[nearest, feature_idx].mean()
            if nearest
            else np.nanmean(values[:, feature_idx])
        )
    df = spark.createDataFrame(pd.DataFrame(values, columns=["a", "b"]).reset_index())
    donors_df = materialize(to_donors(df, "index", ["a", "b"]))
    with disable_broadcast_joins(spark):
        impute = make_knn_imputer(donors_df, summarize_donors(donors_df, 2))
    assert_rows(
        donors_df.select("donor", impute("point")), enumerate(expected.tolist())
    )


def test_three_feature_imputer_rejects_too_many_donors(spark):
    donors_df = materialize(to_donors(spark.range(3), "id", ["id"] * 3))
    with disable_broadcast_joins(spark), pytest.raises(
        ValueError, match="publish a view"
    ):
        make_knn_imputer(donors_df, summarize_donors(donors_df, 3))


def test_handles_no_donors_or_no_missing_values(spark):
    df = spark.createDataFrame(
        [(1, 1.0, None), (2, None, None)], "id int, a double, b double"
    )
    assert_rows(
        find_imputation_donors(df, "id", ["a", "b"]),
        [(1, "b", [], None), (2, "a", [], 1.0), (2, "b", [], None)],
    )
    assert find_imputation_donors(df.fillna(0.0), "id", ["a", "b"]).isEmpty()


@pytest.mark.parametrize("tables", ["data", "rough_data"])
def test_approximate_knn_on_three_features_is_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = connect_duckdb(data_dir).sql("FROM shop_members").df()
    values = members[list(shop.DURATION_COLUMNS)].to_numpy()
    values[~np.isfinite(values)] = np.nan
    index_by_email = {email: i for i, email in enumerate(members.email)}
    result = shop.shop_impute_neighbours_approx(spark, data_dir).collect()
    assert_rows(
        [
            (index_by_email[r.email], shop.DURATION_COLUMNS.index(r.feature))
            for r in result
        ],
        np.argwhere(np.isnan(values)).tolist(),
    )

    within_tolerance = []
    for email, feature, donor_emails, imputed in result:
        feature_idx = shop.DURATION_COLUMNS.index(feature)
        donors = [index_by_email[donor_email] for donor_email in donor_emails]
        distances = _compute_distances(values, index_by_email[email], feature_idx)
        assert len(set(donors)) == len(donors) == min(5, np.isfinite(distances).sum())
        assert imputed == pytest.approx(
            values[donors, feature_idx].mean()
            if donors
            else np.nanmean(values[:, feature_idx])
        )
        if donors:
            within_tolerance.append(
                distances[donors].max()
                <= 1.5 * np.sort(distances)[len(donors) - 1] + 1e-9
            )
    assert np.mean(within_tolerance) > 0.98


def test_approximate_knn_finds_neighbours_when_all_donors_are_complete(spark):
    values = np.random.default_rng(7).normal(size=(3000, 3)) * 1000
    values[0], values[1:301, 2] = 1e12, np.nan
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abc")).reset_index())
    distance_ratios = []
    for row_idx, _, donors, _ in find_imputation_donors(
        df, "index", list("abc"), exact=False
    ).collect():
        distances = _compute_distances(values, row_idx, 2)
        distance_ratios.append(distances[donors].max() / np.sort(distances)[4])
    assert np.mean(np.array(distance_ratios) <= 1.5) > 0.98
