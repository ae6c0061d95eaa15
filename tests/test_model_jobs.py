"""Tests that training jobs preserve every row, with models evaluated on held-out data or against an exact local fit."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from emberline.ml.registry import ModelRegistry
from emberline.plans import bank_models, churn, gems, passengers, wine
from emberline.plans.staging_sql import (
    CHURN_RECORDS,
    GEM_RECORDS,
    PASSENGER_RECORDS,
    WINE_RECORDS,
)
from emberline.sources.tables import get_output_table_name
from tests.support import assert_matches_sql, connect_duckdb

EXAMPLES_SQL = """
FROM shop_values SEMI JOIN shop_members USING (email) WHERE isfinite(life_time_value) AND life_time_value > 0
"""
PASSENGERS_SQL = (
    f"SELECT embarked, sex, pclass, age, fare, survived FROM ({PASSENGER_RECORDS})"
)
NEW_MONTHS_FILTER = "year_month IN ('202411', '202412')"


def area_under_curve(is_positive, scores):
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (len(scores) - num_positives))


def split(result, test_fraction):
    pdf = result.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert (
        abs(len(test) - test_fraction * (len(train) + len(test))) < 2 * len(pdf) ** 0.5
    )
    return train, test


def test_bank_response(spark, data):
    result = bank_models.bank_response_train_score(spark, data)
    flagged_df = result.selectExpr("contact_id", "y", "split != 'unlabelled' AS known")
    assert_matches_sql(
        flagged_df,
        "SELECT contact_id, y, coalesce(y IN ('yes', 'no'), false) AS known FROM bank_contacts",
        data,
    )
    _, test = split(result, 0.2)
    assert area_under_curve(test.y == "yes", test.prob_yes) > 0.78
    assert ((test.prob_yes > 0.5) == (test.prediction == "yes")).all()


def test_registered_bank_response(spark, data):
    result = bank_models.bank_response_registered(spark, data)
    expected = "SELECT contact_id, if(y = 'yes', 1, 0) AS label, 'v1' AS model_version FROM bank_contacts"
    assert_matches_sql(
        result.select("contact_id", "label", "model_version"), expected, data
    )
    _, test = split(result, 0.2)
    assert area_under_curve(test.label == 1, test.probability) > 0.78
    assert ((test.probability > 0.5) == test.predicted_response).all()


def test_leaderboard(spark, data):
    leaderboard = (
        bank_models.bank_classifier_leaderboard(spark, data)
        .toPandas()
        .set_index("family")
    )
    labels = (
        connect_duckdb(data)
        .sql("SELECT y FROM bank_contacts WHERE y IN ('yes', 'no')")
        .df()
        .y
    )
    assert (leaderboard.row_count == len(labels)).all()
    assert leaderboard.sort_values(
        ["accuracy", "family"], ascending=[False, True]
    ).place.tolist() == [1, 2, 3, 4, 5]
    assert (
        leaderboard.accuracy["majority"]
        == pytest.approx((labels == "no").mean(), abs=0.001)
        and leaderboard.f1["majority"] == 0
    )
    assert leaderboard.accuracy.max() > leaderboard.accuracy["majority"] + 0.01


def test_passenger_survival(spark, data):
    result = passengers.passenger_survival_train(spark, data)
    expected = f"{PASSENGERS_SQL} WHERE survived IN ('0', '1')"
    assert_matches_sql(result.drop("split", "prediction"), expected, data)
    _, test = split(result, 0.2)
    assert (test.prediction == test.survived).mean() > test.survived.value_counts(
        normalize=True
    ).max() + 0.05


def test_passenger_probabilities(spark, data):
    result = passengers.passenger_survival_probabilities(spark, data)
    assert_matches_sql(
        result.drop("prob_0", "prob_1", "prediction"), PASSENGERS_SQL, data
    )
    pdf = result.toPandas()
    assert (
        np.allclose(pdf.prob_0 + pdf.prob_1, 1)
        and ((pdf.prob_1 > pdf.prob_0) == (pdf.prediction == "1")).all()
    )
    assert pdf.groupby(list(pdf.columns[:5]), dropna=False).prob_1.nunique().max() == 1
    labelled = pdf.dropna(subset="survived")
    assert area_under_curve(labelled.survived == "1", labelled.prob_1) > 0.78


def test_passenger_sql_scoring_matches_direct_scoring(spark, data):
    result = passengers.passenger_survival_sql(spark, data)
    assert_matches_sql(
        result.drop("split", "predicted", "predicted_direct"), PASSENGERS_SQL, data
    )
    pdf = result.toPandas()
    assert (pdf.predicted == pdf.predicted_direct).all()
    test = pdf[pdf.split == "test"]
    assert (
        test.predicted.astype(str) == test.survived
    ).mean() > test.survived.value_counts(True).max() + 0.05


def test_gem_grid_search_registers_best_model(spark, data, tmp_path):
    grid = (
        gems.gem_forest_grid_search(spark, data, str(tmp_path))
        .toPandas()
        .set_index(["n_estimators", "max_depth"])
    )
    assert len(grid) == 6 and grid.index[grid.is_best].tolist() == [grid.mape.idxmin()]
    assert grid.mape.min() < 0.5 * grid.constant_mape.min() and all(
        grid.mape[n, 9] < grid.mape[n, 3] for n in (20, 50)
    )
    record = ModelRegistry(spark, str(tmp_path)).record(gems.MODEL_NAME)
    assert (
        tuple(record["settings"].values()) == grid.mape.idxmin()
        and record["metrics"]["mape"] > 0
    )


def test_gem_prices(spark, data):
    result = gems.gem_price_forest(spark, data)
    grade_filter = " AND ".join(
        f"{name} IN {grades}" for name, grades in gems.GRADES.items()
    )
    valid_filter = f"COLUMNS(*) IS NOT NULL AND price > 0 AND {grade_filter}"
    expected = (
        f"SELECT * EXCLUDE (price), price FROM ({GEM_RECORDS}) WHERE {valid_filter}"
    )
    assert_matches_sql(result.drop("split", "prediction"), expected, data)
    train, test = split(result, 0.1)
    assert (test.prediction / test.price - 1).abs().mean() < 0.5 * (
        train.price.mean() / test.price - 1
    ).abs().mean()


def fit_reference_elastic_net(x, y, alpha, l1_ratio):
    centred = x - x.mean(axis=0)
    weights = np.zeros(x.shape[1])
    for j in list(range(x.shape[1])) * 300:
        weights[j] = 0
        residual_cov = centred[:, j] @ (y - y.mean() - centred @ weights) / len(y)
        weights[j] = (
            np.sign(residual_cov)
            * max(abs(residual_cov) - alpha * l1_ratio, 0)
            / (centred[:, j].var() + alpha * (1 - l1_ratio))
        )
    return lambda x_new: y.mean() + (x_new - x.mean(axis=0)) @ weights


@pytest.mark.parametrize(("alpha", "l1_ratio"), [(0.5, 0.5), (0.2, 0.0), (0.05, 1.0)])
def test_elastic_net_matches_reference_fit(spark, data, alpha, l1_ratio):
    result = wine.wine_elastic_net(spark, data, alpha, l1_ratio)
    assert_matches_sql(
        result.drop("split", "prediction"),
        f"FROM ({WINE_RECORDS}) WHERE isfinite(COLUMNS(*))",
        data,
    )
    train, test = split(result, 0.25)
    reference_predict = fit_reference_elastic_net(
        train.iloc[:, :7].to_numpy(), train.quality.to_numpy(), alpha, l1_ratio
    )
    assert np.allclose(
        test.prediction, reference_predict(test.iloc[:, :7].to_numpy()), atol=1e-4
    )
    run = (
        spark.table(get_output_table_name(spark, "wine_runs"))
        .orderBy("version")
        .collect()[-1]
    )
    assert (run.alpha, run.mae) == (
        alpha,
        pytest.approx((test.prediction - test.quality).abs().mean()),
    )
    literals = ", ".join(map(str, test.iloc[0, :7]))
    assert spark.sql(f"SELECT wine_quality({literals}).prediction").first()[
        0
    ] == pytest.approx(test.prediction.iloc[0])


def test_weaker_regularization_improves_wine_metrics(spark, data):
    low_alpha_run, high_alpha_run = (
        wine.wine_run_comparison(spark, data).orderBy("alpha").collect()
    )
    assert (
        low_alpha_run.rmse < high_alpha_run.rmse
        and low_alpha_run.r2 > high_alpha_run.r2
    )


def build_design_matrix(customers):
    encoded = pd.get_dummies(customers[churn.FEATURES], prefix_sep="=", drop_first=True)
    return encoded.assign(intercept=1).astype(float)


def fit_reference_logistic_regression(x, y):
    """Return the maximum-likelihood coefficients and their standard errors."""
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        inverse_hessian = np.linalg.inv(
            x.T @ (x * (probabilities * (1 - probabilities))[:, None])
        )
        weights += inverse_hessian @ x.T @ (y - probabilities)
    return weights, np.sqrt(inverse_hessian.diagonal())


@pytest.fixture(scope="module")
def customers(data):
    return connect_duckdb(data).sql(CHURN_RECORDS).df().sort_values("CustomerId")


def test_churn_coefficients_and_sql_scores(spark, data, customers):
    examples = customers.dropna(subset=[*churn.FEATURES, "Exited"])
    weights, std_errors = fit_reference_logistic_regression(
        build_design_matrix(examples).to_numpy(), examples.Exited.to_numpy(float)
    )
    coefficients = (
        churn.churn_coefficients(spark, data)
        .toPandas()
        .set_index("term")
        .loc[build_design_matrix(examples).columns]
    )
    assert np.allclose(
        coefficients.to_numpy().T,
        [weights, std_errors, weights / std_errors],
        rtol=1e-7,
        atol=0,
    )

    scored = churn.churn_score_sql(spark, data).toPandas().sort_values("customer_id")
    expected = (1 / (1 + np.exp(-build_design_matrix(customers) @ weights))).where(
        customers[churn.FEATURES].notna().all(axis=1)
    )
    assert np.allclose(scored.prob_churn, expected, equal_nan=True)
    assert np.allclose(scored.prob_stay, 1 - expected, equal_nan=True)


def test_churn_model_trains_on_stratified_75_percent_split(spark, data, customers):
    pdf = churn.churn_logistic_train(spark, data).toPandas().sort_values("customer_id")
    examples = customers.dropna(subset=[*churn.FEATURES, "Exited"])
    assert pdf.customer_id.tolist() == examples.CustomerId.tolist()
    for _, stratum in pdf.groupby("exited"):
        assert (stratum.split == "train").sum() == len(stratum) * 3 // 4
    x = build_design_matrix(examples).to_numpy()
    train_mask = (pdf.split == "train").to_numpy()
    weights, _ = fit_reference_logistic_regression(
        x[train_mask], pdf.exited.to_numpy()[train_mask]
    )
    assert np.allclose(pdf.prob_churn, 1 / (1 + np.exp(-x @ weights)))


def _query_scalar(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()[0][0]
