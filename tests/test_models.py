import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nullifzero

from emberline.ml import metrics, mllib
from emberline.ml.custom import unpack_features
from emberline.ml.drift import compute_feature_drift
from emberline.ml.linear import LinearModel, fit_logistic
from emberline.ml.preparation import Preparation
from emberline.ml.registry import ModelRegistry
from emberline.ml.steps import KNNImputer, OneHot, StandardScaler
from emberline.plans.bank_models import response_rule, score_custom_methods
from tests.support import assert_rows, disable_broadcast_joins

FEATURE_COLUMNS = ["a", "b", "c", "idle"]


@pytest.fixture(scope="module")
def sample():
    """Return training data with low-cardinality features, so that binning is lossless."""
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame(
        rng.integers(0, 6, (600, 3)) * 1.0, columns=FEATURE_COLUMNS[:3]
    ).assign(idle=1.0)
    return pdf.assign(y=3 * pdf.a + pdf.b * (pdf.c > 2) + rng.normal(size=600))


def test_training_rejects_null_features(spark, sample):
    df_with_nulls = spark.createDataFrame(sample).withColumn("a", nullifzero("a"))
    with pytest.raises(Exception, match="Encountered null"):
        mllib.train(
            df_with_nulls,
            FEATURE_COLUMNS,
            "y",
            Preparation([]),
            GBTRegressor(maxIter=1),
        )


def test_published_forest_matches_direct_scoring(spark, sample):
    columns = [
        "index",
        "nullif(a, 0) AS a",
        "nullif(b, 1) AS b",
        "int(c) AS kind",
        "string(y > 9) AS label",
    ]
    df = spark.createDataFrame(sample.reset_index()).selectExpr(*columns)
    preprocessor = Preparation(
        [KNNImputer(["a", "b"], "index"), StandardScaler(["a"]), OneHot(["kind"])]
    )
    forest = RandomForestClassifier(numTrees=4, seed=0)
    model = mllib.train(
        df.where("kind < 5"),
        ["kind", "a", "b"],
        "label",
        preprocessor,
        forest,
        ["false", "true"],
    )
    expected = model.score(df).collect()

    LinearModel({"a": "double"}, 0.0, {"a": 1.0}).publish_for_objects(spark, "judge")
    model.publish_for_objects(spark, "judge")
    scored_df = df.selectExpr("*", "judge(to_variant_object(struct(*))) AS out")
    assert_rows(scored_df.select(*df.columns, "out.*"), expected, tolerance=0)
    missing_key_result, null_value_result = spark.sql(
        """SELECT judge(parse_json('{}')), judge(parse_json('{"a": null}'))"""
    ).first()
    assert (
        missing_key_result == null_value_result
        and missing_key_result.prediction is not None
    )

    with disable_broadcast_joins(spark):
        model.publish(spark, "judge")
    scored_df = df.selectExpr("*", "judge(kind, a, b) AS out")
    assert_rows(scored_df.select(*df.columns, "out.*"), expected, tolerance=0)
    df.createOrReplaceTempView("unjudged")
    model.publish_view(spark, "judged", "unjudged")
    assert_rows(spark.sql("SELECT * FROM judged"), expected, tolerance=0)


def test_named_methods_are_validated_and_callable_from_sql(spark, small_data, tmp_path):
    score_custom_methods(spark, small_data, str(tmp_path))
    model = ModelRegistry(spark, str(tmp_path)).load("explained_response_rule")
    assert list(model.methods) == ["predict", "probabilities", "explain"]
    assert tuple(
        spark.sql("SELECT response_explain(500, NULL, 'success')").first()[0]
    ) == (2.0, 0.0, 2.0)
    with pytest.raises(KeyError, match="no method guess"):
        model.method("guess")
    with pytest.raises(TypeError, match="duration must be bigint"):
        model.method("explain").score(spark.range(1))


def test_forest_with_keys_is_independent_of_row_order_and_partitioning(spark, sample):
    df = spark.createDataFrame(sample.reset_index())
    forest = RandomForestRegressor(numTrees=3, maxDepth=2, seed=1)
    baseline_model, repartitioned_model = (
        mllib.train(
            train_df, FEATURE_COLUMNS, "y", Preparation([]), forest, keys=["index"]
        )
        for train_df in (df, df.orderBy("y").repartition(5))
    )
    assert_rows(baseline_model.score(df), repartitioned_model.score(df))


def _brute_force_shapley(ensemble, row):
    """Return each feature's marginal contribution, averaged over all feature permutations."""

    def coalition_value(coalition):
        return sum(
            leaf.value
            * math.prod(
                (
                    (row[t.feature] <= t.threshold) == t.at_most
                    if t.feature in coalition
                    else t.share
                )
                for t in leaf.path
            )
            for leaf in ensemble.leaves()
        )

    permutations = list(itertools.permutations(range(len(row))))
    return [
        np.mean(
            [
                coalition_value(p[: p.index(i) + 1]) - coalition_value(p[: p.index(i)])
                for p in permutations
            ]
        )
        for i in range(len(row))
    ]


def test_newly_trained_classifier_scores_after_session_uses_observation(spark, sample):
    spark.range(1).observe(Observation(), count("*")).collect()
    df = spark.createDataFrame(sample).selectExpr(
        "a", "if(a > 2, 'high', 'low') AS label"
    )
    model = mllib.train(
        df,
        ["a"],
        "label",
        Preparation([]),
        RandomForestClassifier(numTrees=2),
        ["low", "high"],
    )
    assert model.score(df).where("prediction != label").isEmpty()


def test_collinear_terms_have_no_standard_errors(spark, sample):
    df = spark.createDataFrame(sample).selectExpr(
        "a", "0 * a AS nothing", "int(y > 9) AS label"
    )
    _, coefficients = fit_logistic(df, ["a", "nothing"], "label", ["yes", "no"])
    assert coefficients[0].estimate > 0 and coefficients[0].std_error is None


def test_registry_tracks_versions_and_default_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    df = spark.createDataFrame([(2.0,)], "v double")
    model_v1, model_v2 = (
        LinearModel({"v": "double"}, intercept, {"v": 1.0}) for intercept in (0.0, 10.0)
    )
    registry.register("m", "v1", model_v1, metrics={"mae": 1.0}, dataset="training")
    registry.register("m", "v2", model_v2)
    with pytest.raises(FileExistsError):
        registry.register("m", "v1", model_v2)
    with pytest.raises(KeyError):
        registry.set_default("m", "v3")
    assert registry.versions("m") == ["v1", "v2"]
    assert registry.load("m").score(df).first().prediction == 2
    registry.set_default("m", "v2")
    assert registry.load("m").score(df).first().prediction == 12
    registry.add_metrics("m", "v1", {"r2": 0.5})
    assert registry.record("m", "v1") == {
        "metrics": {"mae": 1.0, "r2": 0.5},
        "settings": {},
        "dataset": "training",
    }


@pytest.mark.parametrize("column", ["string(id) AS v", "double(id) AS other"])
def test_scoring_rejects_invalid_input_schema(spark, column):
    with pytest.raises(TypeError, match="v must be double"):
        LinearModel({"v": "double"}, 0.0, {"v": 1.0}).score(
            spark.range(1).selectExpr(column)
        )


@pytest.mark.parametrize(
    "model",
    [
        response_rule(),
        LinearModel(
            {"duration": "bigint", "poutcome": "string"},
            -1.0,
            {"duration": 0.01},
            {"poutcome": {"success": 2.0}},
            "pq",
        ),
    ],
    ids=["custom", "logistic"],
)
def test_sql_scoring_matches_direct_scoring(spark, model):
    records = [(900, 1, "success"), (None, None, None), (10, 0, "unseen")]
    df = spark.createDataFrame(
        records, "duration bigint, previous bigint, poutcome string"
    )
    model.publish(spark, "published")
    sql_scored_df = df.selectExpr(
        "*", f"published({', '.join(model.inputs)}) AS out"
    ).select(*df.columns, "out.*")
    assert_rows(sql_scored_df, model.score(df), tolerance=0)


@pytest.mark.parametrize(
    "packed",
    [
        "array(1.5, NULL)",
        "array(1.5)",
        "map('x', 9.0, 'a', 1.5)",
        'parse_json(\'{"x": [], "a": 1.5}\')',
    ],
)
def test_unpacks_array_map_and_variant_features(spark, packed):
    unpacked_df = unpack_features(
        spark.sql(f"SELECT {packed} AS p"), "p", {"a": "double", "b": "double"}
    )
    assert tuple(unpacked_df.drop("p").first()) == (1.5, None)


def test_metrics_on_degenerate_groups(spark):
    regression_df = spark.createDataFrame(
        [(2.0, 3.0), (2.0, 1.0), (9.0, math.nan), (None, 1.0)], "y double, p double"
    )
    assert_rows(
        metrics.regression_metrics(regression_df, "y", "p"), [(2, 1.0, 1.0, None, 0.5)]
    )
    classification_df = spark.createDataFrame(
        [("no", "later"), ("no", "no"), ("yes", None)], "y string, p string"
    )
    assert_rows(
        metrics.binary_metrics(classification_df, "y", "p", "yes"),
        [(0, 0, 0, 2, 1.0, 0.0, 0.0, 0.0)],
    )
    assert_rows(
        metrics.macro_metrics(classification_df, "y", "p"),
        [(2, 2, 0.5, 0.5, 0.25, 1 / 3)],
    )
    expected_matrix = [
        ("no", "no", 1),
        ("no", "later", 1),
        ("later", "no", 0),
        ("later", "later", 0),
    ]
    assert_rows(metrics.confusion_matrix(classification_df, "y", "p"), expected_matrix)
    assert metrics.confusion_matrix(
        classification_df.where("false"), "y", "p"
    ).isEmpty()


def test_drift_is_zero_for_identical_data_and_null_for_empty_input(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (None, None), (5.0, "b")], "v double, t string"
    )
    assert_rows(
        compute_feature_drift(df, df, ["v", "t"]),
        [("v", 0.0, 0.2, False), ("t", 0.0, 0.2, False)],
    )
    assert_rows(
        compute_feature_drift(df.where("false"), df, ["v", "t"]),
        [("v", None, 0.2, None), ("t", None, 0.2, None)],
    )


def test_confusion_matrix_supports_high_cardinality_labels(spark):
    matrix_df = metrics.confusion_matrix(
        spark.range(12_000).selectExpr("id AS y", "id AS p"), "y", "p"
    )
    assert tuple(
        matrix_df.where("y = 7").agg(count("*"), F.sum("row_count")).first()
    ) == (12_000, 1)
