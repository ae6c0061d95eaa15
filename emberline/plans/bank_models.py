"""Classifiers that predict whether a contacted client will open a deposit."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from pathlib import Path

from pyspark.ml import Predictor
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from emberline.ml import metrics, mllib
from emberline.ml.custom import CustomModel, Signature
from emberline.ml.preparation import Preparation
from emberline.ml.registry import ModelRegistry, generate_timestamp_version
from emberline.ml.steps import EqualWidthBinner, MeanImputer, OneHot, StandardScaler
from emberline.ml.tuning import Folds, compare_classifiers
from emberline.operators.profiling import ColumnRoles
from emberline.plans.bank import (
    CLASSES,
    KEY,
    LABEL,
    SCALED_FEATURES,
    get_feature_roles,
    read_contacts,
    is_positive_label,
    train_test_split,
)
from emberline.session import checkpoint_dataframe, spread
from emberline.sources.parquet import read_table
from emberline.sources.tables import get_output_table_name, replace_table

log = logging.getLogger(__name__)

MODEL_NAME = "bank_response"
_EXAMPLE_FILES = f"file://{Path(__file__).parent}/examples/response_rule"


def _build_preprocessor(roles: ColumnRoles) -> Preparation:
    return Preparation(
        [
            OneHot(roles.categorical),
            MeanImputer(roles.numeric, default=0.0),
            StandardScaler(roles.numeric),
        ]
    )


def _build_random_forest(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=30,
        maxDepth=6,
        featureSubsetStrategy="onethird",
        minInstancesPerNode=5,
        seed=seed,
    )


def train_and_score(
    contacts_df: DataFrame, registry_root: str, seed: int = 0
) -> DataFrame:
    """Train a random forest on 80% of the labelled rows, register it as a timestamped version, and score all rows."""
    roles = get_feature_roles(contacts_df)
    split = when(col(LABEL).isin(*CLASSES), train_test_split(seed)).otherwise(
        "unlabelled"
    )
    split_df = contacts_df.withColumn("split", split)
    feature_cols = [*roles.categorical, *roles.numeric]
    train_df = split_df.filter("split = 'train'")
    model = mllib.train(
        train_df,
        feature_cols,
        LABEL,
        _build_preprocessor(roles),
        _build_random_forest(seed),
        CLASSES,
        keys=[KEY],
    )
    registry = ModelRegistry.at(contacts_df.sparkSession, registry_root)
    version = generate_timestamp_version()
    registry.register(MODEL_NAME, version, model)

    prob_yes = col("probabilities")[CLASSES.index("yes")].alias("prob_yes")
    scored_df = checkpoint_dataframe(
        registry.load(MODEL_NAME, version)
        .score(split_df)
        .select(KEY, LABEL, "split", prob_yes, "prediction")
    )
    test_metrics = (
        metrics.macro_metrics(scored_df.filter("split = 'test'"), LABEL, "prediction")
        .first()
        .asDict()
    )
    registry.add_metrics(MODEL_NAME, version, test_metrics)
    confusion_counts = metrics.confusion_counts(
        scored_df.filter("split != 'unlabelled'"), LABEL, "prediction"
    ).collect()
    log.info(
        "Saved %s with the test metrics %s",
        registry.folder(MODEL_NAME, version),
        test_metrics,
    )
    log.info("Labels against predictions: %s", confusion_counts)
    return scored_df


def bank_response_train_score(
    spark: SparkSession, data_dir: str, registry_root: str = ""
) -> DataFrame:
    """Load the contacts into a table, train and evaluate a response classifier, and score the whole table."""
    contacts_df = spread(read_table(spark, data_dir, "bank_contacts"))
    return train_and_score(
        replace_table(contacts_df, get_output_table_name(spark, "bank_records")),
        registry_root,
    )


def register_binned_model(
    split_df: DataFrame, registry: ModelRegistry, version: str, seed: int = 0
) -> None:
    """Fit a random forest with binned ``pdays`` on the training set, and register it with its test set metrics."""
    categorical_cols = get_feature_roles(split_df.drop("split")).categorical
    base_preprocessor = _build_preprocessor(
        ColumnRoles([*categorical_cols, "pdays_bucket"], list(SCALED_FEATURES))
    )
    preprocessor = Preparation([EqualWidthBinner("pdays"), *base_preprocessor.steps])
    feature_cols = [*categorical_cols, "pdays", *SCALED_FEATURES]
    train_df = split_df.filter("split = 'train'")
    model = mllib.train(
        train_df,
        feature_cols,
        "label",
        preprocessor,
        _build_random_forest(seed),
        classes=("0", "1"),
        keys=[KEY],
    )
    predictions_df = model.score(split_df.filter("split = 'test'")).withColumn(
        "prediction", col("prediction").cast("int")
    )
    test_metrics = (
        metrics.binary_metrics(predictions_df, "label", "prediction", positive=1)
        .first()
        .asDict()
    )
    registry.register(MODEL_NAME, version, model, metrics=test_metrics)


def bank_response_registered(
    spark: SparkSession,
    data_dir: str,
    registry_root: str = "",
    version: str = "v1",
    seed: int = 0,
) -> DataFrame:
    """Register a response classifier as ``version``, and score all contacts with the model's default version."""
    split_df = spread(read_contacts(spark, data_dir)).withColumns(
        {"label": is_positive_label(), "split": train_test_split(seed)}
    )
    registry = ModelRegistry.at(spark, registry_root)
    register_binned_model(split_df, registry, version, seed)
    return (
        registry.load(MODEL_NAME)
        .score(split_df)
        .select(
            KEY,
            "label",
            lit(registry.default_version(MODEL_NAME)).alias("model_version"),
            "split",
            col("probabilities")[1].alias("probability"),
            col("prediction").cast("int").alias("predicted_response"),
        )
    )


def _build_candidate_classifiers(seed: int) -> dict[str, Predictor]:
    return {
        "boosted_trees": GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=seed),
        "logistic_regression": LogisticRegression(regParam=0.001, maxIter=30),
        "random_forest": _build_random_forest(seed),
        "decision_tree": DecisionTreeClassifier(
            maxDepth=5, minInstancesPerNode=10, seed=seed
        ),
        # Baseline: a tree without splits predicts the majority class of the training set.
        "majority": DecisionTreeClassifier(maxDepth=0),
    }


def bank_classifier_leaderboard(
    spark: SparkSession,
    data_dir: str,
    registry_root: str = "",
    version: str = "v1",
    seed: int = 0,
) -> DataFrame:
    """Rank five classifiers by cross-validation, write the leaderboard to a table, and register the best model."""
    labelled_df = read_table(spark, data_dir, "bank_contacts").filter(
        col(LABEL).isin(*CLASSES)
    )
    roles = get_feature_roles(labelled_df)
    classifiers = _build_candidate_classifiers(seed)
    feature_cols = [*roles.categorical, *roles.numeric]
    preprocessor = _build_preprocessor(roles)
    ranking_df = compare_classifiers(
        labelled_df,
        feature_cols,
        LABEL,
        CLASSES,
        preprocessor,
        classifiers,
        Folds([KEY], seed=seed),
    )
    leaderboard_df = replace_table(
        ranking_df, get_output_table_name(spark, "classifier_leaderboard")
    )
    best_row = leaderboard_df.filter("place = 1").first()
    best_model = mllib.train(
        labelled_df,
        feature_cols,
        LABEL,
        preprocessor,
        classifiers[best_row.family],
        CLASSES,
        keys=[KEY],
    )
    ModelRegistry.at(spark, registry_root).register(
        MODEL_NAME, version, best_model, metrics=best_row.asDict()
    )
    return leaderboard_df


def _load_example_model(
    class_name: str, output_schemas: Mapping[str, Mapping[str, str]]
) -> CustomModel:
    input_schema = {"duration": "bigint", "previous": "bigint", "poutcome": "string"}
    signatures = {
        method_name: Signature(input_schema, schema)
        for method_name, schema in output_schemas.items()
    }
    return CustomModel.from_files(
        f"{_EXAMPLE_FILES}.py", class_name, f"{_EXAMPLE_FILES}.json", signatures
    )


def response_rule() -> CustomModel:
    """Load the example custom response model from its source file and parameter file."""
    return _load_example_model(
        "ResponseRule",
        {"predict": {"prediction_label": "string", "prediction_score": "double"}},
    )


def explained_response_rule() -> CustomModel:
    """Load the example model with methods for the label, class probabilities and per-feature contributions."""
    output_schemas = {
        "predict": {"prediction_label": "string"},
        "probabilities": {"prob_no": "double", "prob_yes": "double"},
        "explain": {
            "duration_term": "double",
            "previous_term": "double",
            "poutcome_term": "double",
        },
    }
    return _load_example_model("ExplainedResponseRule", output_schemas)


def score_custom_model(
    spark: SparkSession, data_dir: str, registry_root: str = "", version: str = "v1"
) -> DataFrame:
    """Register a custom model, publish it as the SQL function ``response_rule``, and score all contacts with it."""
    registry = ModelRegistry.at(spark, registry_root)
    registry.register("response_rule", version, response_rule())
    model = registry.load("response_rule", version)
    model.publish(spark, "response_rule")
    return model.score(
        spread(read_contacts(spark, data_dir).select(KEY, *model.inputs))
    ).select(KEY, *model.outputs)


def score_custom_methods(
    spark: SparkSession, data_dir: str, registry_root: str = "", version: str = "v1"
) -> DataFrame:
    """Register a multi-method model, publish each method as ``response_<method>``, and score all contacts with each."""
    registry = ModelRegistry.at(spark, registry_root)
    registry.register("explained_response_rule", version, explained_response_rule())
    model = registry.load("explained_response_rule", version)
    log.info("Methods: %s", model.methods)
    df = spread(read_contacts(spark, data_dir))
    for method_name in model.methods:
        model.method(method_name).publish(spark, f"response_{method_name}")
        df = model.method(method_name).score(df)
    return df.select(
        KEY,
        *(
            column
            for signature in model.methods.values()
            for column in signature.outputs
        ),
    )
