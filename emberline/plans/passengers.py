"""Survival rate analysis and survival classification for ship passengers."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from emberline.functions.sql_text import quote_name
from emberline.ml import mllib
from emberline.ml.metrics import macro_metrics
from emberline.ml.model import load_model
from emberline.ml.preparation import Preparation
from emberline.ml.registry import generate_timestamp_version
from emberline.ml.steps import (
    AsText,
    FillValues,
    ModeImputer,
    KNNImputer,
    OneHot,
    RobustScaler,
)
from emberline.operators.profiling import target_rates
from emberline.operators.sampling import random_split, with_copy_number
from emberline.plans.staging import PASSENGERS, read_staged_records
from emberline.session import checkpoint_dataframe, new_shared_path
from emberline.sources.tables import get_output_table_name, replace_table

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("embarked", "sex", "pclass")
NUMERIC_FEATURES = ("age", "fare")
LABEL = "survived"
CLASSES = ("0", "1")
# The most common port of embarkation.
DEFAULT_PORT = "S"


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of passengers who died and survived, overall and by class, sex and port."""
    passengers_df = read_staged_records(spark, data_dir, "passengers", PASSENGERS)
    prepared_df = passengers_df.fillna({"embarked": DEFAULT_PORT}).withColumn(
        "all", lit(None)
    )
    rates_df = target_rates(
        prepared_df,
        [*CATEGORICAL_FEATURES, "all"],
        LABEL,
        dict(zip(("died", "survived"), CLASSES)),
    )
    return rates_df.select(
        "column_name",
        "category",
        col("row_count").alias("passengers"),
        "pct_died",
        "pct_survived",
    )


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features and label, adding a deterministic ``row_id`` that depends only on the file contents."""
    records_df = read_staged_records(spark, data_dir, "passengers", PASSENGERS)
    numbered_df = with_copy_number(
        records_df.select(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL)
    )
    return numbered_df.withColumn("row_id", xxhash64(to_json(struct("*")))).drop(
        "copy_no"
    )


def save_survival_model(train_df: DataFrame, model_folder: str, seed: int = 0) -> str:
    """Fit the preprocessor and random forest, save both to a new timestamped path, and return that path."""
    model_path = f"{model_folder or new_shared_path(train_df.sparkSession, 'models')}/{generate_timestamp_version()}"
    preprocessor = Preparation(
        [
            AsText(["pclass"]),
            ModeImputer(CATEGORICAL_FEATURES),
            OneHot(CATEGORICAL_FEATURES),
            KNNImputer(NUMERIC_FEATURES, "row_id", donor_folder=f"{model_path}/donors"),
            RobustScaler(NUMERIC_FEATURES),
            FillValues(dict.fromkeys(NUMERIC_FEATURES, 0.0)),
        ]
    )
    classifier = RandomForestClassifier(
        numTrees=50, maxDepth=6, minInstancesPerNode=3, seed=seed
    )
    mllib.train(
        train_df,
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        LABEL,
        preprocessor,
        classifier,
        CLASSES,
        keys=["row_id"],
    ).save(model_path)
    return model_path


def train_and_evaluate(
    passengers_df: DataFrame, model_folder: str, seed: int = 0
) -> DataFrame:
    """Train and save a model on 80% of the labelled rows, log its test metrics, and score all labelled rows."""
    split_col = random_split(["row_id"], {"train": 0.8, "test": 0.2}, seed)
    labelled_df = passengers_df.filter(col(LABEL).isin(*CLASSES)).withColumn(
        "split", split_col
    )
    model_path = save_survival_model(
        labelled_df.filter("split = 'train'"), model_folder, seed
    )
    scored_df = checkpoint_dataframe(
        load_model(labelled_df.sparkSession, model_path)
        .score(labelled_df)
        .drop("row_id", "probabilities")
    )
    test_metrics = macro_metrics(
        scored_df.filter("split = 'test'"), LABEL, "prediction"
    ).first()
    log.info("Saved %s with the test metrics %s", model_path, test_metrics.asDict())
    return scored_df


def passenger_survival_train(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Load the passenger files into a feature table, then train, save and evaluate a survival classifier on it."""
    passengers_df = replace_table(
        _read_passengers(spark, data_dir),
        get_output_table_name(spark, "passenger_features"),
    )
    return train_and_evaluate(passengers_df, model_folder)


def passenger_survival_probabilities(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Train and save a model on the labelled rows; return each passenger's class probabilities and prediction."""
    passengers_df = checkpoint_dataframe(_read_passengers(spark, data_dir))
    model_path = save_survival_model(
        passengers_df.filter(col(LABEL).isin(*CLASSES)), model_folder
    )
    probability_cols = [
        col("probabilities")[index].alias(f"prob_{class_name}")
        for index, class_name in enumerate(CLASSES)
    ]
    return (
        load_model(spark, model_path)
        .score(passengers_df)
        .select(
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
            LABEL,
            *probability_cols,
            "prediction",
        )
    )


def deploy_model(spark: SparkSession, model_path: str, sql_name: str) -> None:
    """Register a saved model as the SQL function ``sql_name``, replacing any existing one. It takes a whole row."""
    load_model(spark, model_path).publish_for_objects(spark, sql_name)


def passenger_survival_sql(
    spark: SparkSession,
    data_dir: str,
    model_folder: str = "",
    sql_name: str = "predict_survival",
    seed: int = 0,
) -> DataFrame:
    """Train and deploy a survival model as a SQL function, then score every passenger both via SQL and directly."""
    split_col = when(
        col(LABEL).isin(*CLASSES),
        random_split(["row_id"], {"train": 0.8, "test": 0.2}, seed),
    )
    passengers_df = checkpoint_dataframe(
        _read_passengers(spark, data_dir).withColumn(
            "split", split_col.otherwise("unlabelled")
        )
    )
    model_path = save_survival_model(
        passengers_df.filter("split = 'train'"), model_folder, seed
    )
    deploy_model(spark, model_path, sql_name)
    return spark.sql(
        f"""
        SELECT {", ".join([*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL])}, split,
               int({quote_name(sql_name)}(passenger).prediction) AS predicted, int(prediction) AS predicted_direct
        FROM (SELECT *, to_variant_object(struct(*)) AS passenger FROM {{passengers}})
        """,
        passengers=load_model(spark, model_path).score(passengers_df),
    )
