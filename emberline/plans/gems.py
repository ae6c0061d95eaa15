"""Gem price regression from physical measurements and quality grades."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline.functions.numeric import is_finite
from emberline.ml import mllib
from emberline.ml.metrics import regression_metrics
from emberline.ml.mllib import MllibModel
from emberline.ml.preparation import Preparation
from emberline.ml.registry import ModelRegistry
from emberline.ml.steps import MinMaxScaler, Ordinal
from emberline.ml.tuning import Folds, search_grid
from emberline.operators.sampling import split_without_key
from emberline.plans.staging import GEMS, read_staged_records
from emberline.session import checkpoint_dataframe

MODEL_NAME = "gem_price"
NUMERIC_FEATURES = ("carat", "depth", "table_pct", "x", "y", "z")
# Industry-standard grading scales, each ordered from best to worst.
GRADES = {
    "cut": ("Ideal", "Premium", "Very Good", "Good", "Fair"),
    "color": ("D", "E", "F", "G", "H", "I", "J"),
    "clarity": ("IF", "VVS1", "VVS2", "VS1", "VS2", "SI1", "SI2", "I1", "I2", "I3"),
}
INPUT_COLUMNS = (*GRADES, *NUMERIC_FEATURES)
FOREST_GRID = {"numTrees": (20, 50), "maxDepth": (3, 6, 9)}


def filter_valid_gems(df: DataFrame) -> DataFrame:
    """Return the gems with finite numeric features, recognized grades and a positive price."""
    conditions = [
        *map(is_finite, NUMERIC_FEATURES),
        *(col(name).isin(*grades) for name, grades in GRADES.items()),
    ]
    for condition in conditions:
        df = df.filter(condition)
    return df.filter(col("price") > 0).select(*df.drop("price").columns, "price")


def _build_preprocessor() -> Preparation:
    return Preparation([Ordinal(GRADES), MinMaxScaler(NUMERIC_FEATURES)])


def _build_random_forest(seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=30, maxDepth=8, maxBins=64, featureSubsetStrategy="0.7", seed=seed
    )


def _split_gems(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    gems_df = filter_valid_gems(read_staged_records(spark, data_dir, "gems", GEMS))
    return checkpoint_dataframe(
        split_without_key(gems_df, {"train": 0.9, "test": 0.1}, seed)
    )


def _evaluate_and_register(
    model: MllibModel, gems_df: DataFrame, registry: ModelRegistry, version: str
) -> None:
    test_metrics = regression_metrics(
        model.score(gems_df.filter("split = 'test'")), "price", "prediction"
    ).first()
    hyperparams = {name: model.fitted.getOrDefault(name) for name in FOREST_GRID}
    registry.register(
        MODEL_NAME, version, model, metrics=test_metrics.asDict(), settings=hyperparams
    )


def gem_price_forest(
    spark: SparkSession,
    data_dir: str,
    registry_root: str = "",
    version: str = "V1",
    seed: int = 0,
) -> DataFrame:
    """Train a price model on a 90% split, register it with its test metrics, and score all valid gems with it."""
    gems_df = _split_gems(spark, data_dir, seed)
    registry = ModelRegistry.at(spark, registry_root)
    train_df = gems_df.filter("split = 'train'")
    model = mllib.train(
        train_df,
        INPUT_COLUMNS,
        "price",
        _build_preprocessor(),
        _build_random_forest(seed),
        keys=gems_df.columns,
    )
    _evaluate_and_register(model, gems_df, registry, version)
    return registry.load(MODEL_NAME, version).score(gems_df).drop("copy_no")


def gem_forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    registry_root: str = "",
    version: str = "V1",
    seed: int = 0,
) -> DataFrame:
    """Cross-validate six random forest configurations on a 90% split and register the best with its test metrics."""
    gems_df = _split_gems(spark, data_dir, seed)
    train_df = gems_df.filter("split = 'train'")
    folds = Folds(gems_df.columns, seed=seed)
    search_result = search_grid(
        train_df,
        INPUT_COLUMNS,
        "price",
        _build_preprocessor(),
        _build_random_forest(seed),
        FOREST_GRID,
        folds,
    )
    _evaluate_and_register(
        search_result.model, gems_df, ModelRegistry.at(spark, registry_root), version
    )
    count_cols = lit(gems_df.count()).cast("bigint"), lit(folds.count)
    scores_df = search_result.scores.select(
        *FOREST_GRID, *count_cols, "error", "constant_error", "is_best"
    )
    return scores_df.toDF(
        "n_estimators",
        "max_depth",
        "example_count",
        "fold_count",
        "mape",
        "constant_mape",
        "is_best",
    )
