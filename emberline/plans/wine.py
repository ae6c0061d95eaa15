"""Jobs that predict wine quality from chemical properties and track each training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.functions.numeric import finite_or_null
from emberline.ml.linear import fit_elastic_net
from emberline.ml.metrics import regression_metrics
from emberline.ml.registry import ModelRegistry, generate_timestamp_version
from emberline.operators.sampling import split_without_key
from emberline.plans.staging import WINE, read_staged_records
from emberline.session import checkpoint_dataframe
from emberline.sources.tables import (
    append_table,
    create_unique_database,
    get_output_table_name,
    replace_table,
)

MODEL_NAME = "wine_quality"
LABEL = "quality"


def load_wines(spark: SparkSession, data_dir: str, table: str) -> None:
    """Overwrite ``table`` with the wine records in which all eight columns are finite."""
    records = read_staged_records(spark, data_dir, "wine", WINE)
    replace_table(
        records.select(
            *[finite_or_null(name).alias(name) for name in records.columns]
        ).dropna(),
        table,
    )


def run_elastic_net(
    registry: ModelRegistry,
    table: str,
    run_table: str,
    alpha: float,
    l1_ratio: float,
    seed: int = 0,
) -> DataFrame:
    """Train a new model version on 75% of ``table``, log the run to ``run_table``, and return predictions for all rows.

    The registered version is also published as the SQL function ``wine_quality``.
    """
    split_df = checkpoint_dataframe(
        split_without_key(
            registry.spark.table(table), {"train": 0.75, "test": 0.25}, seed
        ).drop("copy_no")
    )
    fitted_model = fit_elastic_net(
        split_df.filter("split = 'train'"),
        split_df.drop(LABEL, "split").columns,
        LABEL,
        alpha,
        l1_ratio,
    )
    version = generate_timestamp_version()
    hyperparams = {"alpha": float(alpha), "l1_ratio": float(l1_ratio)}
    registry.register(
        MODEL_NAME, version, fitted_model, settings=hyperparams, dataset=table
    )

    model = registry.load(MODEL_NAME, version)
    model.publish(registry.spark, MODEL_NAME)
    scored_df = model.score(split_df)
    metrics_df = regression_metrics(
        scored_df.filter("split = 'test'"), LABEL, "prediction"
    )
    run_metadata_cols = [
        lit(value).alias(name)
        for name, value in {"version": version, **hyperparams}.items()
    ]
    append_table(metrics_df.select(*run_metadata_cols, "rmse", "mae", "r2"), run_table)
    return scored_df


def wine_elastic_net(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
    registry_root: str = "",
) -> DataFrame:
    """Load the wine files, train and register an elastic net model of quality, and return its predictions."""
    table = get_output_table_name(spark, "wines")
    registry = ModelRegistry.at(spark, registry_root)
    load_wines(spark, data_dir, table)
    return run_elastic_net(
        registry, table, get_output_table_name(spark, "wine_runs"), alpha, l1_ratio
    )


def wine_run_comparison(
    spark: SparkSession,
    data_dir: str,
    alphas: tuple[float, ...] = (0.02, 0.5),
    l1_ratio: float = 0.5,
    registry_root: str = "",
) -> DataFrame:
    """Train one model per regularization strength and return the test metrics for each run."""
    database = create_unique_database(spark, "wine_trials")
    registry = ModelRegistry.at(spark, registry_root)
    load_wines(spark, data_dir, f"{database}.wines")
    for alpha in alphas:
        run_elastic_net(
            registry, f"{database}.wines", f"{database}.runs", alpha, l1_ratio
        )
    return spark.table(f"{database}.runs").drop("version")
