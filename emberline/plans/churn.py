"""Bank customer churn jobs: logistic regression training, coefficient reporting and SQL scoring."""

from __future__ import annotations

import logging
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from emberline.functions.numeric import finite_or_null, indicator
from emberline.ml.linear import fit_logistic
from emberline.ml.metrics import binary_metrics
from emberline.ml.model import load_model
from emberline.operators.profiling import null_counts
from emberline.operators.sampling import stratified_split, with_copy_number
from emberline.plans.staging import CHURN, read_staged_records
from emberline.session import checkpoint_dataframe, new_shared_path

log = logging.getLogger(__name__)

LABEL = "Exited"
FEATURES = [
    name
    for name in CHURN.fields
    if name not in ("RowNumber", "CustomerId", "Surname", LABEL)
]
PROBABILITIES = ("prob_churn", "prob_stay")
SQL_FUNCTION = "churn_probabilities"
# Two synthetic customers, as SQL literals, used to smoke test a newly published model.
SAMPLE_CUSTOMERS = (
    "640, 'Norvrae', 'Female', 52, 3, 98000, 1, 1, 0, 71000",
    "720, 'Eskavia', 'Male', 29, 6, 0, 2, 1, 1, 45000",
)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(read_staged_records(spark, data_dir, "churn", CHURN))


def filter_training_examples(customers_df: DataFrame) -> DataFrame:
    """Return the customers with a valid label and no null or non-finite values in the ten features."""
    cleaned_df = customers_df.withColumns(
        {
            name: finite_or_null(name)
            for name in FEATURES
            if CHURN.fields[name] == "double"
        }
    )
    return (
        cleaned_df.dropna(subset=FEATURES)
        .filter(col(LABEL).isin(0, 1))
        .select("CustomerId", *FEATURES, LABEL)
    )


def churn_logistic_train(
    spark: SparkSession, data_dir: str, model_folder: str = "", seed: int = 0
) -> DataFrame:
    """Fit the model on a stratified 75% training split, save it, log its test metrics, and score all examples."""
    customers_df = _read_customers(spark, data_dir)
    log.info("Missing values per column: %s", dict(null_counts(customers_df).collect()))
    keyed_df = checkpoint_dataframe(
        with_copy_number(filter_training_examples(customers_df))
    )
    split_df = checkpoint_dataframe(
        stratified_split(keyed_df, keyed_df.columns, [LABEL], 0.75, seed)
    )
    model, _ = fit_logistic(
        split_df.filter("split = 'train'"), FEATURES, LABEL, PROBABILITIES
    )
    # A rare category may appear only in the test set. Score unseen categories like the reference category.
    model = replace(model, unknown_weight=0.0)
    model_path = model_folder or new_shared_path(spark, "churn_model")
    model.save(model_path)

    scored_df = model.score(split_df).select(
        col("CustomerId").alias("customer_id"),
        col(LABEL).alias("exited"),
        "split",
        "prob_churn",
        indicator(col("prob_churn") > 0.5).alias("predicted_exited"),
    )
    test_metrics = binary_metrics(
        scored_df.filter("split = 'test'"), "exited", "predicted_exited", positive=1
    ).first()
    log.info("Saved %s with the test metrics %s", model_path, test_metrics.asDict())
    return scored_df


def churn_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all examples and return each term's log-odds coefficient, standard error and z-value."""
    _, coefficients = fit_logistic(
        filter_training_examples(_read_customers(spark, data_dir)),
        FEATURES,
        LABEL,
        PROBABILITIES,
    )
    arrow_table = pa.Table.from_pylist(
        [coefficient._asdict() for coefficient in coefficients]
    )
    coefficients_df = spark.createDataFrame(
        arrow_table, "term string, estimate double, std_error double"
    )
    return coefficients_df.withColumn("z_value", try_divide("estimate", "std_error"))


def churn_score_sql(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Fit and save the model, publish it as the SQL function ``churn_probabilities``, and score all customers in SQL."""
    customers_df = _read_customers(spark, data_dir)
    model_path = model_folder or new_shared_path(spark, "churn_model")
    fit_logistic(
        filter_training_examples(customers_df), FEATURES, LABEL, PROBABILITIES
    )[0].save(model_path)
    load_model(spark, model_path).publish(spark, SQL_FUNCTION)

    for sql_args in SAMPLE_CUSTOMERS:
        log.info(
            "A trial call with %s gives %s",
            sql_args,
            spark.sql(f"SELECT {SQL_FUNCTION}({sql_args})").first()[0],
        )

    return spark.sql(
        f"""
        SELECT CustomerId AS customer_id, chances.prob_churn, chances.prob_stay
        FROM (SELECT CustomerId, {SQL_FUNCTION}({", ".join(FEATURES)}) AS chances FROM {{customers}})
        """,
        customers=customers_df,
    )
