"""Shapley values: each feature's contribution to the difference between a row's prediction and the mean prediction.

Each explainer adds ``prediction``, ``base_value`` and one ``<feature>_explanation`` column per feature. The base value
and the explanations sum to the prediction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, avg, desc, lit, struct, zeroifnull

from emberline.functions.columns import as_column
from emberline.functions.numeric import finite_or_null
from emberline.functions.sql_text import build_schema_ddl
from emberline.ml.linear import LinearModel
from emberline.ml.mllib import MllibModel
from emberline.ml.steps import MeanImputer
from emberline.ml.trees import read_ensembles
from emberline.operators.profiling import melt, top_n_rows
from emberline.session import ship_library

EXPLANATION_SUFFIX = "_explanation"


def explain_linear(model: LinearModel, df: DataFrame) -> DataFrame:
    """Compute Shapley values as ``weight * (value - mean)``, using means from ``df``. Missing values are mean-imputed."""
    if model.category_weights or model.probabilities:
        raise ValueError("Only a linear model of numbers can be explained this way")
    model.check_inputs(df)
    means = MeanImputer(list(model.weights), default=0.0).fit(df).values
    base_value = lit(
        model.intercept
        + sum(weight * means[name] for name, weight in model.weights.items())
    )
    contributions = {
        name
        + EXPLANATION_SUFFIX: zeroifnull(weight * (finite_or_null(name) - means[name]))
        for name, weight in model.weights.items()
    }
    return df.withColumns(
        {
            "prediction": sum(contributions.values(), base_value),
            "base_value": base_value,
            **contributions,
        }
    )


def explain_trees(model: MllibModel, df: DataFrame) -> DataFrame:
    """Compute exact Shapley values for the preprocessed features of a gradient-boosted or random forest regressor."""
    if model.classes:
        raise TypeError("Only regression trees can be explained this way")
    model.check_inputs(df)
    ship_library(df.sparkSession)
    [ensemble] = read_ensembles(df.sparkSession, model.fitted)
    base_value = ensemble.training_mean()
    output_names = [
        "prediction",
        "base_value",
        *(name + EXPLANATION_SUFFIX for name in model.features),
    ]

    @arrow_udf(build_schema_ddl(dict.fromkeys(output_names, "double")))
    def explain(*features: pa.Array) -> pa.Array:
        columns = np.array(
            [feature.to_numpy(zero_copy_only=False) for feature in features]
        )
        predictions = ensemble.predict(columns)
        results = [
            predictions,
            np.full_like(predictions, base_value),
            *ensemble.shapley_values(columns),
        ]
        return pa.StructArray.from_arrays(results, output_names)

    preprocessed = model.preparation.transform(df.withColumn("_row", struct("*")))
    result = explain(*[as_column(name).cast("double") for name in model.features])
    return preprocessed.select("_row", result.alias("_result")).select(
        "_row.*", "_result.*"
    )


def rank_features(explained: DataFrame) -> DataFrame:
    """Rank features by mean absolute Shapley value, returning ``place`` (the rank), ``feature`` and ``importance``."""
    features = [
        name.removesuffix(EXPLANATION_SUFFIX)
        for name in explained.columns
        if name.endswith(EXPLANATION_SUFFIX)
    ]
    means = explained.agg(
        *[
            avg(F.abs(as_column(name + EXPLANATION_SUFFIX))).alias(name)
            for name in features
        ]
    )
    importances = melt(means, features, "double", "importance").withColumnRenamed(
        "column_name", "feature"
    )
    return top_n_rows(importances, [desc("importance"), asc("feature")], len(features))
