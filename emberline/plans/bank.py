"""Profiling, sampling and feature engineering jobs for a bank's deposit campaign call records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.numeric import indicator
from emberline.ml.steps import (
    AsText,
    EqualWidthBinner,
    ModeImputer,
    KNNImputer,
    OneHot,
    RobustScaler,
    StandardScaler,
    Step,
)
from emberline.operators import profiling, sampling
from emberline.sources.parquet import read_table

log = logging.getLogger(__name__)

KEY = "contact_id"
LABEL = "y"
CLASSES = ("no", "yes")
SCALED_FEATURES = ("age", "balance", "duration", "campaign", "previous")


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call records, casting the day of the month to a string because it is categorical, not numeric."""
    return AsText(["contact_day"]).transform(
        read_table(spark, data_dir, "bank_contacts")
    )


def get_feature_roles(contacts_df: DataFrame) -> profiling.ColumnRoles:
    return profiling.infer_column_roles(contacts_df, exclude=[KEY, LABEL])


def is_positive_label() -> Column:
    return indicator(col(LABEL) == "yes")


def bank_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's role, missing values and summary statistics."""
    return profiling.describe(read_contacts(spark, data_dir).drop(KEY), LABEL)


def bank_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency table and distinct count of each categorical feature."""
    contacts_df = read_contacts(spark, data_dir)
    return profiling.value_frequencies(
        contacts_df, get_feature_roles(contacts_df).categorical
    )


def bank_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the "no" and "yes" response rates for each value of each categorical feature."""
    contacts_df = read_contacts(spark, data_dir)
    return profiling.target_rates(
        contacts_df,
        get_feature_roles(contacts_df).categorical,
        LABEL,
        {name: name for name in CLASSES},
    )


def bank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the numeric features."""
    contacts_df = read_contacts(spark, data_dir)
    return profiling.correlation_matrix(
        contacts_df, get_feature_roles(contacts_df).numeric
    )


def bank_top_pdays(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the most frequent values of ``pdays``, the number of days since a previous campaign's call."""
    return profiling.most_frequent_values(
        read_contacts(spark, data_dir), "pdays", top_n
    )


def bank_sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the records for trial runs."""
    contacts_df = read_contacts(spark, data_dir).select(KEY, "age", "job", LABEL)
    return sampling.sample_fraction(contacts_df, [KEY], fraction, seed)


def train_test_split(seed: int) -> Column:
    return sampling.random_split([KEY], {"train": 0.8, "test": 0.2}, seed)


def bank_split_random(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly assign each record to an 80/20 train/test split."""
    return read_contacts(spark, data_dir).select(
        KEY, LABEL, train_test_split(seed).alias("split")
    )


def bank_split_stratified(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.75, seed: int = 0
) -> DataFrame:
    """Create a train/test split stratified by label, assigning the same fraction of each class to training."""
    labels_df = read_contacts(spark, data_dir).select(KEY, LABEL)
    return sampling.stratified_split(labels_df, [KEY], [LABEL], train_fraction, seed)


def bank_pdays_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise ``pdays`` into about 20 named equal-width bins and encode the label as 0 or 1."""
    contacts_df = read_contacts(spark, data_dir)
    binned_df = EqualWidthBinner("pdays").fit(contacts_df).transform(contacts_df)
    log.info(
        "Records per bin: %s", dict(binned_df.groupBy("pdays_bucket").count().collect())
    )
    return binned_df.select(KEY, "pdays_bucket", is_positive_label().alias("label"))


def _fit_transform(step: Step, df: DataFrame) -> DataFrame:
    fitted_step = step.fit(df)
    return fitted_step.transform(df).select(
        KEY, *(name for names in fitted_step.outputs().values() for name in names)
    )


def bank_scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features to mean 0 and standard deviation 1."""
    return _fit_transform(
        StandardScaler(SCALED_FEATURES, suffix="_scaled"),
        read_contacts(spark, data_dir),
    )


def bank_scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale age and balance using their exact median and interquartile range."""
    return _fit_transform(
        RobustScaler(["age", "balance"], suffix="_scaled"),
        read_contacts(spark, data_dir),
    )


def bank_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with each column's mode."""
    return _fit_transform(
        ModeImputer(["job", "marital", "education", "contact"]),
        read_contacts(spark, data_dir),
    )


def bank_impute_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing age or balance from the five nearest neighbours, measuring distance on the other column."""
    return _fit_transform(
        KNNImputer(["age", "balance"], KEY), read_contacts(spark, data_dir)
    )


def bank_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all categorical features into a single array column."""
    contacts_df = read_contacts(spark, data_dir)
    return contacts_df.select(
        KEY,
        OneHot(get_feature_roles(contacts_df).categorical)
        .fit(contacts_df)
        .as_array()
        .alias("flags"),
    )
