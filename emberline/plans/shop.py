"""Web shop jobs: member tables, feature tables and feature preprocessing."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nanvl, zeroifnull

from emberline.functions.numeric import bucket_label, finite_or_null, indicator
from emberline.functions.randomness import random_integer, random_token, random_uniform
from emberline.functions.temporal import days_until
from emberline.functions.variant import row_to_variant
from emberline.ml.custom import unpack_features
from emberline.ml.explain import explain_linear, rank_features
from emberline.ml.feature_store import FeatureStore, FeatureView
from emberline.ml.linear import LinearModel
from emberline.ml.preparation import Preparation, PreparationModel
from emberline.ml.steps import FillValues, Flags, MeanImputer, MinMaxScaler, Ordinal
from emberline.operators.joins import join_materialized
from emberline.operators.neighbours import find_imputation_donors
from emberline.session import checkpoint_dataframe, new_shared_path
from emberline.sources.changes import update_table
from emberline.sources.parquet import read_table
from emberline.sources.tables import (
    fan_out,
    create_unique_database,
    get_output_table_name,
    replace_table,
)
from emberline.streaming.replay import replay_as_stream

log = logging.getLogger(__name__)

# Membership tiers in ascending order, and the lifetime value thresholds at which each next tier starts.
TIERS = ("BASIC", "BRONZE", "SILVER", "GOLD", "PLATIN", "DIAMOND")
TIER_BOUNDS = (150, 250, 350, 550, 650)

VALUE_COLUMN = "life_time_value"
DURATION_COLUMNS = (
    "avg_session_length_min",
    "avg_time_on_app_min",
    "avg_time_on_website_min",
)
FEATURES_AS_OF = dt.date(2025, 1, 1)
NEW_MEMBER_CUTOFF_DATE = dt.date(2024, 11, 1)

GENERAL_FEATURES = ("member_general", "V1")
BEHAVIOR_FEATURES = ("member_behavior", "V1")
FEATURE_TABLES = (GENERAL_FEATURES, BEHAVIOR_FEATURES)

MEMBER_PREPROCESSING_STEPS = (
    MeanImputer(DURATION_COLUMNS, suffix="_imp"),
    Ordinal({"membership_status": TIERS}),
    Flags({"gender": ["FEMALE", "MALE"]}),
)
LIFETIME_VALUE_MODEL = LinearModel(
    dict.fromkeys(DURATION_COLUMNS, "double"),
    intercept=10.0,
    weights=dict(zip(DURATION_COLUMNS, (20.0, 15.0, 12.0))),
)

_FAN_OUT_COLUMNS = {
    "values": ["email", VALUE_COLUMN, "year_month"],
    "general": ["email", "gender", "membership_status", "member_join_date"],
    "behavior": ["email", *DURATION_COLUMNS],
}


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_members")


def read_lifetime_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_values")


def _filter_existing_members(members: DataFrame) -> DataFrame:
    return members.filter(col("member_join_date") < NEW_MEMBER_CUTOFF_DATE)


def build_general_view(as_of: dt.date = FEATURES_AS_OF) -> FeatureView:
    """Build the feature view for gender, tier and membership length.

    Membership length depends on ``as_of``, so the view only supports a full refresh.
    """
    membership_length = days_until("member_join_date", as_of).alias(
        "membership_length_days"
    )
    columns = ["email", "gender", "membership_status", membership_length]
    return FeatureView(*GENERAL_FEATURES, ["email"], lambda df: df.select(*columns))


def build_behavior_view() -> FeatureView:
    """Build the feature view for usage durations, with a flag for app time exceeding website time.

    The flag treats null and NaN durations as 0.
    """
    app_time, website_time = (
        zeroifnull(nanvl(name, lit(0.0))) for name in DURATION_COLUMNS[1:]
    )
    app_primary = indicator(app_time > website_time).alias("app_primary")
    return FeatureView(
        *BEHAVIOR_FEATURES,
        ["email"],
        lambda df: df.select("email", *DURATION_COLUMNS, app_primary),
    )


def create_feature_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, create_unique_database(spark, "shop_features"))


def create_populated_feature_store(members: DataFrame) -> FeatureStore:
    """Create a feature store and populate the general and behavior feature tables from ``members``."""
    store = create_feature_store(members.sparkSession)
    for view in (build_general_view(), build_behavior_view()):
        store.refresh(view, members)
    return store


def shop_general_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = FEATURES_AS_OF
) -> DataFrame:
    """Build the general feature table as of the start of the previous month, then refresh it for ``as_of``."""
    store = create_feature_store(spark)
    members = read_members(spark, data_dir)
    previous_month_start = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    for refresh_date in (previous_month_start, as_of):
        store.refresh(build_general_view(refresh_date), members)
    return store.read(*GENERAL_FEATURES)


def stream_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the behavior feature table from a stream of members."""
    store = create_feature_store(spark)
    replay_as_stream(
        read_members(spark, data_dir),
        lambda stream_df: store.keep_current(
            build_behavior_view(), stream_df, interval=None
        ),
    )
    return store.read(*BEHAVIOR_FEATURES)


def shop_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observed lifetime value to its member's features and save the result as an immutable training set."""
    store = create_populated_feature_store(read_members(spark, data_dir))
    spine = read_lifetime_values(spark, data_dir).select("email", VALUE_COLUMN)
    return store.create_dataset(
        "observed_values", "V1", spine, FEATURE_TABLES, labels=[VALUE_COLUMN]
    )


def shop_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append customer records in monthly batches to the ``values``, ``general`` and ``behavior`` tables."""
    database = create_unique_database(spark, "shop_records")
    targets = {
        f"{database}.{name}": columns for name, columns in _FAN_OUT_COLUMNS.items()
    }
    records = join_materialized(
        read_lifetime_values(spark, data_dir),
        [read_members(spark, data_dir)],
        ["email"],
        "inner",
    )
    for table, month, rows_added in fan_out(
        records, targets, batch=["year_month"]
    ).toLocalIterator():
        log.info("%s: %d rows added for %s", table, rows_added, month)
    target_dfs = [
        spark.table(f"{database}.{name}").select(lit(name).alias("target"), "*")
        for name in _FAN_OUT_COLUMNS
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), target_dfs)


def shop_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the members table, then update each member's tier from their maximum lifetime value."""
    table = get_output_table_name(spark, "members")
    replace_table(read_members(spark, data_dir), table)
    max_values_df = (
        read_lifetime_values(spark, data_dir)
        .groupBy("email")
        .agg(F.max(finite_or_null(VALUE_COLUMN)).alias("best_value"))
        .dropna()
    )
    tier = bucket_label(
        "best_value", TIER_BOUNDS, TIERS[:-1], default=TIERS[-1], inclusive=False
    )
    updated_count = update_table(
        spark, table, {"membership_status": tier}, source=max_values_df, on=["email"]
    )
    log.info("%s: %d rows updated", table, updated_count)
    return spark.table(table)


def shop_random_columns(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a seeded random bucket, factor and token for each member and checkpoint the result."""
    return checkpoint_dataframe(
        read_members(spark, data_dir).select(
            "email",
            random_integer(["email"], seed, "bucket", 0, 5).alias("bucket"),
            random_uniform(["email"], seed, "factor", 0.98, 1.05).alias("factor"),
            random_token(["email"], seed, "token", 10).alias("token"),
        )
    )


def shop_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and encoding on existing members, save and reload the preprocessor, and transform all members."""
    members = read_members(spark, data_dir)
    model_path = new_shared_path(spark, "member_preparation")
    Preparation(MEMBER_PREPROCESSING_STEPS).fit(_filter_existing_members(members)).save(
        model_path
    )
    preprocessor = PreparationModel.load(model_path)
    return preprocessor.transform(members).select(
        *preprocessor.output_columns(
            ["email", *DURATION_COLUMNS, "membership_status", "gender"]
        )
    )


def shop_scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the duration columns using the range of existing members, clipping values to [0, 1]."""
    members = read_members(spark, data_dir)
    scaler = MinMaxScaler(DURATION_COLUMNS, suffix="_scaled").fit(
        _filter_existing_members(members)
    )
    return scaler.transform(members).select(
        "email", *(f"{name}_scaled" for name in DURATION_COLUMNS)
    )


def shop_impute_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing duration from five approximate nearest neighbors and list the donor members."""
    return find_imputation_donors(
        read_members(spark, data_dir), "email", DURATION_COLUMNS, exact=False
    )


def linear_explanations(
    spark: SparkSession, data_dir: str, model: LinearModel = LIFETIME_VALUE_MODEL
) -> DataFrame:
    """Return each duration feature's contribution to a member's linear prediction, relative to the mean prediction."""
    explanations_df = explain_linear(model, read_members(spark, data_dir))
    log.info("Features by importance: %s", rank_features(explanations_df).collect())
    short_names = dict(zip(DURATION_COLUMNS, ("session", "app", "website")))
    contribution_cols = [
        col(f"{name}_explanation").alias(f"{short_name}_explanation")
        for name, short_name in short_names.items()
    ]
    return explanations_df.select(
        "email", "prediction", "base_value", *contribution_cols
    )


def score_packed_features(
    spark: SparkSession, data_dir: str, model: LinearModel = LIFETIME_VALUE_MODEL
) -> DataFrame:
    """Score members from separate feature columns, an array and a variant object, filling missing values with 0."""
    zero_imputer = FillValues(dict.fromkeys(model.inputs, 0.0))

    def score(df: DataFrame, output_col: str) -> DataFrame:
        return (
            model.score(zero_imputer.transform(df))
            .withColumnRenamed("prediction", output_col)
            .drop(*model.inputs)
        )

    members = read_members(spark, data_dir)
    packed_df = members.withColumns(
        {"array": array(*model.inputs), "object": row_to_variant(members.columns)}
    )
    scored_df = score(packed_df, "from_columns")
    for packed_col in ("array", "object"):
        scored_df = score(
            unpack_features(scored_df, packed_col, model.inputs), f"from_{packed_col}"
        )
    return scored_df.select("email", "from_columns", "from_array", "from_object")
