"""Card transaction jobs: terminal radius joins, incident-based fraud labelling, sampling and distributions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    col,
    collect_list,
    explode,
    isnan,
    lit,
    sort_array,
    when,
)

from emberline.functions.columns import all_not_null
from emberline.functions.numeric import indicator
from emberline.functions.temporal import add_seconds
from emberline.ml.steps import RobustScaler
from emberline.operators import running, sampling
from emberline.operators.joins import (
    flag_events_in_intervals,
    interval_join,
    lookup_join,
    radius_join,
)
from emberline.operators.profiling import histograms
from emberline.operators.series import Series, with_trailing_list
from emberline.session import checkpoint_dataframe, spread
from emberline.sources.changes import delete_rows
from emberline.sources.parquet import read_table
from emberline.sources.tables import get_output_table_name, replace_table

log = logging.getLogger(__name__)

# A transaction is fraud if it exceeds the amount threshold or falls in the window after a terminal or customer incident.
FRAUD_AMOUNT_THRESHOLD = 220
TERMINAL_INCIDENT_DAYS = 28
CUSTOMER_INCIDENT_DAYS = 14

_KEY = ["transaction_id"]
_CUSTOMER_COORDINATES = ("customer_x", "customer_y")
_TERMINAL_COORDINATES = ("terminal_x", "terminal_y")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_profiles")


def select_profiles(profiles_df: DataFrame, kind: str) -> DataFrame:
    """Filter to 'customer' or 'terminal' profiles and prefix the ID and coordinate columns with ``kind``."""
    column_mapping = {"profile_id": f"{kind}_id", "x": f"{kind}_x", "y": f"{kind}_y"}
    return profiles_df.filter(col("kind") == kind).withColumnsRenamed(column_mapping)


def explode_incidents(profiles_df: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    """Return one row per distinct ``incident_day`` on which a customer or terminal was reported compromised."""
    incident_day = explode(array_distinct("incident_days")).alias("incident_day")
    return (
        select_profiles(profiles_df, kind)
        .select(f"{kind}_id", *extra_cols, incident_day)
        .dropna()
    )


def card_terminals_in_radius(
    spark: SparkSession, data_dir: str, radius: float = 5
) -> DataFrame:
    """Return all customer-terminal pairs less than ``radius`` apart, with their distance."""
    profiles_df = _read_profiles(spark, data_dir)
    customers_df = select_profiles(profiles_df, "customer").select(
        "customer_id", *_CUSTOMER_COORDINATES
    )
    terminals_df = select_profiles(profiles_df, "terminal").select(
        "terminal_id", *_TERMINAL_COORDINATES
    )
    pairs_df = radius_join(
        customers_df, terminals_df, _CUSTOMER_COORDINATES, _TERMINAL_COORDINATES, radius
    )
    return pairs_df.select("customer_id", "terminal_id", "distance")


def card_available_terminals(
    spark: SparkSession, data_dir: str, radius: float = 5
) -> DataFrame:
    """Write customer spending profiles with a sorted array of terminals within ``radius``, built once per location."""
    profiles_df = _read_profiles(spark, data_dir)
    customers_df = select_profiles(profiles_df, "customer")
    terminals_df = select_profiles(profiles_df, "terminal").select(
        "terminal_id", *_TERMINAL_COORDINATES
    )
    nearby_terminals_df = (
        radius_join(
            customers_df.select(*_CUSTOMER_COORDINATES).distinct(),
            terminals_df,
            _CUSTOMER_COORDINATES,
            _TERMINAL_COORDINATES,
            radius,
        )
        .groupBy(*_CUSTOMER_COORDINATES)
        .agg(sort_array(collect_list("terminal_id")).alias("available_terminals"))
    )
    joined_df = lookup_join(
        spread(customers_df), nearby_terminals_df, _CUSTOMER_COORDINATES, "inner"
    )
    output_cols = [
        "customer_id",
        "mean_amount",
        "std_amount",
        "mean_nb_tx_per_day",
        "available_terminals",
    ]
    return replace_table(
        joined_df.select(*output_cols),
        get_output_table_name(spark, "customer_terminals"),
    )


def card_transaction_sequence(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2023, 1, 1)
) -> DataFrame:
    """Write the transactions with a timestamp and a gapless sequence number in chronological order."""
    order_cols = ["tx_time_seconds", *_KEY]
    numbered_df = running.with_running_measures(
        _read_transactions(spark, data_dir),
        {"sequence_no": running.row_number()},
        order_cols,
    )
    tx_datetime = add_seconds(start, "tx_time_seconds").alias("tx_datetime")
    timestamped_df = numbered_df.select(
        *numbered_df.drop("sequence_no").columns, tx_datetime, "sequence_no"
    )
    return replace_table(
        timestamped_df, get_output_table_name(spark, "numbered_transactions")
    )


def _flag_exposed(
    transactions_df: DataFrame, profiles_df: DataFrame, kind: str, window_days: int
) -> DataFrame:
    """Add ``<kind>_exposed``, true for transactions within ``window_days`` after a customer or terminal incident."""
    incidents_df = explode_incidents(profiles_df, kind)
    return flag_events_in_intervals(
        transactions_df,
        incidents_df,
        f"{kind}_id",
        "tx_time_days",
        "incident_day",
        window_days,
        f"{kind}_exposed",
    )


def label_fraud(transactions_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``tx_fraud_scenario`` (first matching rule: 1 amount, 2 terminal, 3 customer, else 0) and ``tx_fraud``."""
    flagged_df = _flag_exposed(
        transactions_df, profiles_df, "terminal", TERMINAL_INCIDENT_DAYS
    )
    flagged_df = _flag_exposed(
        flagged_df, profiles_df, "customer", CUSTOMER_INCIDENT_DAYS
    )
    exceeds_threshold = (col("tx_amount") > FRAUD_AMOUNT_THRESHOLD) & ~isnan(
        "tx_amount"
    )
    scenario = (
        when(exceeds_threshold, 1)
        .when(col("terminal_exposed"), 2)
        .when(col("customer_exposed"), 3)
        .otherwise(0)
    )
    labelled_df = flagged_df.select(
        *transactions_df.columns, scenario.alias("tx_fraud_scenario")
    )
    return labelled_df.withColumn("tx_fraud", indicator(col("tx_fraud_scenario") > 0))


def card_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all transactions labelled with their fraud scenario."""
    labelled_df = label_fraud(
        _read_transactions(spark, data_dir), _read_profiles(spark, data_dir)
    )
    output_df = replace_table(
        labelled_df, get_output_table_name(spark, "labelled_transactions")
    )
    log.info(
        "Transactions per fraud scenario: %s",
        dict(output_df.groupBy("tx_fraud_scenario").count().collect()),
    )
    return output_df


def card_incident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's incidents in the trailing two weeks, including the transaction day."""
    incidents_df = explode_incidents(
        _read_profiles(spark, data_dir), "customer", "incident_days"
    )
    # Keep only the incident days inside each two-week window, since a matching transaction always falls in that window.
    window_start = col("incident_day").cast("bigint")
    days_in_window = F.filter(
        "incident_days",
        lambda day: (day - window_start).between(0, CUSTOMER_INCIDENT_DAYS - 1),
    )
    incidents_df = incidents_df.select(
        "customer_id",
        col("incident_day").alias("tx_time_days"),
        days_in_window.alias("near_days"),
    )
    transactions_df = _read_transactions(spark, data_dir).select(
        *_KEY, "tx_amount", "customer_id", "tx_time_days"
    )
    matches_df = interval_join(
        transactions_df,
        incidents_df,
        "customer_id",
        "tx_time_days",
        "tx_time_days",
        CUSTOMER_INCIDENT_DAYS,
        ("_tx", "_incident"),
    )
    is_incident_day = array_contains("near_days", col("tx_time_days_tx"))
    return matches_df.withColumn("on_incident_day", is_incident_day).drop("near_days")


def card_delete_by_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions to a table, then delete those made on or after their terminal's first incident day."""
    target_table = get_output_table_name(spark, "trusted_transactions")
    replace_table(_read_transactions(spark, data_dir), target_table)
    first_incident_day = array_min("incident_days").alias("first_incident_day")
    compromised_df = (
        select_profiles(_read_profiles(spark, data_dir), "terminal")
        .select("terminal_id", first_incident_day)
        .dropna()
    )
    delete_condition = col("tx_time_days") >= col("first_incident_day")
    delete_result = delete_rows(
        spark, target_table, delete_condition, source=compromised_df, on=["terminal_id"]
    )
    log.info("%s: %d rows deleted", target_table, delete_result.rows_deleted)
    return spark.table(target_table)


def card_daily_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = 0
) -> DataFrame:
    """Return a checkpointed random sample of ``size`` transactions per day."""
    transactions_df = _read_transactions(spark, data_dir).select(
        "tx_time_days", *_KEY, "customer_id", "terminal_id"
    )
    sampled_df = sampling.sample_per_group(
        transactions_df, _KEY, ["tx_time_days"], size, seed
    )
    return checkpoint_dataframe(
        sampled_df.select(
            "tx_time_days",
            col("draw_no").cast("int"),
            *_KEY,
            "customer_id",
            "terminal_id",
        )
    )


def card_incident_share_sample(
    spark: SparkSession, data_dir: str, share: float = 0.33, seed: int = 0
) -> DataFrame:
    """Sample an exact fraction of each compromised customer's transactions in the two weeks after their incidents."""
    transactions_df = _read_transactions(spark, data_dir)
    profiles_df = _read_profiles(spark, data_dir)
    flagged_df = _flag_exposed(
        transactions_df, profiles_df, "customer", CUSTOMER_INCIDENT_DAYS
    )
    exposed_df = checkpoint_dataframe(
        flagged_df.filter("customer_exposed").select("customer_id", *_KEY)
    )
    sampled_df = sampling.sample_fraction_per_group(
        exposed_df, _KEY, ["customer_id"], share, seed
    )
    return sampled_df.select(
        "customer_id", "draw_no", col("group_size").alias("exposed_count"), *_KEY
    )


def card_sample_rows(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a random sample of exactly ``size`` transactions."""
    transactions_df = _read_transactions(spark, data_dir).select(
        *_KEY, "tx_amount", "tx_time_seconds"
    )
    return sampling.sample_rows(transactions_df, _KEY, size, seed).select(
        col("draw_no").cast("int"), *transactions_df.columns
    )


def card_histograms(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute histograms of transaction amounts and times."""
    return histograms(
        _read_transactions(spark, data_dir), ["tx_amount", "tx_time_seconds"], bins
    )


def card_running_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the cumulative list of its customer's amounts, skipping null customer IDs."""
    transactions_df = _read_transactions(spark, data_dir).filter(
        all_not_null("customer_id")
    )
    measures = {"amounts_so_far": running.running_list("tx_amount")}
    history_df = running.with_running_measures(
        transactions_df, measures, ["tx_time_seconds", *_KEY], ["customer_id"]
    )
    return history_df.select(*_KEY, "customer_id", "amounts_so_far")


def card_recent_amounts(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each transaction with its customer's last ``size`` amounts. Unlike the full history, this scales linearly."""
    transactions_df = _read_transactions(spark, data_dir).filter(
        all_not_null("customer_id")
    )
    customer_series = Series(["customer_id"], ["tx_time_seconds", *_KEY])
    amounts_df = transactions_df.select(
        *customer_series.keys, *customer_series.order, "tx_amount"
    )
    history_df = with_trailing_list(
        amounts_df, customer_series, "tx_amount", size, "recent_amounts"
    )
    return history_df.select(*_KEY, "customer_id", "recent_amounts")


def card_scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale amounts using approximate quartiles from a single-pass sketch, and include the quartiles as columns."""
    amounts_df = _read_transactions(spark, data_dir).select(*_KEY, "tx_amount")
    scaler = RobustScaler(["tx_amount"], suffix="_scaled", rank_error=0.0001).fit(
        amounts_df
    )
    quartile_cols = [
        lit(value).cast("double").alias(name)
        for name, value in zip(("q25", "q50", "q75"), scaler.quartiles["tx_amount"])
    ]
    scaled_df = scaler.transform(amounts_df).withColumnRenamed(
        "tx_amount_scaled", "amount_scaled"
    )
    return scaled_df.select(*amounts_df.columns, *quartile_cols, "amount_scaled")
