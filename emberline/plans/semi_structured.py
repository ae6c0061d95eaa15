"""Jobs that extract fields from semi-structured posts, log events and raw records by JSON path."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    desc_nulls_last,
    explode,
    from_json,
    json_object_keys,
)

from emberline.functions.columns import expand_struct_once
from emberline.functions.conversion import parse_iso_timestamp
from emberline.functions.variant import (
    extract_array,
    extract_json,
    row_to_json,
    extract_text,
)
from emberline.plans.staging import deliver, read_staged_files, with_staged_path
from emberline.session import checkpoint_dataframe, spread
from emberline.sources.json_files import load_json, parse_json_files, parse_json_lines
from emberline.sources.lines import split_lines
from emberline.sources.parquet import read_table
from emberline.sources.tables import get_output_table_name

log = logging.getLogger(__name__)

_USER_ID_PATH = "$.user.id"
_HASHTAGS_PATH = "$.entities.hashtags"


def load_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw posts into a variant column, then extract each post's user ID and hashtags from the loaded table."""
    report = load_json(
        spark,
        deliver(read_staged_files(spark, data_dir, "posts")),
        get_output_table_name(spark, "posts"),
    )
    log.info("%s", report)
    return with_staged_path(spark.table(report.table)).select(
        "relative_path",
        col("record_no").alias("post_no"),
        extract_text("record", _USER_ID_PATH).alias("user_id"),
        extract_json("record", _HASHTAGS_PATH).alias("hashtags"),
        array_size(extract_array("record", _HASHTAGS_PATH)).alias("hashtag_count"),
    )


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence, with the ID of the user who posted it."""
    posts = parse_json_files(read_staged_files(spark, data_dir, "posts"))
    tag_col = explode(extract_array("record", _HASHTAGS_PATH)).alias("tag")
    exploded_df = posts.select(
        extract_text("record", _USER_ID_PATH).alias("user_id"), tag_col
    )
    return exploded_df.select(
        "user_id", extract_text("tag", "$.text").alias("hashtag_text")
    )


def _read_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_json_lines(split_lines(read_staged_files(spark, data_dir, "logs")))


def _sort_by_timestamp_desc(events: DataFrame, timestamp_col: str) -> DataFrame:
    """Sort events newest first.

    A global sort scans its input twice, so the small filtered result is checkpointed to avoid reparsing the full log.
    """
    return checkpoint_dataframe(events).orderBy(desc_nulls_last(timestamp_col))


def log_messages_by_logger(
    spark: SparkSession, data_dir: str, logger: str = "logging_sp_logger"
) -> DataFrame:
    """Return the messages from the given logger, newest first."""
    events = _read_log_events(spark, data_dir).filter(
        extract_text("record", "$.scope.name") == logger
    )
    messages = events.select(
        parse_iso_timestamp(extract_text("record", "$.observed_timestamp")).alias(
            "observed_timestamp"
        ),
        extract_text("record", "$.value").alias("message"),
    )
    return _sort_by_timestamp_desc(messages, "observed_timestamp")


def trace_events_by_executable(
    spark: SparkSession, data_dir: str, pattern: str = "LOGGING_TRACING_SP%"
) -> DataFrame:
    """Return log and trace events whose executable name matches a LIKE pattern, newest first."""
    events = _read_log_events(spark, data_dir).select(
        parse_iso_timestamp(extract_text("record", "$.timestamp")).alias(
            "event_timestamp"
        ),
        extract_text("record", '$.resource_attributes["executable.name"]').alias(
            "executable"
        ),
        extract_text("record", "$.record_type").alias("record_type"),
        extract_json("record", "$.record").alias("record"),
        extract_json("record", "$.record_attributes").alias("record_attributes"),
    )
    return _sort_by_timestamp_desc(
        events.filter(col("executable").like(pattern)), "event_timestamp"
    )


def bank_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bank record to a JSON object, regardless of schema, and parse ``job`` and ``balance`` from it."""
    contacts = spread(read_table(spark, data_dir, "bank_contacts"))
    records = contacts.select(
        "contact_id", row_to_json(contacts.columns).alias("record")
    )
    field_count = array_size(json_object_keys("record")).alias("field_count")
    return records.select(
        "*",
        field_count,
        expand_struct_once(from_json("record", "job string, balance bigint")),
    )
