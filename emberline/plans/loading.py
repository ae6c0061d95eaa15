"""Jobs that load file feeds from the staging area into tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from emberline.functions.columns import as_column
from emberline.plans import staging
from emberline.plans.staging import deliver, read_staged_files, with_staged_path
from emberline.session import new_shared_path, setting
from emberline.sources.delimited import CsvLayout, load_csv, load_csv_inferred
from emberline.sources.files import checksum_files, write_files
from emberline.sources.fixed_width import ColumnSpec, parse_fixed_width
from emberline.sources.lines import read_lines
from emberline.sources.parquet import read_table
from emberline.sources.rejects import get_rejects_table_name
from emberline.sources.tables import create_unique_database, get_output_table_name
from emberline.streaming.ingest import LOAD_NO_COLUMN, load_new_csv, load_new_parquet
from emberline.streaming.replay import split_into_batches
from emberline.streaming.sinks import read_current

log = logging.getLogger(__name__)

# Column layout of the fixed-width feed: a string code and three numeric fields.
FIXED_WIDTH_SPANS = (
    ColumnSpec("col1", 0, 6),
    ColumnSpec("col2", 8, 20, "double"),
    ColumnSpec("col3", 21, 33, "double"),
    ColumnSpec("col4", 34, 43, "double"),
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _load_feed(
    spark: SparkSession, data_dir: str, feed: str, layout: CsvLayout, table_name: str
) -> str:
    landing_dir = deliver(read_staged_files(spark, data_dir, feed), compress=True)
    report = load_csv(
        spark, landing_dir, layout, get_output_table_name(spark, table_name)
    )
    log.info("%s", report)
    return report.table


def load_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the passenger table from gzipped CSV files, quarantining malformed lines."""
    return spark.table(
        _load_feed(spark, data_dir, "passengers", staging.PASSENGERS, "passengers")
    )


def load_campaign_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``loaded_spend`` table from gzipped CSV files, parsing values into date and decimal types."""
    return spark.table(
        _load_feed(spark, data_dir, "spend", staging.SPEND, "loaded_spend")
    )


def campaign_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spend feed and return the rejected lines with their source file, for the supplier to correct."""
    table = _load_feed(spark, data_dir, "spend", staging.SPEND, "checked_spend")
    return with_staged_path(spark.table(get_rejects_table_name(table)))


def load_card_csv_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append card archive files, restarting the streaming query between batches."""
    landing_dir = new_shared_path(spark, "landing")
    table = f"{create_unique_database(spark, 'card_archive')}.transactions"
    # Cap file listing parallelism; by default Spark launches one task per file in the batch.
    with setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        for batch_df in split_into_batches(read_staged_files(spark, data_dir, "card")):
            deliver(batch_df, landing_dir, compress=True)
            load_new_csv(spark, landing_dir, staging.CARD, table).awaitTermination()
        load_new_csv(spark, landing_dir, staging.CARD, table).awaitTermination()
    return with_staged_path(read_current(spark, table).drop(LOAD_NO_COLUMN))


def load_bank_parquet_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a Parquet directory after each batch lands, then rerun the load with no new files."""
    landing_dir = new_shared_path(spark, "landing")
    table = f"{create_unique_database(spark, 'bank_archive')}.contacts"
    for batch_df in split_into_batches(read_table(spark, data_dir, "bank_contacts")):
        batch_df.write.mode("append").parquet(landing_dir)
        load_new_parquet(spark, landing_dir, table).awaitTermination()
    load_new_parquet(spark, landing_dir, table).awaitTermination()
    return read_current(spark, table)


def load_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width feed into typed columns."""
    lines_df = read_lines(
        spark, deliver(read_staged_files(spark, data_dir, "fixed_width"))
    )
    return with_staged_path(parse_fixed_width(lines_df, FIXED_WIDTH_SPANS))


def load_wine_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wine files with schema inference and return each stored column's type, non-null count and sum."""
    landing_dir = deliver(read_staged_files(spark, data_dir, "wine"))
    wines_df = load_csv_inferred(
        spark,
        landing_dir,
        get_output_table_name(spark, "wines_inferred"),
        separator=";",
    )
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit("integer" if data_type == "bigint" else data_type).alias(
                "inferred_type"
            ),
            count(as_column(name)).alias("filled_count"),
            F.sum(
                (lit(None) if data_type == "string" else as_column(name)).cast("double")
            ).alias("total"),
        )
        for position, (name, data_type) in enumerate(wines_df.dtypes, start=1)
    ]
    return wines_df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def stage_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged files to a directory and list them with their sizes, checksums and URLs."""
    root_dir = new_shared_path(spark, "file_area")
    write_files(read_staged_files(spark, data_dir), root_dir)
    path = col("relative_path")
    top_folder = when(path.contains("/"), substring_index(path, "/", 1))
    return checksum_files(spark, root_dir).select(
        path, top_folder.alias("folder"), "size_bytes", "md5", "file_url"
    )
