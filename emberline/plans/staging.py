"""Staging area helpers. The ``stage_files`` table has one row per uploaded text file, with one folder per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.session import new_shared_path, spread
from emberline.sources.delimited import CsvLayout, parse_csv
from emberline.sources.files import unescape_path, escape_path, write_files
from emberline.sources.lines import split_lines
from emberline.sources.parquet import read_table
from emberline.sources.rejects import filter_accepted_rows

# Schema of each CSV feed, with columns in file order.
PASSENGERS = CsvLayout(
    {
        "pclass": "int",
        "survived": "string",
        "name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "double",
        "parch": "double",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
        "boat": "string",
        "body": "int",
        "home_dest": "string",
    },
    null_token="?",
)
SPEND = CsvLayout(
    {
        "campaign": "string",
        "channel": "string",
        "spend_date": "date",
        "total_clicks": "decimal(38,0)",
        "total_cost": "decimal(38,0)",
        "ads_served": "decimal(38,0)",
    }
)
CARD = CsvLayout(
    {
        "transaction_id": "bigint",
        "tx_datetime": "timestamp_ntz",
        "customer_id": "bigint",
        "terminal_id": "bigint",
        "tx_amount": "double",
        "tx_time_seconds": "int",
        "tx_time_days": "int",
        "tx_fraud": "int",
        "tx_fraud_scenario": "int",
    },
    header=False,
)
CHURN = CsvLayout(
    {
        "RowNumber": "bigint",
        "CustomerId": "bigint",
        "Surname": "string",
        "CreditScore": "double",
        "Geography": "string",
        "Gender": "string",
        "Age": "int",
        "Tenure": "int",
        "Balance": "double",
        "NumOfProducts": "int",
        "HasCrCard": "int",
        "IsActiveMember": "int",
        "EstimatedSalary": "double",
        "Exited": "int",
    }
)
GEMS = CsvLayout(
    {
        "carat": "double",
        "cut": "string",
        "color": "string",
        "clarity": "string",
        "depth": "double",
        "table_pct": "double",
        "price": "bigint",
        "x": "double",
        "y": "double",
        "z": "double",
    }
)
WINE = CsvLayout(
    {
        "acid_level": "double",
        "sugar_left": "double",
        "salt_trace": "double",
        "free_sulfite_dose": "double",
        "tannin_index": "double",
        "alcohol": "double",
        "barrel_months": "double",
        "quality": "double",
    },
    separator=";",
)


def read_staged_files(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Return the ``relative_path`` and ``content`` of staged files, optionally filtered to one feed."""
    files = read_table(spark, data_dir, "stage_files").select(
        "relative_path", col("file_text").alias("content")
    )
    return spread(
        files.filter(col("relative_path").startswith(f"{feed}/")) if feed else files
    )


def read_staged_records(
    spark: SparkSession, data_dir: str, feed: str, layout: CsvLayout
) -> DataFrame:
    """Parse a CSV feed directly from the staging table and return its well-formed records."""
    lines = split_lines(
        read_staged_files(spark, data_dir, feed), skip_header=layout.header
    )
    return filter_accepted_rows(parse_csv(lines, layout)).drop("relative_path")


def deliver(
    files: DataFrame, landing_dir: str | None = None, *, compress: bool = False
) -> str:
    """Write files to a landing directory (a new one by default) and return its path.

    File paths are escaped so that Spark's readers accept them.
    """
    landing_dir = landing_dir or new_shared_path(files.sparkSession, "landing")
    write_files(
        files.withColumn("relative_path", escape_path("relative_path")),
        landing_dir,
        compress=compress,
    )
    return landing_dir


def with_staged_path(df: DataFrame) -> DataFrame:
    """Unescape each landed file's ``relative_path`` to restore its original staging path."""
    return df.withColumn("relative_path", unescape_path("relative_path"))
