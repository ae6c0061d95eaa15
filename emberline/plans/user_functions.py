"""Jobs that demonstrate each kind of user-defined function (UDF) the library supports."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col

from emberline import storage
from emberline.functions import user_code
from emberline.functions.numeric import finite_or_null
from emberline.operators.quantiles import with_group_median
from emberline.operators.table_functions import (
    GroupFunction,
    apply_table_function,
    apply_to_groups,
    register_table_function,
)
from emberline.session import checkpoint_dataframe, new_shared_path, spread
from emberline.sources.parquet import read_table

WORD_COUNT_SCHEMA = "word string, word_count bigint"
_NOTICE_SOURCE = f"file://{Path(__file__).parent}/examples/notice.py"


def greet(name: str | None) -> str:
    return f"Hello {name}!"


def reverse_all(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: text[::-1], na_action="ignore")


def udf_row_batch_and_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a scalar UDF, a pandas UDF and a SQL function, and call all three by name in one query."""
    user_code.register_scalar_udf(spark, "greet", greet, "string")
    user_code.register_pandas_udf(spark, "reverse_all", reverse_all, "string")
    user_code.register_sql_function(
        spark, "doubled", {"number": "bigint"}, "try_multiply(number, 2)"
    )
    return read_table(spark, data_dir, "bank_contacts").select(
        "contact_id",
        call_function("greet", "job").alias("greeting"),
        call_function("reverse_all", "job").alias("reversed_job"),
        call_function("doubled", "duration").alias("doubled"),
    )


def udf_shipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and apply a UDF from a source file twice, overwriting the file it depends on between runs."""
    df = read_table(spark, data_dir, "shop_members").select("email")
    dependency_path = f"{new_shared_path(spark, 'side_files')}/notice.txt"
    for column, content in {
        "first_run": b"edition one",
        "second_run": b"edition two",
    }.items():
        storage.write_bytes(dependency_path, content)
        notice_udf = user_code.load_udf_from_file(
            spark, _NOTICE_SOURCE, "with_notice", "string", [dependency_path]
        )
        df = checkpoint_dataframe(df.withColumn(column, notice_udf("email")))
    return df


class WordCount:
    """UDTF that emits word counts for each input text and the total word count on termination."""

    def __init__(self) -> None:
        self.seen = 0

    def eval(self, text: str | None) -> Iterable[tuple[str, int]]:
        counts = Counter((text or "").split())
        self.seen += counts.total()
        return counts.items()

    def terminate(self) -> Iterator[tuple[str, int]]:
        yield "partition_total", self.seen


def udtf_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per document and a total row per source.

    Also registers the UDTF so that SQL can call ``word_count('any text')``.
    """
    register_table_function(spark, "word_count", WordCount, WORD_COUNT_SCHEMA)
    documents = spread(
        read_table(spark, data_dir, "documents").select("source", "doc_id", "text")
    )
    merge_aggs = {"word_count": F.sum("word_count")}
    return apply_table_function(
        documents,
        WordCount,
        ["text"],
        WORD_COUNT_SCHEMA,
        partition_by=["source"],
        keep=["doc_id"],
        merge=merge_aggs,
    ).drop("closing")


def compare_with_median(group: pa.Table) -> pa.Table:
    """Append the group size, median amount and an above-median flag to one customer's payments."""
    amounts = group["tx_amount"].to_numpy()
    finite_mask = np.isfinite(amounts)
    median = np.median(amounts[finite_mask]) if finite_mask.any() else np.nan
    return (
        group.append_column("group_size", pa.array(np.full(len(group), len(group))))
        .append_column(
            "group_median", pa.array(np.full(len(group), median), from_pandas=True)
        )
        .append_column("above_median", pa.array(amounts > median, mask=~finite_mask))
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").select(
        "transaction_id", "customer_id", "tx_amount"
    )


def udtf_whole_group(
    spark: SparkSession,
    data_dir: str,
    function: GroupFunction = compare_with_median,
    added_columns_ddl: str = "group_size bigint, group_median double, above_median boolean",
    group_by: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Apply a grouped-map function to payments. By default, compare each payment with its customer's median."""
    payments = _read_payments(spark, data_dir)
    return apply_to_groups(
        payments, group_by, function, f"{payments.schema.toDDL()}, {added_columns_ddl}"
    )


def card_amounts_against_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment with its customer's exact median, distributing even skewed customers across the cluster."""
    with_median_df = with_group_median(
        _read_payments(spark, data_dir), "tx_amount", ["customer_id"]
    )
    return with_median_df.withColumn(
        "above_median", finite_or_null("tx_amount") > col("group_median")
    )
