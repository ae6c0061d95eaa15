"""DataFrame utilities shared by the LLM operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from emberline.llm.texts import slice_text_column
from emberline.session import (
    materialize,
    configure_text_processing,
    setting,
    unique_name,
)


def release_memory() -> None:
    """Release a worker's unused memory to the operating system.

    Workers are reused across tasks, and both Arrow and the C allocator retain freed memory. Without this call, the
    peak memory usage of different operators accumulates.
    """
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def checkpoint_to_storage(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, directory)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in batches of about ``max_bytes``. Texts are never split."""
    configure_text_processing(docs.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[batch_slice])
                for batch_slice in slice_text_column(batch, max_bytes)
            )
            release_memory()

    # The UDF is deterministic. Marking it otherwise stops Spark from duplicating the call in each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without collecting a group into one task. Keys must not be null.

    Also grouping by a hash of the keys forces a shuffle between the aggregation and the join. Adaptive query execution
    only splits a skewed key when both sides of the join read directly from a shuffle.
    """
    hash_col = unique_name("hash")
    aggregated_df = (
        df.groupBy(*keys, xxhash64(*keys).alias(hash_col))
        .agg(*aggregates)
        .drop(hash_col)
    )
    return df.join(aggregated_df, list(keys))


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest key hash, prefiltering to about twice that many before sorting."""
    total_rows = df.count() if total_rows is None else total_rows
    uniform_hash = xxhash64(*key_cols) / 2.0**64 + 0.5
    return (
        df.filter(uniform_hash <= (2 * max_rows + 100) / max(total_rows, 1))
        .orderBy(uniform_hash, *key_cols)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a sample of at most ``max_rows`` labelled documents.

    Labels other than 0 and 1 are ignored, and multiple labels for the same id are averaged. Documents that share an id
    are deduplicated by keeping the lexicographically smallest text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")),
        ["doc_id"],
        max_rows,
    )
    labelled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
