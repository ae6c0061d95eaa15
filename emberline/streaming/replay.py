"""Replay a stored table through a streaming job as batches of files, for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberline.functions.randomness import random_integer
from emberline.session import new_shared_path
from emberline.sources.files import create_file_stream_reader


def split_into_batches(
    df: DataFrame, num_batches: int = 2, seed: int = 0
) -> Iterator[DataFrame]:
    """Randomly split all rows into ``num_batches`` batches, so that later batches contain late-arriving data."""
    assigned_batch = random_integer(df.columns, seed, "delivery", 1, num_batches)
    return (
        df.filter(assigned_batch == batch_id) for batch_id in range(1, num_batches + 1)
    )


class StreamInputFolder:
    """A new landing folder that receives rows as Parquet files and can be read as a stream."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = new_shared_path(spark, "inbox")

    def receive(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self.spark)
            .schema(self.schema)
            .parquet(self.folder)
        )

    def contents(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


def replay_as_stream(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
    session: SparkSession | None = None,
) -> None:
    """Write ``df`` in batches. After each batch, start the query and wait for it to process the new files and stop.

    The stream is opened in ``session``, which defaults to the session of ``df``.
    """
    input_folder = StreamInputFolder(session or df.sparkSession, df.schema)
    for batch_df in split_into_batches(df, num_batches):
        input_folder.receive(batch_df)
        start_query(input_folder.stream()).awaitTermination()
