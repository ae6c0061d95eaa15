"""Read directory trees into DataFrames of files, and write such DataFrames back to directory trees.

Spark's ``binaryFile`` source skips empty and hidden files, and holds the entire listing in one process. Listings must
be complete, so this module traverses the tree and reads the files in Spark tasks instead.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from emberline import storage
from emberline.functions.columns import as_column
from emberline.session import materialize, ship_library

_BYTES_PER_TASK = 128 * 2**20
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 * 2**10
_BATCH_BYTES = 32 * 2**20
_LISTING_SCHEMA = pa.schema({"relative_path": pa.string(), "size_bytes": pa.int64()})
_PATH_ESCAPES = {
    "%2F": "/",
    r"\*": "%2A",
    r"(?<![^/.])_": "%5F",
    r"(?i)(?<![^/])\.|\.(?=(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$)": "%2E",
}


def list_files(
    spark: SparkSession, folder: str, entries_per_task: int = 10_000
) -> DataFrame:
    """List the ``relative_path`` and ``size_bytes`` of all files under ``folder``, in partitions of similar byte size.

    A task stops recursing once it has listed ``entries_per_task`` entries. Any directories it has not visited,
    regardless of depth, are redistributed across tasks in the next iteration.
    """
    ship_library(spark)
    folder, parallelism = (
        storage.qualify_path(folder),
        spark.sparkContext.defaultParallelism,
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage.resolve_filesystem(folder)
        entry_count = 0
        for batch in batches:
            dir_queue = batch["relative_path"].to_pylist()
            for index, path in enumerate(dir_queue):
                if index >= len(batch) and entry_count >= entries_per_task:
                    # A null size marks a directory that has not been listed yet.
                    yield pa.record_batch(
                        [dir_queue[index:], [None] * (len(dir_queue) - index)],
                        schema=_LISTING_SCHEMA,
                    )
                    break
                entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{path}"))
                entry_count += len(entries)
                dir_queue += [
                    e.path.removeprefix(f"{root}/")
                    for e in entries
                    if e.type == fs.FileType.Directory
                ]
                files = [
                    entry
                    for entry in entries
                    if entry.is_file and not storage.is_temp_file(entry.base_name)
                ]
                paths = [entry.path.removeprefix(f"{root}/") for entry in files]
                yield pa.record_batch(
                    [paths, [entry.size for entry in files]], schema=_LISTING_SCHEMA
                )

    pending_dirs = spark.range(1, numPartitions=1).selectExpr("'' AS relative_path")
    listings, pending_count, total_cost = [], 1, 0
    while pending_count:
        entries = materialize(
            pending_dirs.mapInArrow(
                list_directories, "relative_path string, size_bytes bigint"
            )
        )
        size = col("size_bytes")
        pending_count, added_cost = entries.agg(
            count_if(size.isNull()), F.sum(size + _FILE_OPEN_COST_BYTES)
        ).first()
        total_cost += added_cost or 0
        listings.append(entries.filter(size.isNotNull()))
        pending_dirs = entries.filter(size.isNull()).repartition(
            max(parallelism, pending_count // entries_per_task), "relative_path"
        )
    return reduce(DataFrame.union, listings).repartition(
        max(parallelism, total_cost // _BYTES_PER_TASK), "relative_path"
    )


def _map_files(
    spark: SparkSession,
    folder: str,
    output_col: str,
    data_type: str,
    read_fn: Callable[[BinaryIO], Any],
) -> DataFrame:
    """Return the file listing with ``file_url`` and ``output_col``, which ``read_fn`` computes from each open file."""
    folder, base_url = storage.qualify_path(folder), storage.to_url(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage.resolve_filesystem(folder)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row in batch.to_pylist():
                with filesystem.open_input_stream(
                    f"{root}/{row['relative_path']}", compression=None
                ) as file:
                    buffer.append(
                        {
                            **row,
                            "file_url": f"{base_url}/{quote(row['relative_path'])}",
                            output_col: read_fn(file),
                        }
                    )
                buffered_bytes += row["size_bytes"]
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    schema = f"relative_path string, size_bytes bigint, file_url string, {output_col} {data_type}"
    return list_files(spark, folder).mapInArrow(read_partition, schema)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``relative_path``, ``size_bytes``, ``file_url`` and binary ``content`` for every file."""
    return _map_files(spark, folder, "content", "binary", lambda file: file.read())


def checksum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``relative_path``, ``size_bytes``, ``file_url`` and ``md5``. Files are streamed and may be any size."""
    return _map_files(
        spark,
        folder,
        "md5",
        "string",
        lambda file: hashlib.file_digest(file, "md5").hexdigest(),
    )


def write_files(
    files: DataFrame,
    folder: str,
    *,
    compress: bool = False,
    order_by: str | None = None,
) -> None:
    """Write each row's ``content`` to its ``relative_path`` under ``folder``, optionally gzipped with a ``.gz`` suffix.

    With ``order_by``, a file may span multiple rows, which are streamed to it in that order. Each file is written
    atomically, and task retries are idempotent.
    """
    ship_library(files.sparkSession)
    folder = storage.qualify_path(folder)
    storage.make_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = storage.resolve_filesystem(folder)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, chunks in groupby(rows, itemgetter(0)):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain path inside the folder")
            if compress:
                storage.write_atomic(
                    filesystem,
                    f"{root}/{path}.gz",
                    (gzip.compress(chunk, 1, mtime=0) for _, chunk in chunks),
                )
            else:
                storage.write_atomic(
                    filesystem, f"{root}/{path}", (chunk for _, chunk in chunks)
                )
        yield from ()

    if order_by:
        files = files.repartition("relative_path").sortWithinPartitions(
            "relative_path", order_by
        )
    contents = files.select("relative_path", col("content").cast("binary"))
    contents.mapInArrow(write_partition, "relative_path string").write.format(
        "noop"
    ).mode("append").save()


def escape_path(path: Column | str) -> Column:
    """Escape a path so Spark's readers do not treat it as a hidden file, a compressed file or a glob pattern."""
    escaped = url_encode(as_column(path))
    for pattern, replacement in _PATH_ESCAPES.items():
        escaped = regexp_replace(escaped, pattern, replacement)
    return escaped


def unescape_path(path: Column | str) -> Column:
    """Reverse ``escape_path``, also removing the ``.gz`` suffix of a file that was written compressed."""
    return url_decode(regexp_replace(as_column(path), r"\.gz$", ""))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded micro-batches without skipping old files.

    By default, Spark ignores files more than a week older than the newest one. Raising that limit means it has to
    track every path it has seen.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def relative_input_path(folder: str) -> Column:
    """Return each row's input file path relative to ``folder``. Requires a Spark file source scan of that folder."""
    folder_url = urlsplit(storage.to_url(folder))
    root = unquote(folder_url.netloc + folder_url.path) + "/"
    file_url = col("_metadata.file_path")
    # Decode only when needed: URL decoding costs more than reading the row, and most paths contain no escapes.
    path = when(
        file_url.contains("%"), url_decode(replace(file_url, lit("+"), lit("%2B")))
    ).otherwise(file_url)
    return substr(path, instr(path, root) + len(root))
