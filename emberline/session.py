"""SparkSession helpers and the shared directory where jobs store intermediate results."""

from __future__ import annotations

import io
import posixpath
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emberline import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName("emberline").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or posixpath.normpath(urlparse(configured_dir).path).lstrip("./")
        not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return context.getCheckpointDir()


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{unique_name(label)}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, so later actions see the same rows even after executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Unlike ``checkpoint_dataframe``, this gives Spark accurate size statistics and allows column pruning.
    """
    folder = folder or new_shared_path(df.sparkSession, "result")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use every core. Larger scans are returned without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If overlapping blocks set the same value, only the first restores it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the same catalog and config, overridden by ``settings``. The original is unaffected."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_path = f"{new_shared_path(spark, package_dir.name)}.zip"
        storage.write_bytes(archive_path, buffer.getvalue())
        context.addPyFile(storage.to_url(archive_path))
        _shipped_app_ids.add(context.applicationId)


def configure_text_processing(spark: SparkSession) -> None:
    """Distribute the library and lower the Arrow batch size, unless the session already sets one.

    Batches of whole documents reach Spark's default size limit and are held both off-heap and in the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "8m")
