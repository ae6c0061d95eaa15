"""Run corpus stages sequentially, with checkpoints that let an interrupted run resume.

Each stage attempt writes to a new directory. A manifest, written only once the output is complete, records that
directory and the input it was built from. Partial output is therefore never read, and nothing has to be deleted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline import storage
from emberline.llm.frames import checkpoint_to_storage
from emberline.session import unique_name
from emberline.sources.parquet import read_table

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run ``stages`` on the ``documents`` table in ``data_dir``, passing each stage's checkpointed output to the next.

    A stage is skipped if ``work_dir`` contains its manifest, ``<name>.json``, for the same input directory. Once a
    stage runs, all downstream stages run too. Manifests track paths rather than contents, so use a new ``work_dir``
    when the tables or the stages change. Each manifest also records the stage's ``rows`` and ``seconds``.
    """
    docs = read_table(spark, data_dir, "documents")
    input_dir = storage.qualify_path(data_dir)
    work_dir = storage.qualify_path(work_dir)
    for name, stage in stages:
        manifest_path = f"{work_dir}/{name}.json"
        if not (manifest := _read_valid_manifest(input_dir, manifest_path)):
            start_time = time.monotonic()
            output_dir = f"{work_dir}/{unique_name(name)}"
            result = checkpoint_to_storage(stage(spark, docs, data_dir), output_dir)
            manifest = {
                "source": input_dir,
                "folder": output_dir,
                "rows": result.count(),
                "schema": result.schema.jsonValue(),
            }
            storage.write_json(
                manifest_path,
                {**manifest, "seconds": round(time.monotonic() - start_time, 1)},
            )
        input_dir = manifest["folder"]
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            input_dir
        )
        log.info("%s gave %d rows in %s", name, manifest["rows"], input_dir)
    return docs


def _read_valid_manifest(input_dir: str, manifest_path: str) -> dict[str, Any] | None:
    manifest = (
        storage.read_json(manifest_path) if storage.exists(manifest_path) else None
    )
    return (
        manifest
        if manifest
        and manifest["source"] == input_dir
        and storage.exists(manifest["folder"])
        else None
    )
