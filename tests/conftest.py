from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from emberline.session import get_session
from emberline.sources.tables import create_unique_database
from tests.roughen import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, whose runtime is dominated by buffer allocation and plan formatting.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(small_data, folder)
    return folder


@pytest.fixture
def remote_folder(spark: SparkSession, tmp_path: Path) -> Iterator[str]:
    """Yield the ViewFS URI of an empty folder. Only Hadoop can resolve this URI."""
    mount_table = uuid.uuid4().hex
    conf_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(conf_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(conf_key)


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_unique_database(spark, "test")


@pytest.fixture
def table(database: str) -> str:
    return f"{database}.subject"


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each written or checkpointed DataFrame, as the result's plan shows only a scan."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, eager: original_checkpoint(record_plan(df), eager),
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    return plans
