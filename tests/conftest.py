from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from martwright import Warehouse, build_session
from martwright.sinks.files import FileStore
from tests.awkward import EdgeCaseTables, as_arrow, write_tables

JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    "-Xmn768m",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop spawns a process for every local file it writes.
    *["-Djdk.lang.Process.launchMechanism=vfork"] * (sys.platform == "linux"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Python workers inherit the JVM's working directory. Start it outside the repository so they
    # cannot import this package, which may also be missing on real executors.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return EdgeCaseTables(seed=0).all()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Provide a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: spark.createDataFrame(
        as_arrow(list(rows), schema), schema
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stopping(monkeypatch):
    """Provide a context manager that injects and expects a crash just before or after a labelled load is published."""

    @contextmanager
    def crash_on_publish(label: str, after: bool = False) -> Iterator[None]:
        original_write = FileStore.write

        def write_or_crash(files: FileStore, path: str, text: str = "") -> None:
            should_crash = "/_published/" in path and label in path.rpartition("/")[2]
            if after or not should_crash:
                original_write(files, path, text)
            if should_crash:
                raise SimulatedCrash("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileStore, "write", write_or_crash)
            yield

    return crash_on_publish


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Simulate executor loss: once called, drop all cached blocks and shuffle outputs before every write."""
    spark_env = spark.sparkContext._jsc.sc().env()

    def with_executor_loss(original_write):
        def wrapper(*args, **kwargs):
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return original_write(*args, **kwargs)

        return wrapper

    def patch_writers():
        for method in ("parquet", "csv"):
            monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_executor_loss(getattr(DataFrameWriter, method)),
            )

    return patch_writers
