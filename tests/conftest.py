import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from gatehouse.operators.skew import MIN_SKEWED_KEY_ROWS_SETTING
from gatehouse.session import build_session, configure_session
from gatehouse.store.tables import StoredTable
from gatehouse.store.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session with a non-UTC time zone and a skewed-key threshold of only a few rows."""
    session = configure_session(spark.newSession())
    session.conf.set(MIN_SKEWED_KEY_ROWS_SETTING, "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def with_stops(monkeypatch) -> Callable:
    """Return a runner that injects one failure after each table is written and retries the job until it succeeds."""
    original_write = StoredTable._write
    injected_failures = set()

    def write_then_fail(table, df, mode, marker):
        previous_version = table.version()
        write_result = original_write(table, df, mode, marker)
        write_key = (table.folder.path, mode, marker and marker.source)
        if table.version() > previous_version and write_key not in injected_failures:
            injected_failures.add(write_key)
            raise InterruptedError("stopped on purpose")
        return write_result

    def run_with_retries(job: Callable):
        injected_failures.clear()
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_write", write_then_fail)
            while True:
                try:
                    result = job()
                except (InterruptedError, StreamingQueryException) as error:
                    assert "stopped on purpose" in str(error)
                else:
                    assert injected_failures
                    return result

    return run_with_retries
