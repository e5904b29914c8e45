"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import append_input_file
from tickloom.runtime import session_builder
from tickloom.sinks.files import FileStore
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource

# Test jobs are tiny, so the JVM's optimising JIT compiler would cost more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared session, using DST and a half-hour offset to expose time zone bugs."""
    session = (
        session_builder("tickloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_folder(spark, odd_rows, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        append_input_file(path, table, rows[::2])
        append_input_file(path, table, rows[1::2])
    return str(path)


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def inputs(spark, tmp_path) -> InputSource:
    """Return an input source with no files yet."""
    return InputSource(spark, str(tmp_path / "inputs"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), grain="month")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes a table's next write fail after its data files are written."""
    tables_to_fail = set()
    original_publish = FileStore.publish_text

    def publish_or_fail(store: FileStore, name: str, text: str) -> bool:
        table = store.folder.rsplit("/", 1)[-1]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise InterruptedError(f"stopped while writing {table}")
        return original_publish(store, name, text)

    monkeypatch.setattr(FileStore, "publish_text", publish_or_fail)
    return tables_to_fail.add
