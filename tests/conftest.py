import os
from pathlib import Path

import pytest

from tests.builders import write_table
from tests.messy import generate_messy_tables
from trackside.schemas import INPUT_TABLES
from trackside.session import build_session
from trackside.sinks.tables import Table
from trackside.sinks.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results do not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def system_dir(data_root) -> str:
    """Return the directory of the dataset that covers one complete rail system."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    for name, rows in generate_messy_tables(seed=1).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def crash_once(monkeypatch):
    """Inject a failure into one future write to the named table, before or ``after`` it commits."""
    original_write = Table._write

    def inject_failure(table_name: str, after: bool = False, skip: int = 0) -> None:
        countdown = iter(range(skip, -1, -1))

        def failing_write(table: Table, *args, **options) -> None:
            should_fail = (
                table.path.endswith(f"/{table_name}") and next(countdown, None) == 0
            )
            if after or not should_fail:
                original_write(table, *args, **options)
            if should_fail:
                raise InterruptedError("crash made up for the test")

        monkeypatch.setattr(Table, "_write", failing_write)

    return inject_failure
