from __future__ import annotations

import os
from pathlib import Path

import pytest

from barflow.session import build_session, default_settings
from barflow.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.builders import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # Use a zone far from UTC, with daylight saving, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch_dir(tmp_path, monkeypatch) -> Path:
    """Redirect the test's scratch tables to a fresh temporary directory."""
    scratch_path = tmp_path / "scratch"
    monkeypatch.setattr(
        "barflow.scratch.ensure_checkpoint_dir", lambda spark: str(scratch_path)
    )
    return scratch_path


@pytest.fixture
def as_if_large(spark):
    with default_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    write_tables(spark, input_dir)
    return str(input_dir)
