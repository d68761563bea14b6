"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskflow.operators import ranking
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import TrackingStore
from riskflow.queries.inputs import Project
from riskflow.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskflow-tests", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def project(spark, data_root) -> Project:
    """Return a dataset large enough to train models and validate random sampling."""
    return Project(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, data_root, tmp_path_factory) -> Project:
    """Return the smallest dataset with edge-case rows added to each table."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_root / "sf0.001", data_dir)
    return Project(spark, str(data_dir))


@pytest.fixture
def run(spark, tmp_path) -> RunFolder:
    return RunFolder(spark, str(tmp_path / "runs"), "first")


@pytest.fixture
def tracking(spark, tmp_path) -> TrackingStore:
    return TrackingStore(spark, str(tmp_path / "tracking"))


@pytest.fixture
def short_ranges(monkeypatch) -> None:
    """Force the large-input code path on small inputs: many ranges, with groups spanning them."""
    monkeypatch.setattr(ranking, "MIN_ROWS_PER_RANGE", 3)
    monkeypatch.setattr(ranking, "NEIGHBOUR_BLOCK_ROWS", 4)
