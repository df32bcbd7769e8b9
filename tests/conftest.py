import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from navlake.settings import BROADCAST_ROWS, GROUP_ROWS, MATRIX_ROWS
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("spark-warehouse"))
        )
        # Use neither UTC nor the market time zone, to expose dates that depend on this setting.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Path to a dataset of about 80 funds over six years."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Path to a dataset of about 800 funds, large enough to evaluate a fitted model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small dataset made mostly of edge cases."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def limits(spark):
    """Yield a function that lowers the row limits, so small inputs are split like large ones."""

    def set_limits(group_rows: int, matrix_rows: int = MATRIX_ROWS.default) -> None:
        spark.conf.set(GROUP_ROWS.key, group_rows)
        spark.conf.set(BROADCAST_ROWS.key, group_rows)
        spark.conf.set(MATRIX_ROWS.key, matrix_rows)

    yield set_limits
    for limit in (GROUP_ROWS, BROADCAST_ROWS, MATRIX_ROWS):
        spark.conf.unset(limit.key)
