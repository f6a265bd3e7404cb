"""Shared pytest fixtures."""

import pytest

from tests import awkward_tables
from tests.support import get_data_dir
from veragauge.session import build_session
from veragauge.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with AQE partition coalescing disabled so groups span multiple tasks."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case input tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize tests over the smallest sample dataset and the edge-case dataset."""
    return get_data_dir("sf0.001") if request.param == "sample" else awkward_dir
