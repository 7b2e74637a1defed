import os
from pathlib import Path

import pytest

from adloom import scratch
from adloom.session import build_session
from adloom.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behaviour."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    return Warehouse.open(spark)


@pytest.fixture
def leftovers(monkeypatch):
    """Return a function listing the test's staging and intermediate directories that still exist."""
    created_paths = []
    original_scratch_path = scratch.scratch_path

    def scratch_path_spy(*args):
        created_paths.append(original_scratch_path(*args))
        return created_paths[-1]

    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    return lambda: [
        path for path in created_paths if Path(path.removeprefix("file:")).exists()
    ]
