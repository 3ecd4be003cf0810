from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import generate_edge_case_tables
from tests.support import DataFolder
from tickpulse.session import build_session

# Every Hypothesis example runs Spark jobs, so limit the example count and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Results must not depend on the session time zone, so use one with a half-hour offset and a
        # DST transition during the week covered by the test data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tickpulse-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("odd")).add(**generate_edge_case_tables())


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")
