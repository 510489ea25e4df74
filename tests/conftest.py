import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.plan_log import PlanLog
from tests.support import LARGE_SCALE_CONF, settings, write_tables
from wellstead.runtime import build_session


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_folder):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            # Far from UTC and once skipped a day, so it exposes any session time zone dependency.
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def plan_log(spark, event_folder) -> PlanLog:
    return PlanLog(spark, event_folder)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield
