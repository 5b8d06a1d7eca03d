import os
from pathlib import Path

import pytest

from tests import odd_rows
from tests.builders import write_tables
from tillcast.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillcast-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset large enough for the models to learn the mealtime peaks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        order_lines=odd_rows.order_lines(),
        order_files=odd_rows.order_files(),
        hourly_history=odd_rows.hourly_history(),
        score_requests=odd_rows.score_requests(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    return write_tables(
        base_dir, order_lines=[], order_files=[], hourly_history=[], score_requests=[]
    )
