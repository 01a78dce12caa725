import os
from pathlib import Path

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import LARGE_INPUT_CONF, Shop, settings, write_inputs
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def shop(tmp_path):
    return Shop(tmp_path)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield
