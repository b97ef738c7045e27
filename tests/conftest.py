import os
from pathlib import Path

import pytest

from blotter.learning.corpus import build_corpus
from blotter.schema import INCIDENT_KEY
from blotter.session import start_session
from blotter.sources.tables import read_incidents
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_tables.write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("bare"))
    awkward_tables.write_minimal_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    awkward_tables.write_empty_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def corpus(spark, tiny_dir):
    return build_corpus(read_incidents(spark, tiny_dir), INCIDENT_KEY)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
