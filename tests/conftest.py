import os
from pathlib import Path

import pytest

from nextread.operators.groups import SLICE_ROWS_SETTING
from nextread.operators.joins import BROADCAST_BYTES_SETTING
from nextread.queries.dataset import Dataset
from nextread.sources.store import TableStore
from tests.awkward_tables import make_edge_case_tables
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with broadcast joins disabled, in which groups of a few dozen rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "25")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Path to a realistic sample dataset with a few thousand users."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def sample(spark, sample_folder):
    return Dataset(spark, sample_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
