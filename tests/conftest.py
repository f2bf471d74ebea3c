import os
import tempfile

import pytest

from tillwright.session import get_session


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the retail tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = get_session("tillwright-tests", master="local[4]", shuffle_partitions=8,
                          extra_conf={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwright-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="tillwright-test-")
