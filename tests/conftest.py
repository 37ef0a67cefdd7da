import os
import tempfile

import pytest

from stewardry.session import build_session


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="stewardry-test-")
    session = build_session("local[*]", "stewardry-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
