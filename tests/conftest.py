import os

import pytest

from frota.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_root):
    return os.path.join(data_root, "odd")
