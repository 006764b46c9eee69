import os

import pytest

from claimframes.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="claimframes-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]
