import os

import pytest

from tonelex.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, driver_memory="6g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]
