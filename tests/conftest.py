import os
import tempfile

import pytest

from basketry.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session("basketry-tests", 8, tempfile.mkdtemp(prefix="basketry-ckpt-"))


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
