import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from ridetime.session import local_session

    # Tests keep the session's checkpoint folder when one is configured, else use a scratch one.
    s = local_session(4, checkpoint_dir=tempfile.mkdtemp(prefix="ridetime-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
