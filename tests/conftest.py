import os
import tempfile

import pytest

from ledgerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerlake-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
