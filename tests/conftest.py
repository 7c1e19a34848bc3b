import os
import tempfile

import pytest

from amrscope.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="amrscope-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="amrscope-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="amrscope-test-")
