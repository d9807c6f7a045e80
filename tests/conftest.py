import os
import tempfile

import pytest

from cairn.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cairn-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        app_name="cairn-tests",
        extra={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.cairn.output.dir": f"{scratch}/output",
            "spark.driver.memory": "6g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cairn-case-")
