import os
import tempfile

import pytest

from rangekit.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "4g"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        # Local runs have no cluster folder; checkpoints go to a fresh scratch folder.
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="rangekit-ckpt-")
    session = build_session(master="local[4]", app_name="rangekit-tests", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
