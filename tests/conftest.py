import os
import tempfile

import pytest

from ecoledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ecoledger-test-ckpt-")
    warehouse = tempfile.mkdtemp(prefix="ecoledger-test-wh-")
    session = build_session("local[4]", app_name="ecoledger-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt, "spark.sql.warehouse.dir": warehouse})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
