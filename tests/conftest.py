import os
import tempfile
import time

import pytest

from ledgerlens.session import build_session

# Collected timestamps are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[8]", app_name="ledgerlens-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
