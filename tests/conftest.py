import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from trialworks.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(master="local[4]", shuffle_partitions=4, driver_memory="4g",
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def smallest():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows next to the scale folders")
    return path
