import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from forumlake.session import build_session

    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
