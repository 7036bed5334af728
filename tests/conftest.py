import os
import tempfile

import pytest

from panewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="panewise-tests", shuffle_partitions=4,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-ckpt-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root
