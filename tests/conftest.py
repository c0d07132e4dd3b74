import os
import tempfile

import pytest

from commentpulse.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "commentpulse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="commentpulse-tests-"))
    yield s
    s.stop()
