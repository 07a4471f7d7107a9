import os
import tempfile

import pytest

from keelson.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "keelson-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="keelson-test-")


@pytest.fixture
def stop_words(spark):
    # A small English and French stop list for hand-computed cases.
    rows = [("the", "english"), ("a", "english"), ("of", "english"), ("son", "french"), ("le", "french"), ("de", "french"), ("a", "french")]
    return spark.createDataFrame(rows, "word string, lang string")
