import os
import tempfile

import pytest

from vidpulse.session import build_session

LANDED_TABLES = ["topic_messages", "playlist_pages", "video_pages", "stored_videos",
                 "export_lines", "playlists"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="vidpulse-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": work, "spark.driver.memory": "6g",
               "spark.sql.streaming.schemaInference": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables_dir("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vidpulse-case-", dir="/tmp")
