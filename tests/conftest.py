"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyarrow import fs as arrow_fs

from loadcrest.runtime import paths, shared
from loadcrest.runtime.session import build_session
from loadcrest.sources import text_pieces
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny plans once each, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample_data", "awkward_data"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def empty_shared_folder(spark, tmp_path_factory, monkeypatch) -> Path:
    """Redirect intermediate tables to a per-test folder. Checkpoints stay in the session's checkpoint directory."""
    shared.shared_folder(spark)
    folder = tmp_path_factory.mktemp("working")
    monkeypatch.setattr(shared, "shared_folder", lambda _: str(folder))
    return folder


@pytest.fixture
def object_store(monkeypatch) -> None:
    """Simulate an object store: tasks use a non-local file system, so SQLite cannot open files directly."""
    bucket = arrow_fs.SubTreeFileSystem("/", arrow_fs.LocalFileSystem())
    monkeypatch.setattr(
        paths, "open_in_task", lambda uri: (bucket, uri.partition(":")[2].lstrip("/"))
    )


@pytest.fixture
def small_pieces(monkeypatch) -> None:
    """Force text files to be read in splits of a few bytes."""
    monkeypatch.setattr(text_pieces, "_MOST_PIECE_BYTES", 40)
