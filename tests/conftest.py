import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellsieve.operators.skew import BROADCAST_SETTING
from cellsieve.session import build_session
from cellsieve.sources.tables import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            # Retry each failed task once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use UTC+05:45 to check that results are in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {
        name: [] for name in SCHEMAS.keys() - {"vocab_tokens", "model_versions"}
    }
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcasting to exercise the shuffle code paths."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
