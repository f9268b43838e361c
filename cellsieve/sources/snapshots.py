"""Atomic table writes that never overwrite or delete data.

Each write goes to a new numbered subdirectory (a snapshot) and adds a commit marker on completion.
Readers only see committed snapshots, so an interrupted job has no visible effect and is safe to
rerun. A full-refresh table is read from its latest snapshot, and an incremental table from the
chain of snapshots listed in the latest commit marker.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellsieve.sources import files

COMMIT_MARKER = "_COMPLETE"
SNAPSHOT_NAME_PATTERN = re.compile(r"(\d{8})-\d{8}_\d{6}-[0-9a-f]{8}")


def format_utc_now() -> str:
    """Return the current UTC time formatted like 20250131_235959."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}"


@contextmanager
def new_snapshot(
    spark: SparkSession, table_path: str, parent_chain: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a new snapshot path under ``table_path`` and commit it if the block succeeds.

    ``parent_chain`` is the result of :func:`get_snapshot_chain` that the new snapshot extends.
    """
    version = (
        max(
            (int(match[1]) for match in _list_snapshot_names(spark, table_path)),
            default=0,
        )
        + 1
    )
    snapshot_path = (
        f"{table_path}/{version:08d}-{format_utc_now()}-{uuid.uuid4().hex[:8]}"
    )
    yield snapshot_path
    parent_names = "\n".join(path.rpartition("/")[2] for path in parent_chain)
    files.write_bytes(
        spark, f"{snapshot_path}/{COMMIT_MARKER}.new", parent_names.encode()
    )
    files.rename(
        spark,
        f"{snapshot_path}/{COMMIT_MARKER}.new",
        f"{snapshot_path}/{COMMIT_MARKER}",
    )


def iter_snapshots(spark: SparkSession, table_path: str) -> Iterator[str]:
    """Yield the paths of a table's committed snapshots, newest first."""
    for match in reversed(_list_snapshot_names(spark, table_path)):
        if files.exists(spark, f"{table_path}/{match[0]}/{COMMIT_MARKER}"):
            yield f"{table_path}/{match[0]}"


def get_latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Return the path of the latest committed snapshot, or None if there is none."""
    return next(iter_snapshots(spark, table_path), None)


def get_snapshot_chain(spark: SparkSession, table_path: str) -> list[str]:
    """Return the latest snapshot preceded by its parent chain, reading only the latest marker."""
    latest_path = get_latest_snapshot(spark, table_path)
    if latest_path is None:
        return []
    parent_names = (
        files.read_bytes(spark, f"{latest_path}/{COMMIT_MARKER}").decode().split()
    )
    return [*(f"{table_path}/{name}" for name in parent_names), latest_path]


def publish_snapshot(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return a DataFrame that reads from it."""
    with new_snapshot(df.sparkSession, table_path) as snapshot_path:
        df.write.parquet(snapshot_path)
    return df.sparkSession.read.schema(df.schema).parquet(snapshot_path)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest committed snapshot of a table."""
    snapshot_path = get_latest_snapshot(spark, table_path)
    if snapshot_path is None:
        raise FileNotFoundError(f"Nothing has been written to {table_path}")
    return spark.read.parquet(snapshot_path)


def _list_snapshot_names(spark: SparkSession, table_path: str) -> list[re.Match]:
    return list(
        filter(
            None,
            map(
                SNAPSHOT_NAME_PATTERN.fullmatch, files.list_directory(spark, table_path)
            ),
        )
    )
