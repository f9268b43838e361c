"""Read labelled tables directly from SQLite files, without a JDBC driver."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import get_parallelism, stage_to_parquet

ROWS_PER_FETCH = 10_000
FILE_SIGNATURE = b"SQLite format 3\0"
TYPED_COLUMNS = "CAST(label AS TEXT), CAST(note AS INTEGER)"


def read_labelled_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read row_id, label and note in parallel, partitioned by rowid range.

    The file must be on a file system mounted on all executors. It is opened read-only.
    """
    if not Path(path).is_file():
        raise FileNotFoundError(f"Database not found: {path}")
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    quoted_table = _quote_identifier(table)
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        min_id, max_id = (
            conn.execute(f"SELECT {agg_func}(rowid) FROM {quoted_table}").fetchone()[0]
            or 0
            for agg_func in ("min", "max")
        )
    num_tasks = get_parallelism(spark)
    query = f"SELECT rowid, {TYPED_COLUMNS} FROM {quoted_table}"
    row_type = pa.struct(
        {"row_id": pa.int64(), "label": pa.string(), "note": pa.int64()}
    )

    def read_range(task_id: int) -> Iterator[pa.RecordBatch]:
        start, stop = (
            min_id + (max_id - min_id + 1) * i // num_tasks
            for i in (task_id, task_id + 1)
        )
        with closing(sqlite3.connect(uri, uri=True)) as task_conn:
            task_conn.text_factory = _decode_text
            cursor = task_conn.execute(
                f"{query} WHERE rowid BETWEEN ? AND ?", (start, stop - 1)
            )
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                yield from read_range(task_id)

    task_ids_df = spark.range(num_tasks, numPartitions=num_tasks)
    return task_ids_df.mapInArrow(
        read_ranges, "row_id bigint, label string, note bigint"
    )


def read_database_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory of files as (name, content) rows. Each file is limited to 2 GB."""
    return (
        spark.read.format("binaryFile").load(path).selectExpr("path AS name", "content")
    )


def unpack_databases(
    databases_df: DataFrame, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``table`` from each SQLite file in a (name, content) DataFrame without modifying it.

    Returns a status DataFrame with ``test_set`` (the file name) and ``error`` for each file, and
    the rows of all readable files in the test_rows schema. Rows are rebalanced because file sizes
    are skewed.
    """
    row_type = pa.struct(
        {"label": pa.string(), "note": pa.int64(), "error": pa.string()}
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(
            name: str, rows: list[tuple], is_status_row: bool
        ) -> pa.RecordBatch:
            data_cols = pa.array(rows, row_type).flatten()
            constant_cols = [
                pa.repeat(value, len(rows)) for value in (name, is_status_row)
            ]
            return pa.record_batch(
                data_cols + constant_cols, [*row_type.names, "test_set", "is_outcome"]
            )

        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                error_message = None
                try:
                    for rows in _fetch_from_content(content.as_py(), table):
                        yield to_record_batch(name, rows, False)
                except sqlite3.Error as error:
                    error_message = str(error)
                yield to_record_batch(name, [(None, None, error_message)], True)

    schema = (
        "label string, note bigint, error string, test_set string, is_outcome boolean"
    )
    unpacked_df = databases_df.selectExpr("string(name)", "content").mapInArrow(
        unpack, schema
    )
    rebalanced_df = unpacked_df.hint("rebalance")
    unpacked_df = stage_to_parquet(
        rebalanced_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    status_df = unpacked_df.where("is_outcome").select("test_set", "error")
    unreadable_df = status_df.where("error IS NOT NULL").select("test_set")
    valid_df = lookup_join(
        unpacked_df.where("NOT is_outcome"), unreadable_df, ["test_set"], "anti"
    )
    return status_df, valid_df.selectExpr("row_id", "test_set", "label", "string(note)")


def _fetch_from_content(content: bytes | None, table: str) -> Iterator[list[tuple]]:
    """Yield batches of (label, note, None), raising ``sqlite3.Error`` if the file is invalid."""
    if not content or not content.startswith(FILE_SIGNATURE):
        raise sqlite3.DatabaseError(
            "file is not a database" if content else "file has no content"
        )
    page_size = int.from_bytes(content[16:18], "little") * 256
    if not page_size or len(content) % page_size:
        raise sqlite3.DatabaseError("file is cut short")
    with closing(sqlite3.connect(":memory:")) as conn:
        # In-memory databases do not support write-ahead logging, so disable WAL mode in the header.
        conn.deserialize(b"".join([content[:18], b"\1\1", memoryview(content)[20:]]))
        conn.text_factory = _decode_text
        if (
            check_result := conn.execute("PRAGMA quick_check(1)").fetchone()[0]
        ) != "ok":
            raise sqlite3.DatabaseError(check_result)
        exists_query = "SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ? COLLATE NOCASE"
        if not conn.execute(exists_query, [table]).fetchone():
            raise sqlite3.OperationalError(f"no such table: {table}")
        cursor = conn.execute(
            f"SELECT {TYPED_COLUMNS}, NULL FROM {_quote_identifier(table)}"
        )
        while rows := cursor.fetchmany(ROWS_PER_FETCH):
            yield rows


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _decode_text(raw: bytes) -> str:
    return raw.decode(errors="replace")
