import math
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellsieve.functions.targets import lenient_integer
from cellsieve.jobs.evaluate import evaluate_databases, load_test_table
from cellsieve.plans.evaluation import evaluate_sqlite_table
from cellsieve.sources.sqlite import read_database_files, read_labelled_table
from tests.awkward import NOTES
from tests.comparing import assert_same_rows
from tests.helpers import read_table_rows
from tests.worked import write_example_tables


def write_file(path, rows) -> str:
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute('CREATE TABLE "odd ""name""" (label, note)')
        conn.executemany('INSERT INTO "odd ""name""" VALUES (?, ?)', rows)
    return str(path)


def test_mixed_type_rows_are_read_exactly_once(spark, tmp_path):
    path = write_file(
        tmp_path / "a b.db", [("text", 1), (7, 1.9), (b"\xff", "x"), (None, None)]
    )
    name = 'odd "name"'
    assert_same_rows(
        load_test_table(spark, name, path),
        [
            (1, name, "text", "1"),
            (2, name, "7", "1"),
            (3, name, "�", "0"),
            (4, name, None, None),
        ],
    )


def test_lenient_integer_matches_sqlite_cast(spark, tmp_path):
    path = write_file(tmp_path / "notes.db", [(note, note) for note in NOTES * 50])
    df = read_labelled_table(spark, path, 'odd "name"')
    matching_df = df.where(lenient_integer(F.col("label")).eqNullSafe(F.col("note")))
    assert matching_df.count() == len(NOTES) * 50


def test_empty_table_returns_no_rows_and_missing_file_raises(spark, tmp_path):
    assert read_labelled_table(
        spark, write_file(tmp_path / "empty.db", []), 'odd "name"'
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="nowhere.db"):
        read_labelled_table(spark, str(tmp_path / "nowhere.db"), "any")


def build_database_bytes(path, script: str) -> bytes:
    with closing(sqlite3.connect(path)) as conn:
        conn.executescript(script)
    return path.read_bytes()


def test_databases_are_evaluated_or_reported_unreadable(spark, tmp_path, caplog):
    rows = "(1, 1.9, 'BAD'), (2, 'x', 'good'), (3, '1', 'lost'), (4, 0, 12), (5, NULL, 'bad')"
    valid_db = build_database_bytes(
        tmp_path / "good.db",
        f"""PRAGMA encoding = 'UTF-16be'; PRAGMA journal_mode = WAL;
        CREATE TABLE Test_Model (k PRIMARY KEY, NOTE, Label) WITHOUT ROWID;
        INSERT INTO test_model VALUES {rows}""",
    )
    edge_case_dbs = [
        build_database_bytes(
            tmp_path / "empty.db", "CREATE TABLE test_model (label, note)"
        ),
        build_database_bytes(tmp_path / "narrow.db", "CREATE TABLE test_model (label)"),
        build_database_bytes(
            tmp_path / "view.db", "CREATE VIEW test_model AS SELECT 1 label, 1 note"
        ),
    ]
    # Deliberately corrupted for the test.
    corrupt_dbs = [
        None,
        b"",
        b"text",
        valid_db[:-1],
        valid_db[:4096],
        valid_db[:4096] + b"\xff" * 4096,
    ]
    files = [
        (i, "same.db", content)
        for i, content in enumerate([valid_db, *edge_case_dbs, *corrupt_dbs])
    ]
    result_df = evaluate_sqlite_table(
        spark, write_example_tables(tmp_path, test_databases=files)
    )
    high_prob = 1 / (1 + math.exp(-1))
    assert_same_rows(
        result_df,
        [
            (
                0,
                "ok",
                4,
                1,
                1,
                1,
                1,
                1,
                0.5,
                3.5 / 4,
                13 / 4,
                0.5,
                1 - high_prob,
                high_prob,
            ),
            (1, "ok", *[0] * 6, *[None] * 6),
            *((i, "unreadable", *[None] * 12) for i in range(2, len(files))),
        ],
    )
    assert "Database 2 is unreadable: no such column: note" in caplog.text


def test_database_blobs_match_direct_sqlite_reads(spark, small_dir, tmp_path):
    stats_query = """SELECT count(*), avg(min(length(label), 512)) FROM test_model
               WHERE label IS NOT NULL AND note IS NOT NULL"""
    expected = []
    for file in read_table_rows(small_dir, "test_databases"):
        (path := tmp_path / f"{file['db_id']}.db").write_bytes(file["content"] or b"")
        try:
            with closing(sqlite3.connect(path)) as conn:
                expected.append(
                    (file["db_id"], "ok", *conn.execute(stats_query).fetchone())
                )
        except sqlite3.Error:
            expected.append((file["db_id"], "unreadable", None, None))
    columns = ["db_id", "status", "dataset_size", "mean_final_length"]
    assert_same_rows(evaluate_sqlite_table(spark, small_dir).select(columns), expected)


def test_evaluation_does_not_modify_input_directory(spark, awkward_dir, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    original_bytes = Path(write_file(input_dir / "a.db", [("hello", 1)])).read_bytes()
    files_df = read_database_files(spark, str(input_dir))
    (row,) = evaluate_databases(
        files_df, awkward_dir, str(tmp_path), 'odd "name"'
    ).collect()
    assert (
        row.test_set.endswith("/a.db") and row.dataset_size == 1 and row.load_time > 0
    )
    assert [path.read_bytes() for path in input_dir.iterdir()] == [original_bytes]
