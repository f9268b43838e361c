"""End-to-end CLI tests, from CSV ingestion to scoring. The SQL injection strings are synthetic."""

import pytest

from cellsieve.cli import MODEL_KINDS, main
from cellsieve.sources.snapshots import read_latest
from tests.awkward import HEADER

LABELLED_ROWS = [
    (f"hello {i}", 0) if i % 2 else (f"'; select * from {i} --", 1) for i in range(60)
]


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    csv_lines = (f"{i},{text},{note}" for i, (text, note) in enumerate(LABELLED_ROWS))
    (input_dir / "marked.csv").write_text("\n".join([HEADER, *csv_lines]))
    return input_dir


def test_train_evaluate_score_and_inspect_end_to_end(
    spark, inbox, awkward_dir, tmp_path, capsys
):
    model_args = ("--models", tmp_path / "models", "--version", "v3")
    assert (
        run("train", inbox, *model_args, "--iterations", 7, "--hashed-features", 512)
        == 0
    )

    spark.createDataFrame(LABELLED_ROWS, ["label", "note"]).createOrReplaceTempView(
        "labelled"
    )
    assert (
        run(
            "evaluate",
            "labelled",
            *model_args,
            "--results",
            tmp_path,
            "--sample-size",
            25,
        )
        == 0
    )
    record = spark.read.json(f"{tmp_path}/v3/evaluations/*/records").first()
    assert (record.test_set, record.dataset_size, record.accuracy) == (
        "labelled",
        25,
        1.0,
    )

    cells_path = f"{awkward_dir}/dataset_cells.parquet"
    assert run("score", cells_path, *model_args, "--output", tmp_path / "scores") == 0
    assert (
        not read_latest(spark, f"{tmp_path}/scores/v3")
        .where("prediction = 1")
        .isEmpty()
    )

    assert run("inspect", *model_args) == 0
    stdout = " ".join(capsys.readouterr().out.split())
    assert "TextClassifier" in stdout and "max_iterations -> 7" in stdout
    assert (
        "vocab_size | 512" in stdout
        and "tokens | [select, *, from, users, ;]" in stdout
    )


@pytest.mark.parametrize("kind", MODEL_KINDS[1:])
def test_train_supports_each_model_kind(spark, inbox, awkward_dir, tmp_path, kind):
    model_args = ("--models", tmp_path, "--base-models", awkward_dir)
    assert run("train", inbox, *model_args, "--kind", kind) == 0
    assert [path.read_text() for path in tmp_path.glob("v1.0/*/kind")] == [kind]


def test_ingestion_and_reporting_commands(spark, inbox, awkward_dir, tmp_path, capsys):
    assert run("ingest", inbox, "--output", tmp_path / "table") == 0
    assert run("watch", "training-table", inbox, "--output", tmp_path / "watched") == 0
    assert capsys.readouterr().out.count("only showing top 20 rows") == 2
    assert (
        run(
            "history", f"{awkward_dir}/score_log.parquet", "--output", tmp_path / "runs"
        )
        == 0
    )
    assert (
        run("query", "null_drop_report", awkward_dir, "--output", tmp_path / "nulls")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 7


def test_missing_model_exits_with_error_message(spark, tmp_path, caplog):
    assert run("evaluate", "anything", "--models", tmp_path) == 1
    assert f"Model v1.0 not found in {tmp_path}" in caplog.text


def test_missing_table_exits_with_error_message(spark, awkward_dir, caplog):
    assert run("evaluate", "no_such_table", "--models", awkward_dir) == 1
    assert "`no_such_table` cannot be found" in caplog.text
