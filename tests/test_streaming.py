"""Streaming results do not depend on arrival order, batch boundaries or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cellsieve.models.base import NULL_TEXT_ERROR
from cellsieve.models.mean_embedding import MISSING_EMBEDDING_ERROR
from cellsieve.models.store import load_model
from cellsieve.plans import streams_sql, training_sql
from cellsieve.sources.tables import SCHEMAS, stream_folder, stream_table
from cellsieve.sources.training_csv import stream_csv_paths
from cellsieve.streaming.cells import FindingsJob, HourlyVerdictsJob
from cellsieve.streaming.score_log import (
    FailureWindowsJob,
    LatestScoresJob,
    RunningMetricsJob,
)
from cellsieve.streaming.training import (
    TrainingFolderJob,
    TrainingTableJob,
    WordCountsJob,
)
from tests.awkward import HEADER, START, build_edge_case_rows, write_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        (TrainingTableJob, "training_files", streams_sql.STREAM_INGEST_TRAINING_CSV),
        (WordCountsJob, "training_rows", streams_sql.STREAM_UPDATE_WORD_COUNTS),
        (FindingsJob, "dataset_cells", streams_sql.STREAM_SCORE_CELLS),
        (HourlyVerdictsJob, "dataset_cells", streams_sql.STREAM_HOURLY_UNSAFE_RATE),
        (RunningMetricsJob, "score_log", streams_sql.STREAM_RUNNING_METRICS),
        (LatestScoresJob, "score_log", streams_sql.STREAM_LATEST_SCORES),
        (FailureWindowsJob, "score_log", streams_sql.STREAM_FAILURE_WINDOWS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_with_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job_class, table, sql
):
    model_args = [load_model(spark, awkward_dir)] if table == "dataset_cells" else []
    rows = build_edge_case_rows()[table]
    random.Random(3).shuffle(rows)

    class CrashBeforeCommitJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise InterruptedError

    def run_job(job_type):
        stream_df = stream_folder(spark, str(tmp_path / "in"), table)
        return job_type(spark, str(tmp_path / "out"), *model_args).catch_up(stream_df)

    write_table(tmp_path / "in" / "0.parquet", table, rows[0::3])
    run_job(job_class)
    write_table(tmp_path / "in" / "1.parquet", table, rows[1::3])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_job(CrashBeforeCommitJob)
    write_table(tmp_path / "in" / "2.parquet", table, rows[2::3])
    assert_matches_sql(run_job(job_class), sql, awkward_dir)
    assert_matches_sql(run_job(job_class), sql, awkward_dir)


def test_late_file_does_not_overwrite_newer_records(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = TrainingFolderJob(spark, str(tmp_path / "out"))
    input_dir.mkdir()
    (input_dir / "empty_1.csv").touch()
    assert job.catch_up(stream_csv_paths(spark, str(input_dir))).isEmpty()
    (input_dir / "marked_10.csv").write_text(f"{HEADER}\n1,newer,1\n2,broken\n")
    job.catch_up(stream_csv_paths(spark, str(input_dir)))
    (input_dir / "sent [late] {a%20b}*_9.csv").write_text(
        f"{HEADER}\n1,older,0\n2,only,0\n"
    )
    result_df = job.catch_up(stream_csv_paths(spark, str(input_dir)))
    assert_same_rows(result_df, [(1, "newer", 1, 10), (2, "only", 0, 9)])
    rejected_df = job.quarantine().drop("file_stamp")
    assert_same_rows(rejected_df, [(10, "marked_10.csv", 2, "bad_fields", "2,broken")])


def test_failed_cells_are_recorded_once(spark, awkward_dir, tmp_path):
    job = FindingsJob(spark, str(tmp_path), load_model(spark, awkward_dir))
    job.catch_up(stream_table(spark, awkward_dir, "dataset_cells"))
    failures = job.failures().toPandas()
    assert (
        set(failures.error) == {NULL_TEXT_ERROR, MISSING_EMBEDDING_ERROR}
        and failures.cell_id.is_unique
    )


def create_cells_df(spark, read_at_by_id):
    rows = [
        (cell_id, 1, 1, "c", "hello", read_at)
        for cell_id, read_at in read_at_by_id.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["dataset_cells"])


def test_findings_deduplicate_late_and_null_timestamp_cells(
    spark, awkward_dir, tmp_path
):
    job = FindingsJob(spark, str(tmp_path), load_model(spark, awkward_dir), threshold=0)
    initial = {1: START, 2: None}
    years_later = START + timedelta(days=4000)
    for batch_id, cells in enumerate(
        [initial, *({10 + i: years_later} for i in range(8)), initial]
    ):
        job.process(create_cells_df(spark, cells), batch_id)
    assert sorted(row.cell_id for row in job.read().collect()) == [1, 2, *range(10, 18)]
    assert len({path.rsplit("/", 1)[0] for path in job.read().inputFiles()}) == 3


def test_batch_reads_and_recomputes_only_affected_hours(spark, awkward_dir, tmp_path):
    job = HourlyVerdictsJob(spark, str(tmp_path), load_model(spark, awkward_dir))
    updates, original_add = [], job._hours.add
    job._hours.add = lambda df, batch_id: (
        updates.append(df),
        original_add(df, batch_id),
    )
    midnight = START.replace(hour=0, minute=0)
    for day in range(7):
        cells = {
            24 * day + h: midnight + timedelta(days=day, hours=h) for h in range(24)
        }
        job.process(create_cells_df(spark, cells), day)
    late_ts = midnight + timedelta(hours=5)
    new_ts = midnight + timedelta(days=7)
    job.process(create_cells_df(spark, {5: late_ts, 500: late_ts, 501: new_ts}), 7)

    assert sorted(row[:2] for row in collect_rows(updates[-1])) == [
        (late_ts, 2),
        (new_ts, 1),
    ]
    read_partitions = {path.split("/")[-2] for path in updates[-1].inputFiles()}
    written_partitions = {
        path.name for path in tmp_path.glob("ledger/batch-*7/*/day=*")
    }
    assert (
        read_partitions
        == written_partitions
        == {f"day={late_ts:%F}", f"day={new_ts:%F}"}
    )
    assert job.read().selectExpr("count(*)", "sum(cells)").first() == (169, 170)


def test_model_from_streamed_counts_matches_batch_parameters(
    spark, awkward_dir, tmp_path
):
    job = WordCountsJob(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "training_rows"))
    assert_matches_sql(
        job.model().parameters(), training_sql.NAIVE_BAYES_PARAMETERS, awkward_dir
    )
