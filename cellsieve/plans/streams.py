"""Run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from cellsieve.models.store import load_model
from cellsieve.sources.tables import stream_table
from cellsieve.streaming.cells import FindingsJob, HourlyVerdictsJob
from cellsieve.streaming.score_log import (
    FailureWindowsJob,
    LatestScoresJob,
    RunningMetricsJob,
)
from cellsieve.streaming.training import TrainingTableJob, WordCountsJob
from cellsieve.workspace import new_temp_path


def stream_ingest_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive, keeping the latest valid record for each id."""
    job = TrainingTableJob(spark, new_temp_path(spark, "training-table"))
    return job.catch_up(stream_table(spark, data_dir, "training_files"))


def stream_update_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-class naive Bayes word counts from labelled rows."""
    job = WordCountsJob(spark, new_temp_path(spark, "word-counts"))
    return job.catch_up(stream_table(spark, data_dir, "training_rows"))


def stream_score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming cells and emit each unsafe cell exactly once."""
    job = FindingsJob(
        spark, new_temp_path(spark, "findings"), load_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "dataset_cells"))


def stream_hourly_unsafe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly percentage of unsafe cells, handling late and duplicate records."""
    job = HourlyVerdictsJob(
        spark, new_temp_path(spark, "hourly"), load_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "dataset_cells"))


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain confusion counts and summary metrics for in-progress runs."""
    job = RunningMetricsJob(spark, new_temp_path(spark, "running-metrics"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest score per model and evaluation row; late data never overwrites newer data."""
    job = LatestScoresJob(spark, new_temp_path(spark, "latest-scores"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-model failures and mean latency over one-hour windows with a 15-minute slide."""
    job = FailureWindowsJob(spark, new_temp_path(spark, "failure-windows"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))
