"""Streaming jobs that consume the score log as evaluation runs write to it.

Each micro-batch is aggregated independently and merged into a table. There is no streaming state
or watermark, so late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    rate_columns,
    sum_columns,
)
from cellsieve.operators.cleaning import get_labelled_scores, clean_score_log
from cellsieve.streaming.job import StreamJob
from cellsieve.streaming.tables import UpsertTable, merge_by


class RunningMetricsJob(StreamJob):
    """Maintains confusion matrix counts, accuracy, specificity and sensitivity for each run."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = UpsertTable(
            spark,
            f"{output_dir}/runs",
            ", ".join(
                f"{name} bigint"
                for name in ("run_id", "row_count", "failed", *CONFUSION_CELLS)
            ),
            merge_by(["run_id"], F.sum),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        by_run = get_labelled_scores(batch_df).groupBy("run_id")
        counts_df = by_run.agg(
            *confusion_counts(), F.expr("count_if(failed) AS failed")
        )
        self._table.add(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "*", *rate_columns("accuracy", "specificity", "sensitivity")
        )


class LatestScoresJob(StreamJob):
    """Maintains the latest score per model and evaluation row by ``scored_at``, not arrival time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "model_version string, row_id bigint, score_id bigint, scored_at timestamp, "
            "prob_unsafe double, prediction int, failed boolean, attempts bigint"
        )
        self._table = UpsertTable(spark, f"{output_dir}/scores", schema, self._latest)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = (
            clean_score_log(batch_df)
            .where("row_id IS NOT NULL")
            .withColumn("attempts", F.lit(1))
        )
        self._table.add(
            scores_df.drop("run_id", "target", "elapsed_s", "seconds"), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _latest(scores_df: DataFrame) -> DataFrame:
        result_cols = ("prob_unsafe", "prediction", "failed")
        merged_df = scores_df.groupBy("model_version", "row_id").agg(
            F.max(F.struct("scored_at", "score_id", *result_cols)).alias("latest"),
            *sum_columns("attempts"),
        )
        latest_cols = [
            f"latest.{name}" for name in ("score_id", "scored_at", *result_cols)
        ]
        return merged_df.select("model_version", "row_id", *latest_cols, "attempts")


class FailureWindowsJob(StreamJob):
    """Tracks each model's failure rate and mean latency per row over sliding windows.

    The table stores one row per model and slide interval. These are rolled up into sliding windows
    on read, so each log row is aggregated once rather than once per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        slide_minutes: int = 15,
        slides_per_window: int = 4,
    ):
        super().__init__(spark, output_dir)
        self._step = f"{slide_minutes} minutes"
        self._length = f"{slide_minutes * slides_per_window} minutes"
        schema = "model_version string, start timestamp, row_count bigint, failed bigint, seconds double"
        merge_func = merge_by(["model_version", "start"], F.sum)
        self._table = UpsertTable(spark, f"{output_dir}/steps", schema, merge_func)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = clean_score_log(batch_df).withColumn(
            "step", F.window("scored_at", self._step)
        )
        columns = ["step.start", "1 AS row_count", "int(failed) AS failed", "seconds"]
        self._table.add(scores_df.selectExpr("model_version", *columns), batch_id)

    def read(self) -> DataFrame:
        window = F.window("start", self._length, self._step)
        by_window = self._table.read().groupBy("model_version", window)
        return by_window.agg(*sum_columns("row_count", "failed", "seconds")).selectExpr(
            "model_version",
            "window.start AS window_start",
            "row_count",
            "failed",
            "failed / row_count AS failure_share",
            "1000 * seconds / row_count AS mean_ms",
        )
