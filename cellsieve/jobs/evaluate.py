"""Evaluation job: score labelled tables with a saved model and write its metrics.

Each run adds a timestamped snapshot to ``<results>/<version>/evaluations`` with these outputs:

``records``
    one JSON record per test set with all metrics, summary statistics and prorated timings
``report``, ``target_distribution``
    data quality checks, text lengths, predictions and probabilities, with warnings
``confusion``, ``histogram``, ``roc``, ``precision_recall``
    data for the four charts
``databases``
    for SQLite inputs, each file's name and read error, if any
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MAIN_TEST_SET, MODEL_VERSION, SEED, THRESHOLD
from cellsieve.models.base import Model
from cellsieve.models.store import load_model
from cellsieve.operators import binning, cleaning, curves, metrics, profiling
from cellsieve.operators.sampling import sample_rows
from cellsieve.operators.scoring import score_test_rows
from cellsieve.sources.snapshots import new_snapshot, publish_snapshot, format_utc_now
from cellsieve.sources.sqlite import read_labelled_table, unpack_databases
from cellsieve.sources.tables import read_source
from cellsieve.workspace import materialize, run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

#: Source table location: an SQLite file path, JDBC options, or None to read directly from Spark.
Database = str | Mapping[str, str] | None

MAX_LOGGED_ROWS = 20
LOGGED_METRICS = (
    "test_set",
    "dataset_size",
    "accuracy",
    "f1_weighted",
    "f1_unsafe",
    "roc_auc",
)
WARNING_MESSAGES = {
    "dropped_rows": "lose rows to a null text or note",
    "classes": "hold fewer than two classes, which makes accuracy meaningless",
    "stray_targets": "have targets other than 0 and 1",
    "failed": "have rows that could not be scored",
}


@dataclass(frozen=True)
class EvaluationResult:
    """A run's output folder, the metric records read back from it, and the scored rows."""

    folder: str
    records: DataFrame
    scored: DataFrame


def evaluate_table(
    spark: SparkSession,
    source: str,
    models_dir: str,
    results_dir: str,
    version: str = MODEL_VERSION,
    threshold: float = THRESHOLD,
    *,
    test_set: str | None = None,
    sample_size: int | None = None,
    seed: int = SEED,
    charts: bool = True,
    database: Database = None,
) -> EvaluationResult:
    """Evaluate a saved model on a table with ``label`` and ``note`` columns.

    ``test_set`` filters to one test set. ``sample_size`` randomly samples that many complete rows.
    """
    model = load_model(spark, models_dir, version)
    start_time = time.monotonic()
    test_df = load_test_table(spark, source, database)
    if test_set is not None:
        test_df = test_df.where(F.col("test_set") == test_set)
    if sample_size is not None:
        test_df = sample_rows(
            test_df.where(cleaning.IS_COMPLETE), ["row_id"], sample_size, seed
        )
    load_seconds = time.monotonic() - start_time
    return evaluate(
        test_df, model, results_dir, version, threshold, charts, load_seconds
    )


def evaluate_databases(
    databases_df: DataFrame,
    models_dir: str,
    results_dir: str,
    table: str = MAIN_TEST_SET,
    version: str = MODEL_VERSION,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Evaluate ``table`` in each SQLite file (name, content) as a test set named after the file.

    Returns each file's ``test_set`` and ``error``, plus its metrics if it has complete rows. To
    evaluate a folder, pass the result of :func:`cellsieve.sources.sqlite.read_database_files`.
    """
    spark = databases_df.sparkSession
    model = load_model(spark, models_dir, version)
    start_time = time.monotonic()
    file_status_df, test_df = unpack_databases(databases_df, table)
    load_seconds = time.monotonic() - start_time
    for name, error in file_status_df.where("error IS NOT NULL").take(MAX_LOGGED_ROWS):
        log.warning("Database %s is unreadable: %s", name, error)
    extra_tables = {"databases": file_status_df}
    result = evaluate(
        test_df,
        model,
        results_dir,
        version,
        threshold,
        True,
        load_seconds,
        extra_tables,
    )
    return file_status_df.join(result.records, "test_set", "left")


def load_test_table(
    spark: SparkSession, source: str, database: Database = None
) -> DataFrame:
    """Read an evaluation table by name or path and normalize it to the test_rows schema."""
    name = source.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    if isinstance(database, str):
        return cleaning.normalize_test_rows(
            read_labelled_table(spark, database, source), name
        )
    return cleaning.normalize_test_rows(read_source(spark, source, database), name)


def evaluate(
    test_df: DataFrame,
    model: Model,
    results_dir: str,
    version: str = MODEL_VERSION,
    threshold: float = THRESHOLD,
    charts: bool = True,
    load_seconds: float = 0.0,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> EvaluationResult:
    """Score the rows once, aggregate by test set and by tied score, and write the derived results.

    ``load_seconds`` is the time spent preparing the input. A table that needs no unpacking or
    sampling is read lazily during scoring, so its read time counts as inference time.
    """
    spark, keys = test_df.sparkSession, ["test_set"]
    predictions_df = score_test_rows(test_df, model, threshold)
    start_time = time.monotonic()
    staged_df = stage_to_parquet(predictions_df)
    inference_seconds = time.monotonic() - start_time
    scored_df = staged_df.where("target IS NOT NULL")

    def build_summary() -> tuple[DataFrame, int]:
        summary_df = materialize(_summarize_test_sets(staged_df))
        return summary_df, summary_df.agg(F.sum("row_count")).first()[0] or 0

    def build_ranking() -> tuple[DataFrame, curves.Ranking]:
        ties_df = curves.aggregate_ties(scored_df, keys)
        return ties_df, curves.rank_ties(ties_df, keys).materialized()

    (summary_df, num_rows), (ties_df, ranking) = run_concurrently(
        spark, [build_summary, build_ranking]
    )
    log.info(
        "Loaded in %.2f s; %s scored %d rows in %.2f s",
        load_seconds,
        version,
        num_rows,
        inference_seconds,
    )
    counts_df = summary_df.where("row_count > 0").drop("amounts")
    report_df = profiling.build_run_report(summary_df)
    row_fraction = F.col("dataset_size") / max(num_rows, 1)
    records_df = _records(counts_df, ranking).withColumns(
        {
            "model_version": F.lit(version),
            "timestamp": F.lit(format_utc_now()),
            "threshold": F.lit(float(threshold)),
            "load_time": row_fraction * load_seconds,
            "inference_time": row_fraction * inference_seconds,
            "time_per_row": F.lit(inference_seconds / max(num_rows, 1)),
            "rows_per_second": F.lit(num_rows / inference_seconds),
        }
    )

    builders: dict[str, Callable[[], DataFrame]] = {
        "report": lambda: report_df,
        "target_distribution": partial(
            profiling.class_distribution, ties_df, keys, "target", "tied"
        ),
        **{name: partial(df.select, "*") for name, df in (extra_tables or {}).items()},
    }
    if charts:
        build_histogram = partial(
            binning.probability_histogram, threshold=threshold, weight="tied"
        )
        builders |= {
            "confusion": partial(metrics.confusion_cells, counts_df, keys),
            "histogram": partial(build_histogram, ties_df, keys),
            "roc": ranking.roc_curve,
            "precision_recall": ranking.precision_recall_curve,
        }
    with new_snapshot(spark, f"{results_dir}/{version}/evaluations") as folder:

        def write_table(name: str) -> None:
            builders[name]().write.parquet(f"{folder}/{name}")

        write_records = partial(
            records_df.write.json, f"{folder}/records", ignoreNullFields=False
        )
        run_concurrently(
            spark, [write_records, *(partial(write_table, name) for name in builders)]
        )
    saved_df = spark.read.schema(records_df.schema).json(f"{folder}/records")
    _log_warnings(spark.read.schema(report_df.schema).parquet(f"{folder}/report"))
    _log_summary(folder, saved_df)
    return EvaluationResult(folder, saved_df, scored_df)


def write_run_report(
    test_df: DataFrame,
    model: Model,
    results_dir: str,
    version: str = MODEL_VERSION,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Write a report-only snapshot to ``<results>/<version>/reports`` and read it back."""
    grouped = score_test_rows(test_df, model, threshold).groupBy("test_set")
    report_df = profiling.build_run_report(grouped.agg(profiling.report_amounts_agg()))
    saved_df = publish_snapshot(report_df, f"{results_dir}/{version}/reports")
    _log_warnings(saved_df)
    return saved_df


def _summarize_test_sets(predictions_df: DataFrame) -> DataFrame:
    """Aggregate each test set's confusion counts, statistics and report values in one pass."""
    summary_df = metrics.count_outcomes(
        predictions_df,
        ["test_set"],
        F.expr("count(target) AS complete"),
        F.expr("count_if(failed) AS failed"),
        F.expr("count_if(truncated) AS truncated"),
        F.expr("avg(original_length) AS mean_original_length"),
        F.expr("avg(final_length) AS mean_final_length"),
        *profiling.probability_stat_aggs(),
        profiling.report_amounts_agg(),
    )
    return summary_df.withColumn("row_count", F.col("complete")).drop("complete")


def _records(counts_df: DataFrame, ranking: curves.Ranking) -> DataFrame:
    """Build one row of metrics per test set."""
    metrics_df = metrics.with_confusion_matrix(metrics.with_metrics(counts_df))
    return (
        metrics.with_class_report(metrics_df)
        .join(ranking.roc_auc().select(*ranking.keys, "roc_auc"), ranking.keys)
        .withColumnRenamed("row_count", "dataset_size")
    )


def _log_warnings(report_df: DataFrame) -> None:
    """Log one warning per issue type; the full report lists every affected test set."""
    issues = report_df.where("severity != 'info'").groupBy("item")
    for item, num_sets, example_set in issues.agg(
        F.count("*"), F.min("test_set")
    ).collect():
        log.warning(
            "%d test sets, such as %r, %s",
            num_sets,
            example_set,
            WARNING_MESSAGES[item],
        )


def _log_summary(folder: str, records_df: DataFrame) -> None:
    """Log the largest classes and the metrics of the largest test sets."""
    if not log.isEnabledFor(logging.INFO):
        return
    distribution_df = records_df.sparkSession.read.parquet(
        f"{folder}/target_distribution"
    )
    for row in distribution_df.orderBy(F.desc("row_count")).take(MAX_LOGGED_ROWS):
        log.info("%s: target %d (%s) has %d rows, %.1f%%", *row)
    for row in (
        records_df.select(*LOGGED_METRICS)
        .orderBy(F.desc("dataset_size"))
        .take(MAX_LOGGED_ROWS)
    ):
        log.info("%s", row.asDict())
    log.info("All results are in %s", folder)
