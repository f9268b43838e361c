"""Queries that evaluate and inspect the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MAIN_TEST_SET, MODEL_VERSION, SAMPLE_SIZE
from cellsieve.functions.rates import CONFUSION_CELLS
from cellsieve.functions.text import truncate_text
from cellsieve.jobs import evaluate, inspection
from cellsieve.models.store import load_model, load_usable_heads
from cellsieve.operators import cleaning, scoring
from cellsieve.sources.tables import read_table, get_table_path
from cellsieve.workspace import new_temp_path


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on all test sets, also writing its records and chart data."""
    input_path = get_table_path(data_dir, "test_rows")
    output_dir = new_temp_path(spark, "results")
    return evaluate.evaluate_table(
        spark, input_path, data_dir, output_dir
    ).records.select(
        "test_set",
        "dataset_size",
        "failed",
        *CONFUSION_CELLS,
        "accuracy",
        "precision_weighted",
        "recall_weighted",
        "f1_weighted",
        "f1_macro",
        "f1_unsafe",
        "specificity",
        "sensitivity",
        "roc_auc",
    )


def evaluate_model_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick evaluation of the saved model on 5,000 random rows of the main test set."""
    evaluation = evaluate.evaluate_table(
        spark,
        get_table_path(data_dir, "test_rows"),
        data_dir,
        new_temp_path(spark, "results"),
        test_set=MAIN_TEST_SET,
        sample_size=SAMPLE_SIZE,
        charts=False,
    )
    # Aggregate the single record so that an empty sample still yields a row of zero counts.
    return evaluation.records.select(
        F.lit(MODEL_VERSION).alias("model_version"),
        *(
            F.expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
            for count_col in ("dataset_size", *CONFUSION_CELLS)
        ),
        *(F.max(metric).alias(metric) for metric in ("accuracy", "roc_auc")),
    )


def evaluate_sqlite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on each input SQLite file; unreadable files get null metrics."""
    files = read_table(spark, data_dir, "test_databases").withColumnRenamed(
        "db_id", "name"
    )
    count_cols = ("dataset_size", "failed", *CONFUSION_CELLS)
    return evaluate.evaluate_databases(
        files, data_dir, new_temp_path(spark, "results")
    ).selectExpr(
        "bigint(test_set) AS db_id",
        "nvl2(error, 'unreadable', 'ok') AS status",
        *(
            f"nvl2(error, NULL, coalesce({count_col}, 0)) AS {count_col}"
            for count_col in count_cols
        ),
        "accuracy",
        "roc_auc",
        "mean_final_length",
        "mean_prob",
        "min_prob",
        "max_prob",
    )


def evaluation_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the evaluation job's checks and summaries per test set, with severity levels."""
    test_rows = read_table(spark, data_dir, "test_rows")
    model = load_model(spark, data_dir)
    return evaluate.write_run_report(test_rows, model, new_temp_path(spark, "results"))


def inspect_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's status, size and output for an example string."""
    return inspection.inspect_models(spark, data_dir)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of usable models, count the test rows that one, both or neither get right."""
    complete_rows = cleaning.filter_complete_test_rows(
        read_table(spark, data_dir, "test_rows")
    )
    texts = complete_rows.where(cleaning.IS_BINARY).select(
        "row_id", "target", truncate_text("label").alias("text")
    )
    return scoring.compare_heads(texts, ["row_id"], load_usable_heads(spark, data_dir))


def truncation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score long evaluation texts with and without truncation to find predictions that change."""
    test_rows = read_table(spark, data_dir, "test_rows")
    return scoring.compare_truncated_and_full(test_rows, load_model(spark, data_dir))
