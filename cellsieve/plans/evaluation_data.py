"""Queries that load and validate the evaluation tables before scoring."""

from pyspark.sql import DataFrame, SparkSession

from cellsieve.defaults import SAMPLE_SIZE
from cellsieve.jobs.evaluate import load_test_table
from cellsieve.operators import cleaning, profiling, sampling
from cellsieve.sources.tables import read_table, get_table_path


def load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete evaluation rows, casting the loosely typed ``note`` to an integer."""
    complete_rows = cleaning.filter_complete_test_rows(
        load_test_table(spark, get_table_path(data_dir, "test_rows"))
    )
    return complete_rows.select("row_id", "test_set", "label", "target")


def truncate_test_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate evaluation texts to the model input limit, reporting original and final lengths."""
    truncated = cleaning.with_truncated_text(_read_complete_rows(spark, data_dir))
    return truncated.select(
        "row_id", "text", "original_length", "final_length", "truncated"
    )


def sample_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 5,000 complete evaluation rows, in random order."""
    complete_rows = read_table(spark, data_dir, "test_rows").where(cleaning.IS_COMPLETE)
    sampled = cleaning.with_targets(
        sampling.sample_rows(complete_rows, ["row_id"], SAMPLE_SIZE)
    )
    return sampled.select("draw_no", "row_id", "test_set", "label", "target")


def null_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each test set because of a null text or note."""
    return profiling.count_null_drops(read_table(spark, data_dir, "test_rows"))


def note_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw ``note`` value is cast, to expose values silently coerced to safe."""
    return profiling.audit_note_casts(read_table(spark, data_dir, "test_rows"))


def target_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test sets that have targets other than 0 and 1, or fewer than two classes."""
    return profiling.check_target_domains(read_table(spark, data_dir, "test_rows"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each test set."""
    return profiling.class_distribution(
        _read_complete_rows(spark, data_dir), ["test_set"], "target"
    )


def text_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean text length before and after truncation, and the truncated count, per test set."""
    return profiling.summarise_text_lengths(read_table(spark, data_dir, "test_rows"))


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_complete_test_rows(read_table(spark, data_dir, "test_rows"))
