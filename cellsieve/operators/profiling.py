"""Data quality checks and summary statistics for evaluation data and scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_CHARS
from cellsieve.functions.targets import class_name, lenient_integer, classify_note
from cellsieve.operators.cleaning import IS_COMPLETE, with_targets

# Run report metrics, as aggregate expressions over a test set. Dropped rows contain only nulls.
REPORT_ITEMS = {
    "dropped_rows": "count_if(target IS NULL)",
    "kept_rows": "count(target)",
    "classes": "count(DISTINCT target)",
    "stray_targets": "count_if(target NOT IN (0, 1))",
    "truncated": "count_if(truncated)",
    "mean_length": "avg(original_length)",
    "failed": "count_if(failed)",
    "true_unsafe": "count_if(target != 0)",
    "predicted_unsafe": "count_if(prediction = 1)",
    "correct": "count_if(prediction = target)",
    "mean_probability": "avg(prob_unsafe)",
    "std_probability": "IF(min(prob_unsafe) = max(prob_unsafe), 0D, stddev_pop(prob_unsafe))",
}
REPORT_SEVERITY = """CASE
    WHEN item = 'failed' AND amount > 0 THEN 'error'
    WHEN item IN ('dropped_rows', 'stray_targets') AND amount > 0 THEN 'warning'
    WHEN item = 'classes' AND amount < 2 THEN 'warning'
    ELSE 'info'
END"""


def count_null_drops(test_df: DataFrame) -> DataFrame:
    """Count the rows in each test set that evaluation drops because of a null label or note."""
    counts_df = test_df.groupBy("test_set").agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(label IS NULL) AS null_labels"),
        F.expr("count_if(note IS NULL) AS null_notes"),
        F.expr(f"count_if(NOT ({IS_COMPLETE})) AS dropped_rows"),
    )
    return counts_df.selectExpr(
        "*",
        "total_rows - dropped_rows AS kept_rows",
        "100D * dropped_rows / total_rows AS dropped_pct",
    )


def audit_note_casts(test_df: DataFrame) -> DataFrame:
    """Count complete rows per test set and raw ``note`` value, and show how each value is cast."""
    note_counts_df = test_df.where(IS_COMPLETE).groupBy("test_set", "note").count()
    return note_counts_df.select(
        "test_set",
        "note",
        lenient_integer(F.col("note")).alias("target"),
        classify_note(F.col("note")).alias("kind"),
        F.col("count").alias("row_count"),
    )


def check_target_domains(test_df: DataFrame) -> DataFrame:
    """List each test set's distinct targets; flag sets that are non-binary or have under two."""
    class_counts_df = with_targets(test_df).groupBy("test_set", "target").count()
    domains_df = class_counts_df.groupBy("test_set").agg(
        F.expr("sort_array(collect_list(target)) AS targets"),
        F.expr("count(target) AS class_count"),
        F.expr("sum(IF(target NOT IN (0, 1), count, 0)) AS stray_rows"),
    )
    return domains_df.selectExpr(
        "*",
        "targets != array(0L, 1L) AS not_binary",
        "class_count < 2 AS too_few_classes",
    )


def class_distribution(
    df: DataFrame, keys: Sequence[str], class_col: str, weight: str = "1"
) -> DataFrame:
    """Return the name, weighted row count and percentage of each class within each group."""
    counts_df = df.groupBy(*keys, class_col).agg(F.expr(f"sum({weight}) AS row_count"))
    total = F.sum("row_count").over(Window.partitionBy(*keys))
    return counts_df.select(
        *keys,
        class_col,
        class_name(class_col).alias("class_name"),
        "row_count",
        (F.expr("100D * row_count") / total).alias("pct"),
    )


def compare_class_distributions(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the true and predicted class distributions of each group."""
    unpivoted_df = (
        scored_df.groupBy(*keys, "target", "prediction")
        .count()
        .selectExpr(
            *keys,
            """stack(2, bigint(target), count, 0L, bigint(prediction), 0L, count)
           AS (class_value, as_target, as_prediction)""",
        )
    )
    counts_df = unpivoted_df.groupBy(*keys, "class_value").agg(
        class_name("class_value").alias("class_name"),
        F.expr("sum(as_target) AS true_count"),
        F.expr("sum(as_prediction) AS predicted_count"),
    )
    total = F.sum("true_count").over(Window.partitionBy(*keys))
    return counts_df.withColumns(
        {
            f"{kind}_pct": F.expr(f"100D * {kind}_count") / total
            for kind in ("true", "predicted")
        }
    )


def summarise_text_lengths(test_df: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Report mean text length before and after truncation, and the truncated count, per test set."""
    lengths_df = test_df.where(IS_COMPLETE).selectExpr(
        "test_set", "length(label) AS length"
    )
    return lengths_df.groupBy("test_set").agg(
        F.expr("count(*) AS dataset_size"),
        F.expr("avg(length) AS mean_original_length"),
        F.expr(f"count_if(length > {max_chars}) AS truncated_count"),
        F.expr(f"avg(least(length, {max_chars})) AS mean_final_length"),
    )


def probability_stat_aggs() -> list[Column]:
    """Return mean, population standard deviation, min and max aggregates of ``prob_unsafe``."""
    return [
        F.expr(f"{REPORT_ITEMS['mean_probability']} AS mean_prob"),
        F.expr(f"{REPORT_ITEMS['std_probability']} AS std_prob"),
        F.expr("min(prob_unsafe) AS min_prob"),
        F.expr("max(prob_unsafe) AS max_prob"),
    ]


def summarise_probabilities(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the row count and :func:`probability_stat_aggs` for each group."""
    return scored_df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"), *probability_stat_aggs()
    )


def summarise_timing(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the failure count, total ``seconds``, mean latency and throughput for each group."""
    totals_df = scored_df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(failed) AS failed"),
        F.expr("sum(seconds) AS total_s"),
    )
    return totals_df.selectExpr(
        "*",
        "1000 * total_s / row_count AS mean_ms",
        "try_divide(row_count, total_s) AS rows_per_s",
    )


def report_amounts_agg() -> Column:
    """Aggregate a test set into ``amounts``, a map of the :data:`REPORT_ITEMS` values.

    Expects the output of :func:`cellsieve.operators.scoring.score_test_rows`, including dropped rows.
    """
    entries = ", ".join(
        f"'{item}', double({expr})" for item, expr in REPORT_ITEMS.items()
    )
    return F.expr(f"map({entries}) AS amounts")


def build_run_report(test_sets_df: DataFrame) -> DataFrame:
    """Explode each :func:`report_amounts_agg` map into (test_set, item, amount, severity) rows."""
    items_df = test_sets_df.selectExpr("test_set", "explode(amounts) AS (item, amount)")
    return items_df.withColumn("severity", F.expr(REPORT_SEVERITY))
