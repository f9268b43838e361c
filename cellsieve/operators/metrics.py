"""Threshold-based metrics for a binary classifier.

:func:`count_outcomes` reduces scored rows to one row per group in a single aggregation. Metrics
are then derived from those counts. A target other than 0 or 1 is invalid and is never predicted,
so its class has precision, recall and F1 of 0. ``stray_classes`` counts these invalid classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    rate_columns,
    safe_divide,
)

CLASS_NAMES = ("Safe", "Unsafe")
CLASS_METRICS = ("precision", "recall", "f1")
SUMMARY_METRICS = ("accuracy", "precision_unsafe", "recall_unsafe", "f1_unsafe")
ERROR_RATES = (
    "specificity",
    "sensitivity",
    "false_positive_rate",
    "false_negative_rate",
)

# Metrics that are defined only when targets and predictions form a binary problem.
BINARY_METRICS = {
    "precision_weighted": "(safe.precision * (tn + fp) + unsafe.precision * (fn + tp)) / row_count",
    "recall_weighted": "accuracy",
    "f1_weighted": "(safe.f1 * (tn + fp) + unsafe.f1 * (fn + tp)) / row_count",
    "f1_macro": "(safe.f1 + unsafe.f1) / classes_seen",
    "f1_micro": "accuracy",
    "precision_unsafe": "unsafe.precision",
    "recall_unsafe": "unsafe.recall",
    "f1_unsafe": "unsafe.f1",
}


def count_outcomes(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``target`` and ``prediction`` into outcome counts per group, plus ``extra_aggs``."""
    return scored_df.groupBy(*keys).agg(
        *confusion_counts(),
        F.expr("count_if(prediction = 1) AS predicted_unsafe"),
        F.expr("count(DISTINCT IF(target IN (0, 1), NULL, target)) AS stray_classes"),
        *extra_aggs,
    )


def compute_summary_metrics(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return accuracy and the unsafe class's precision, recall and F1 for 0/1 targets."""
    counts_df = scored_df.groupBy(*keys).agg(*confusion_counts(), *extra_aggs)
    return counts_df.select("*", *rate_columns(*SUMMARY_METRICS))


def with_metrics(counts_df: DataFrame, zero_unless_binary: bool = True) -> DataFrame:
    """Add correct, accuracy, :data:`BINARY_METRICS` and :data:`ERROR_RATES` to outcome counts.

    Averages cover the classes present in the targets or predictions. If ``zero_unless_binary`` is
    set, the binary metrics are 0 for groups with more than two classes, or two without class 1.
    """
    has_safe = "(fp > 0 OR predicted_unsafe < row_count)"
    has_unsafe = "(fn > 0 OR predicted_unsafe > 0)"
    is_binary = f"classes_seen < 2 OR classes_seen = 2 AND {has_unsafe}"
    condition = is_binary if zero_unless_binary else "true"
    base_df = _with_class_metrics(counts_df).select(
        "*",
        F.expr("tn + tp AS correct"),
        F.expr(f"int({has_safe}) + int({has_unsafe}) + stray_classes AS classes_seen"),
        *rate_columns("accuracy", *ERROR_RATES),
    )
    metrics = [
        f"IF({condition}, {expr}, 0D) AS {name}"
        for name, expr in BINARY_METRICS.items()
    ]
    return base_df.selectExpr("*", *metrics).drop("safe", "unsafe", "classes_seen")


def with_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Add ``confusion_matrix``, with targets as rows and predictions as columns."""
    return counts_df.selectExpr(
        "*", "array(array(tn, fp), array(fn, tp)) AS confusion_matrix"
    )


def confusion_cells(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each group's confusion matrix into four labelled rows, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, '{CLASS_NAMES[actual]}', '{CLASS_NAMES[predicted]}', {count_col}"
        for count_col, (actual, predicted) in CONFUSION_CELLS.items()
    )
    columns = "true_label, predicted_label, true_name, predicted_name, row_count"
    return counts_df.selectExpr(
        *keys, f"stack({len(CONFUSION_CELLS)}, {cells}) AS ({columns})"
    )


def with_class_report(counts_df: DataFrame) -> DataFrame:
    """Add ``classification_report``, a map from entry name to precision, recall, f1 and support.

    The entries are both classes (even if absent) and their macro, weighted and micro averages. The
    micro average is named 'accuracy', or 'micro avg' if any target is not 0 or 1.
    """
    total_support = "safe.support + unsafe.support"

    def average_metrics(safe_weight: str, unsafe_weight: str) -> Column:
        metrics = [
            safe_divide(
                f"safe.{metric} * {safe_weight} + unsafe.{metric} * {unsafe_weight}",
                f"{safe_weight} + {unsafe_weight}",
            ).alias(metric)
            for metric in CLASS_METRICS
        ]
        return F.struct(*metrics, F.expr(f"{total_support} AS support"))

    entry_names = [F.lit(name) for name in (*CLASS_NAMES, "macro avg", "weighted avg")]
    report = F.map_from_arrays(
        F.array(*entry_names, F.expr("IF(stray_classes = 0, 'accuracy', 'micro avg')")),
        F.array(
            "safe",
            "unsafe",
            average_metrics("1", "1"),
            average_metrics("safe.support", "unsafe.support"),
            _scores("tn + tp", "row_count", total_support),
        ),
    )
    return (
        _with_class_metrics(counts_df)
        .withColumn("classification_report", report)
        .drop("safe", "unsafe")
    )


def build_class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the entries of :func:`with_class_report` as five rows per group."""
    entries_df = with_class_report(counts_df).selectExpr(
        *keys, "explode(classification_report) AS (entry, scores)"
    )
    return entries_df.select(*keys, "entry", "scores.*")


def _with_class_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {
            "safe": _scores("tn", "row_count - predicted_unsafe", "tn + fp"),
            "unsafe": _scores("tp", "predicted_unsafe", "fn + tp"),
        }
    )


def _scores(true_positives: str, predicted_count: str, support: str) -> Column:
    return F.struct(
        safe_divide(true_positives, predicted_count).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(f"2 * ({true_positives})", f"{predicted_count} + {support}").alias(
            "f1"
        ),
        F.expr(f"{support} AS support"),
    )
