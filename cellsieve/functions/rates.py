"""Confusion matrix counts and derived rates. Class 1 (unsafe) is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confusion matrix cell -> (target, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Rate name -> (numerator, denominator).
RATE_DEFINITIONS = {
    "accuracy": ("tn + tp", "row_count"),
    "precision_unsafe": ("tp", "tp + fp"),
    "recall_unsafe": ("tp", "tp + fn"),
    "f1_unsafe": ("2 * tp", "2 * tp + fp + fn"),
    "specificity": ("tn", "tn + fp"),
    "sensitivity": ("tp", "tp + fn"),
    "false_positive_rate": ("fp", "tn + fp"),
    "false_negative_rate": ("fn", "tp + fn"),
}


def confusion_counts(weight: str = "1") -> list[Column]:
    """Aggregate ``target`` and ``prediction`` into row_count, tn, fp, fn and tp.

    ``weight`` is a SQL expression for each row's frequency weight.
    """
    cell_counts = [
        F.expr(
            f"sum(IF(target = {target} AND prediction = {prediction}, {weight}, 0)) AS {name}"
        )
        for name, (target, prediction) in CONFUSION_CELLS.items()
    ]
    return [F.expr(f"sum({weight}) AS row_count"), *cell_counts]


def sum_columns(*names: str) -> list[Column]:
    """Sum columns of partial counts, preserving the column names."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions; a zero denominator gives 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def rate_columns(*names: str) -> list[Column]:
    """Compute the named rates in :data:`RATE_DEFINITIONS` from :func:`confusion_counts`."""
    return [safe_divide(*RATE_DEFINITIONS[name]).alias(name) for name in names]


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Return an exact sort key for fractions in [0, 1], avoiding floating-point collisions.

    The key holds the first 36 decimal places, enough to distinguish any two ratios of row counts.
    """
    scale = f"{10**18}BD"
    divisor = f"greatest({denominator}, 1)"
    scaled = f"CAST({numerator} AS decimal(18, 0)) * {scale}"
    return F.expr(
        f"array(({scaled}) div {divisor}, (({scaled}) % {divisor} * {scale}) div {divisor})"
    )
