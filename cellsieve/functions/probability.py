"""Convert raw model outputs to probabilities, predictions and losses.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability assigned to rows that fail scoring. Their prediction is 0 regardless of the threshold.
FALLBACK_PROBABILITY = 0.5


def all_finite(values: str) -> Column:
    """Check that an array is non-null and contains no null, NaN or infinite values."""
    return F.expr(f"forall({values}, x -> abs(x) < double('inf')) IS TRUE")


def unsafe_logit(outputs: str) -> Column:
    """Return the class 1 logit from one output (unsafe) or two (safe, unsafe).

    With two outputs, the sigmoid of their difference equals the softmax probability of class 1.
    Returns null for any other number of outputs, or if any output is not finite.
    """
    logit = F.expr(f"""CASE size({outputs})
                WHEN 1 THEN double({outputs}[0])
                WHEN 2 THEN double({outputs}[1]) - double({outputs}[0])
            END""")
    return F.when(all_finite(outputs), logit)


def sigmoid(logit: str) -> Column:
    """Convert a logit to a probability; extreme values saturate at 0 or 1."""
    return F.expr(f"1 / (1 + exp(-({logit})))")


def predict_by_threshold(probability: str, threshold: float) -> Column:
    """Predict 1 at or above the threshold; a null probability gives 0."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    return F.expr(f"IF({probability} >= {float(threshold)}D, 1, 0)")


def predict_by_argmax(logit: str) -> Column:
    """Predict the most probable class; a tie or a null gives 0."""
    return F.expr(f"IF({logit} > 0, 1, 0)")


def log_loss(logit: str, target: str) -> Column:
    """Return the natural log loss against a 0/1 target, numerically stable for large logits."""
    wrong_class_logit = f"IF({target} = 1, -({logit}), {logit})"
    return F.expr(f"greatest({wrong_class_logit}, 0D) + log1p(exp(-abs({logit})))")
