"""Confidence intervals for model metrics, and probability calibration.

Both operators make a single pass over scored rows with 0/1 targets. Spark aggregates each group
into a summary of bounded size, and the iterative computation runs on that summary.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import SEED, WEIGHT_DECAY
from cellsieve.functions import batch_math
from cellsieve.functions.batch_words import split_by_sizes
from cellsieve.functions.rates import CONFUSION_CELLS, confusion_counts, rate_columns

RESAMPLES = 2000
PROBABILITY_EPSILON = 0.000001
# Log odds lie in [-14, 14], so a group has fewer than 120,000 bins across both classes.
BINS_PER_LOG_ODDS = 2048
MAX_NEWTON_STEPS = 100


def bootstrap_intervals(
    scored: DataFrame,
    keys: Sequence[str],
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return 95% percentile bootstrap intervals for each group's accuracy and unsafe-class F1.

    Both metrics depend only on the confusion counts, which are multinomial when n rows are sampled
    with replacement. Sampling the counts is therefore equivalent to resampling the rows.
    """

    @F.arrow_udf("array<array<bigint>>")
    def resample(count_arrays: pa.Array) -> pa.Array:
        def sample_counts(counts: np.ndarray) -> np.ndarray:
            rng = np.random.default_rng([seed, *counts])
            return rng.multinomial(counts.sum(), counts / counts.sum(), num_resamples)

        samples = np.vstack(
            [
                sample_counts(counts)
                for counts in batch_math.to_matrix(count_arrays, len(CONFUSION_CELLS))
            ]
        )
        return split_by_sizes(
            batch_math.to_list_array(samples), np.full(len(count_arrays), num_resamples)
        )

    metric_names = ("accuracy", "f1_unsafe")
    counts = (
        scored.groupBy(*keys)
        .agg(*confusion_counts())
        .select("*", *rate_columns(*metric_names))
    )
    resampled = counts.select(
        *keys,
        "row_count",
        F.struct(*metric_names).alias("exact"),
        F.explode(resample(F.array(*CONFUSION_CELLS))).alias("cells"),
    )
    stack_args = ", ".join(f"'{name}', exact.{name}, {name}" for name in metric_names)
    return (
        resampled.selectExpr(
            "*", *(f"cells[{i}] AS {cell}" for i, cell in enumerate(CONFUSION_CELLS))
        )
        .select("*", *rate_columns(*metric_names))
        .selectExpr(
            "*",
            f"stack({len(metric_names)}, {stack_args}) AS (metric, estimate, value)",
        )
        .groupBy(*keys, "metric", "row_count", "estimate")
        .agg(
            F.expr("percentile(value, 0.025) AS ci_low"),
            F.expr("percentile(value, 0.975) AS ci_high"),
        )
    )


def fit_calibration(
    scored: DataFrame, keys: Sequence[str], l2_penalty: float = WEIGHT_DECAY
) -> DataFrame:
    """Fit Platt scaling on each group's log odds by minimising the L2-regularised log loss.

    Rows are aggregated into narrow log-odds bins with a count, mean and standard deviation. Two
    points, one standard deviation either side of the mean, approximate a bin's loss with a
    third-order error of about 1e-12.
    """
    clipped_prob = f"least(greatest(prob_unsafe, {PROBABILITY_EPSILON}D), {1 - PROBABILITY_EPSILON}D)"
    bins = (
        scored.selectExpr(
            *keys, "target", f"ln({clipped_prob} / (1 - {clipped_prob})) AS x"
        )
        .groupBy(*keys, "target", F.expr(f"floor(x * {BINS_PER_LOG_ODDS}) AS bin_no"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("x"),
            F.stddev_pop("x").alias("spread"),
        )
    )

    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([group.x - group.spread, group.x + group.spread])
        target = np.tile(group.target, 2)
        weights = np.tile(group.n / (2 * group.n.sum()), 2)
        slope, intercept = _fit_platt_scaling(x, target, weights, l2_penalty)
        losses = [
            weights @ batch_math.log_loss(z, target) for z in (x, slope * x + intercept)
        ]
        return pd.DataFrame([(*key, group.n.sum(), slope, intercept, *losses)])

    result_fields = (
        "slope double, intercept double, loss_before double, loss_after double"
    )
    schema = f"{scored.select(*keys).schema.toDDL()}, row_count bigint, {result_fields}"
    return bins.groupBy(*keys).applyInPandas(fit_group, schema)


def _fit_platt_scaling(
    x: np.ndarray, target: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, halving steps that increase the objective."""
    design = np.column_stack([x, np.ones_like(x)])

    def objective(coefs: np.ndarray) -> float:
        return (
            weights @ batch_math.log_loss(design @ coefs, target)
            + l2_penalty / 2 * coefs @ coefs
        )

    coefs = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        p = batch_math.sigmoid(design @ coefs)
        gradient = (weights * (p - target)) @ design + l2_penalty * coefs
        hessian = (design.T * (weights * p * (1 - p))) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while objective(coefs - step) > objective(coefs) + 1e-13:
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-11:
            break
    return coefs
