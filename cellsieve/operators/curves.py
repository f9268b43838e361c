"""Exact ROC and precision-recall curves, AUC metrics, and operating points.

The input is scanned once to aggregate tied probabilities. Cumulative counts are then computed per
value slice, so neither a large group nor a large number of ties skews work onto a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.rates import rate_columns, sum_columns
from cellsieve.operators.ordered import (
    SLICE_COLUMN,
    with_window_aggregates,
    with_value_slices,
)
from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import materialize, run_concurrently, stage_to_parquet

HAS_BOTH_CLASSES = "positives > 0 AND negatives > 0"


@dataclass(frozen=True)
class Ranking:
    """Per-group class summaries and curve points, as returned by :func:`rank_scores`."""

    keys: list[str]
    classes: DataFrame
    points: DataFrame

    def materialized(self) -> "Ranking":
        """Return a copy with the points materialized for reuse across several results."""
        return replace(self, points=materialize(self.points))

    def roc_auc(self) -> DataFrame:
        """Return row_count, class_count and roc_auc (null unless the group has two classes)."""
        auc_df = compute_auc_metrics(self.points, self.keys).select(
            *self.keys, "roc_auc"
        )
        counts_df = self.classes.select(*self.keys, "row_count", "class_count")
        return counts_df.join(auc_df, self.keys, "left")

    def roc_curve(self, keep_all: bool = False) -> DataFrame:
        """Return ROC points for two-class groups, starting at (0, 0) with a null threshold.

        Redundant points midway between two equal steps are dropped unless ``keep_all`` is set.
        """
        points_df = self.points.where(HAS_BOTH_CLASSES)
        if not keep_all:
            points_df = points_df.where(
                "is_highest OR NOT (pos <=> next_pos AND neg <=> next_neg)"
            )
        return _with_origin(points_df, self.keys).selectExpr(
            *self.keys,
            "fp",
            "tp",
            "threshold",
            "fp / negatives AS fpr",
            "tp / positives AS tpr",
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return all precision-recall points for groups with targets in {0, 1} or in {-1, 1}.

        Each curve ends with precision 1 and recall 0 at a null threshold.
        """
        return _with_origin(self.points.where("is_binary"), self.keys).selectExpr(
            *self.keys,
            "tp",
            "fp",
            "threshold",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            "IF(threshold IS NULL, 0D, coalesce(try_divide(tp, positives), 1D)) AS recall",
        )


def aggregate_ties(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Stage the ``tied`` row count and ``extra_aggs`` per group, target and probability."""
    grouped = scored_df.groupBy(*keys, "target", "prob_unsafe")
    return stage_to_parquet(grouped.agg(F.count("*").alias("tied"), *extra_aggs))


def rank_scores(scored_df: DataFrame, keys: Sequence[str]) -> Ranking:
    """Rank rows with any non-null ``target``. With two classes, the larger value is positive."""
    return rank_ties(aggregate_ties(scored_df, keys), keys)


def rank_ties(ties_df: DataFrame, keys: Sequence[str]) -> Ranking:
    """Like :func:`rank_scores`, but take the precomputed output of :func:`aggregate_ties`."""
    keys = list(keys)
    summary_df = (
        ties_df.groupBy(*keys, "target")
        .agg(*sum_columns("tied"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(tied) AS row_count"),
            F.expr("count(*) AS class_count"),
            F.expr("IF(count(*) = 2, max(target), 1) AS positive_class"),
            F.expr("every(target IN (0, 1)) OR every(target IN (-1, 1)) AS is_binary"),
        )
    )
    classes_df, sliced_df = run_concurrently(
        ties_df.sparkSession,
        [
            lambda: materialize(summary_df),
            lambda: with_value_slices(ties_df, keys, "prob_unsafe"),
        ],
    )
    eligible_groups_df = classes_df.where("class_count = 2 OR is_binary").drop(
        "row_count", "class_count"
    )
    sliced_df = lookup_join(sliced_df, eligible_groups_df, keys)
    points_df = _compute_curve_points(
        sliced_df, [*keys, "is_binary"], "target = positive_class"
    )
    return Ranking(keys, classes_df, points_df)


def compute_binary_curve_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the counts at each distinct probability, given rows with a 0/1 ``target``."""
    sliced_df = with_value_slices(aggregate_ties(scored_df, keys), keys, "prob_unsafe")
    return _compute_curve_points(sliced_df, keys, "target = 1")


def compute_auc_metrics(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return roc_auc (ties count as half) and average_precision for groups with both classes."""
    concordant_pairs = "sum(pos * (negatives - fp + neg / 2))"
    return (
        points_df.where(HAS_BOTH_CLASSES)
        .groupBy(*keys, "positives", "negatives")
        .agg(
            F.expr(f"{concordant_pairs} / (double(positives) * negatives) AS roc_auc"),
            F.expr("sum(pos * (tp / (tp + fp))) / positives AS average_precision"),
        )
    )


def select_operating_points(
    points_df: DataFrame, keys: Sequence[str], max_fpr_pct: int = 1
) -> DataFrame:
    """Select each group's best-F1 threshold and its lowest threshold within the FPR limit.

    F1 ties go to the higher threshold. If no threshold satisfies the false positive rate limit,
    the group has no row for that goal.
    """
    candidates_df = points_df.where(HAS_BOTH_CLASSES).selectExpr(
        "*", "negatives - fp AS tn", "positives - tp AS fn"
    )
    point = "struct(threshold, tn, fp, fn, tp, f1_unsafe)"
    within_fpr_limit = f"100 * fp <= {max_fpr_pct} * negatives"
    goals = {
        "best_f1": f"max_by({point}, struct(f1_unsafe, threshold))",
        f"fpr_{max_fpr_pct}pct": f"min_by({point}, IF({within_fpr_limit}, threshold, NULL))",
    }
    selected_df = (
        candidates_df.select("*", *rate_columns("f1_unsafe"))
        .groupBy(*keys)
        .agg(*(F.expr(expr).alias(goal) for goal, expr in goals.items()))
    )
    unpivoted_df = selected_df.unpivot(list(keys), list(goals), "goal", "point").where(
        "point IS NOT NULL"
    )
    return unpivoted_df.select(*keys, "goal", "point.*")


def _compute_curve_points(
    sliced_df: DataFrame, keys: Sequence[str], is_positive: str
) -> DataFrame:
    """Return one row per group and distinct probability (``threshold``).

    Counts are per class: pos and neg at the threshold, tp and fp at or above it, next_pos and
    next_neg at the next lower threshold, and positives and negatives across the whole group.
    """
    counts_df = sliced_df.groupBy(
        *keys, SLICE_COLUMN, F.col("prob_unsafe").alias("threshold")
    ).agg(
        F.expr(f"sum(IF({is_positive}, tied, 0)) AS pos"),
        F.expr(f"sum(IF({is_positive}, 0, tied)) AS neg"),
    )
    cumulative_df = with_window_aggregates(
        counts_df,
        keys,
        ["threshold"],
        sums={"pos_so_far": "pos", "neg_so_far": "neg"},
        totals={"positives": "pos", "negatives": "neg"},
        previous={"next_pos": "pos", "next_neg": "neg"},
    )
    return cumulative_df.selectExpr(
        "*",
        "positives - pos_so_far + pos AS tp",
        "negatives - neg_so_far + neg AS fp",
        "pos_so_far = positives AND neg_so_far = negatives AS is_highest",
    ).drop(SLICE_COLUMN, "pos_so_far", "neg_so_far")


def _with_origin(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the origin (no positive predictions) alongside each group's highest threshold."""
    point = "struct(threshold, tp, fp)"
    origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    inline_expr = f"inline(IF(is_highest, array({origin}, {point}), array({point})))"
    return points_df.selectExpr(*keys, "positives", "negatives", inline_expr)
