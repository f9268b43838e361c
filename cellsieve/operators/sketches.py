"""Single-pass estimates from mergeable sketches, for tables too large to rank or count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.functions.vectors import vector_literal
from cellsieve.workspace import limit_partitions

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Number of equally weighted quantiles used to approximate each class's score distribution.
CLASS_POINTS = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Number of tasks that partially merge the frequent-item sketches before the final merge.
MERGE_TASKS = 64


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return approximate percentiles and ``extra_aggs``, with one row per group and ``pct``.

    Each estimate is an observed value from the group; there is no interpolation.
    """
    estimates = F.percentile_approx(
        value_col, vector_literal(pct / 100 for pct in percentiles), QUANTILE_ACCURACY
    )
    aggregated = (
        limit_partitions(df)
        .groupBy(*keys)
        .agg(*extra_aggs, estimates.alias("estimates"))
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    extra_cols = aggregated.columns[len(keys) : -1]
    return aggregated.select(
        "*", F.explode(percentile_map).alias("pct", value_col)
    ).select(*keys, "pct", *extra_cols, value_col)


def estimate_roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC for 0/1 targets to within 0.002; null if either class is missing."""
    group_cols = [*keys, "positives", "negatives"]
    points_expr = """concat(
        transform(coalesce(unsafe_points, array()), p -> struct(p AS point, 1 AS pos, 0 AS neg)),
        transform(coalesce(safe_points, array()), p -> struct(p AS point, 0 AS pos, 1 AS neg))
    )"""
    points = _compute_class_quantiles(scored, keys).selectExpr(
        *group_cols, f"inline({points_expr})"
    )
    ties = points.groupBy(*group_cols, "point").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    score_window = Window.partitionBy(*keys).orderBy("point")
    ranked = ties.withColumn("so_far", F.sum("neg").over(score_window))
    auc_expr = (
        "try_divide(sum(pos * (so_far - neg / 2)), sum(pos) * sum(neg)) AS roc_auc"
    )
    return ranked.groupBy(*group_cols).agg(F.expr(auc_expr))


def estimate_roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the maximum true positive rate at each false positive rate, in steps of 1%."""
    grid = (
        _compute_class_quantiles(scored, keys)
        .where("positives > 0 AND negatives > 0")
        .selectExpr("*", "explode(sequence(0, 100)) AS fpr_pct")
    )
    # The threshold is the highest safe-class quantile that must stay unflagged; null at 100% FPR.
    threshold_expr = (
        f"get(safe_points, int({CLASS_POINTS} - 1 - fpr_pct * {CLASS_POINTS} div 100))"
    )
    true_positives_expr = (
        f"size(filter(unsafe_points, p -> p > coalesce({threshold_expr}, -1D)))"
    )
    return grid.selectExpr(
        *keys, "fpr_pct", f"{true_positives_expr} / {CLASS_POINTS} AS tpr"
    )


def estimate_distinct_by_date(df: DataFrame, date_col: str, item_col: str) -> DataFrame:
    """Estimate the daily (``on_date``) and cumulative (``so_far``) distinct item counts.

    Daily sketches are accumulated within each year and then merged with those of earlier years,
    so no window partition holds more than a few hundred sketches.
    """
    daily_sketches = (
        limit_partitions(df)
        .groupBy(date_col)
        .agg(
            F.year(date_col).alias("year"),
            F.hll_sketch_agg(item_col, DISTINCT_PRECISION).alias("sketch"),
        )
    )
    yearly_sketches = daily_sketches.groupBy("year").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    all_years = yearly_sketches.agg(F.collect_list(F.struct("year", "sketch"))).scalar()
    year_to_date = F.hll_union_agg("sketch").over(
        Window.partitionBy("year").orderBy(date_col)
    )
    cumulative_expr = """aggregate(
        filter(all_years, y -> y.year < year), this_year, (seen, y) -> hll_union(seen, y.sketch)
    )"""
    return (
        daily_sketches.withColumn("this_year", year_to_date)
        .withColumn("all_years", all_years)
        .selectExpr(
            date_col,
            "hll_sketch_estimate(sketch) AS on_date",
            f"hll_sketch_estimate({cumulative_expr}) AS so_far",
        )
    )


def estimate_frequent_items(
    df: DataFrame, item_col: str, min_share: float
) -> DataFrame:
    """Return all items with a frequency of at least ``min_share``, and none below half of it.

    The error in ``occurrences`` is less than ``min_share * total / 4``; ``total`` is exact.
    """
    # A sketch that tracks k items has an error of at most 3.5 / k of the row count.
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    merge_bucket = F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS))
    partial_sketches = (
        df.withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({item_col}, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS total"),
        )
    )
    # Combining zero sketches fails, so group by a constant to get no rows from empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    return (
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .where(f"count >= {0.75 * min_share}D * total")
        .selectExpr(f"item AS {item_col}", "count AS occurrences", "total")
    )


def _compute_class_quantiles(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each class's row count and ``CLASS_POINTS`` score quantiles per group."""
    midpoints = vector_literal((i + 0.5) / CLASS_POINTS for i in range(CLASS_POINTS))

    def class_quantiles(target: int) -> Column:
        probability = F.expr(f"IF(target = {target}, prob_unsafe, NULL)")
        return F.percentile_approx(probability, midpoints, QUANTILE_ACCURACY)

    return (
        limit_partitions(scored)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(target = 1) AS positives"),
            F.expr("count_if(target = 0) AS negatives"),
            class_quantiles(1).alias("unsafe_points"),
            class_quantiles(0).alias("safe_points"),
        )
    )
