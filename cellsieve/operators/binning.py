"""Aggregations over a fixed number of probability bins per group, including empty bins."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.defaults import HISTOGRAM_BINS, THRESHOLD
from cellsieve.functions.rates import rate_columns
from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import materialize

CALIBRATION_BANDS = 10


def probability_histogram(
    scored_df: DataFrame,
    keys: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    threshold: float = THRESHOLD,
    weight: str = "1",
) -> DataFrame:
    """Build an equal-width histogram between each group's minimum and maximum probability.

    Bins include their lower edge; the last bin also includes its upper edge. If all probabilities
    are equal, the range is padded by 0.5 on each side. Rows are weighted by the ``weight``
    expression.
    """

    def edge_expr(index: str) -> str:
        return f"IF({index} = {bins}, hi, lo + ({index}) * ((hi - lo) / {bins}))"

    padding = "IF(min(prob_unsafe) = max(prob_unsafe), 0.5D, 0D)"
    ranges_df = scored_df.groupBy(*keys).agg(
        F.expr(f"min(prob_unsafe) - {padding} AS lo"),
        F.expr(f"max(prob_unsafe) + {padding} AS hi"),
    )
    joined_df = lookup_join(scored_df, materialize(ranges_df), keys)
    binned_df = _with_bins(joined_df, bins, edge_expr)
    counts_df = _aggregate_by_bin(
        binned_df, [*keys, "lo", "hi"], bins, {"n": f"sum({weight})"}
    )
    threshold_lit = f"{float(threshold)}D"
    within_upper_edge = f"{threshold_lit} < upper_edge OR bin_no = {bins - 1} AND {threshold_lit} = upper_edge"
    return counts_df.selectExpr(
        *keys,
        "bin_no",
        f"{edge_expr('bin_no')} AS lower_edge",
        f"{edge_expr('bin_no + 1')} AS upper_edge",
        "coalesce(n, 0) AS row_count",
    ).selectExpr(
        "*",
        f"lower_edge <= {threshold_lit} AND ({within_upper_edge}) AS holds_threshold",
    )


def threshold_sweep(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts and unsafe-class metrics at thresholds 0, 0.01, ..., 1.

    Each row is binned once, at the highest threshold it meets.
    """
    binned_df = _with_bins(scored_df, 101, lambda index: f"({index}) / 100D")
    count_exprs = {"pos": "count_if(target = 1)", "neg": "count_if(target = 0)"}
    counts_df = _aggregate_by_bin(binned_df, keys, 101, count_exprs).fillna(
        0, list(count_exprs)
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(F.desc("bin_no"))
    fp = F.sum("neg").over(cumulative_window)
    tp = F.sum("pos").over(cumulative_window)
    return counts_df.select(
        *keys,
        F.col("bin_no").alias("threshold_pct"),
        (F.sum("neg").over(group_window) - fp).alias("tn"),
        fp.alias("fp"),
        (F.sum("pos").over(group_window) - tp).alias("fn"),
        tp.alias("tp"),
    ).select("*", *rate_columns("precision_unsafe", "recall_unsafe", "f1_unsafe"))


def calibration_bands(
    scored_df: DataFrame, keys: Sequence[str], bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare mean probability with the observed unsafe rate in equal-width bands of [0, 1]."""
    band = F.expr(f"least(int(floor({bands} * prob_unsafe)), {bands - 1})")
    agg_exprs = {
        "n": "count(*)",
        "unsafe": "count_if(target = 1)",
        "mean_prob": "avg(prob_unsafe)",
    }
    return _aggregate_by_bin(
        scored_df.withColumn("bin_no", band), keys, bands, agg_exprs
    ).selectExpr(
        *keys,
        "bin_no AS band",
        "coalesce(n, 0) AS row_count",
        "coalesce(unsafe, 0) AS unsafe_count",
        "mean_prob",
        "unsafe / n AS unsafe_share",
    )


def _with_bins(df: DataFrame, bins: int, edge_expr: Callable[[str], str]) -> DataFrame:
    """Add ``bin_no``, the last bin whose lower edge is at most the probability.

    Uses binary search over the edges, because dividing by the bin width can be off by one bin.
    """
    df = df.withColumn("bin_no", F.lit(0))
    for bit in reversed(range((bins - 1).bit_length())):
        candidate_bin = f"bin_no + {1 << bit}"
        can_advance = (
            f"{candidate_bin} < {bins} AND {edge_expr(candidate_bin)} <= prob_unsafe"
        )
        df = df.withColumn(
            "bin_no", F.expr(f"IF({can_advance}, {candidate_bin}, bin_no)")
        )
    return df


def _aggregate_by_bin(
    binned_df: DataFrame, keys: Sequence[str], bins: int, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate per group and ``bin_no``, returning null aggregates for empty bins."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    bin_aggs_df = binned_df.groupBy(*keys, "bin_no").agg(
        F.expr(f"struct({fields}) AS measures")
    )
    bin_maps_df = bin_aggs_df.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(struct(bin_no, measures))) AS filled")
    )
    all_bins_df = bin_maps_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins_df.selectExpr(
        *keys, "bin_no", *(f"filled[bin_no].{c} AS {c}" for c in agg_exprs)
    )
