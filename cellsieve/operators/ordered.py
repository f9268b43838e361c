"""Window and ranking operations that scale to arbitrarily large groups.

A standard window sorts an entire group in one task. Here each group is first range-partitioned
into slices. Windows run within each slice, and the contribution of preceding slices is joined
from a summary table with one row per slice. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.operators.skew import SAMPLES_PER_SPLIT, is_hot_key, sample_keys
from cellsieve.workspace import materialize

SLICE_COLUMN = "_slice"
TOP_N_SALT_BUCKETS = 32


def with_value_slices(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Add ``SLICE_COLUMN`` by bucketing hot keys on quantiles of ``value_expr``.

    Values must be finite numbers. All other keys get a single slice. Equal values share a slice,
    so callers should aggregate ties before shuffling by it.
    """
    # Adding zero normalises -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    value = F.expr(f"double({value_expr}) + 0D")
    sample = sample_keys(df, keys, value.alias("value"))
    edges = np.unique(
        np.append(np.sort(sample["value"].to_numpy())[::SAMPLES_PER_SPLIT], 0.0)
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *edges.tolist(), np.inf],
        inputCol="_value",
        outputCol=SLICE_COLUMN,
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value)).drop("_value")
    hot_key_bucket = F.when(is_hot_key(sample, keys), F.col(SLICE_COLUMN).cast("int"))
    return bucketed_df.withColumn(SLICE_COLUMN, F.coalesce(hot_key_bucket, F.lit(0)))


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range partitioning, for sort keys other than a single number."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_window_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window aggregates that span all slices of each group, in ascending ``order_by`` order.

    Rows must be unique on ``order_by`` within a group. Each mapping is from output column to source
    column: ``sums`` and ``maxima`` are running aggregates that include the current row, ``totals``
    are sums over the whole group, and ``previous`` is a one-row lag.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Per output column: the slice aggregate, its window across slices, and the final expression.
    slice_aggs, cross_slice_cols, outputs = {}, {}, {}
    within_slice_cols = {"_opens_slice": F.row_number().over(slice_window) == 1}
    for name, source in (sums or {}).items():
        slice_aggs[name] = F.sum(source)
        cross_slice_cols[name] = F.sum(name).over(preceding_slices)
        within_slice_cols[f"_{name}"] = F.sum(source).over(running_window)
        outputs[name] = f"coalesce({name}, 0) + _{name}"
    for name, source in (totals or {}).items():
        slice_aggs[name] = F.sum(source)
        cross_slice_cols[name] = F.sum(name).over(all_slices)
        outputs[name] = name
    for name, source in (maxima or {}).items():
        slice_aggs[name] = F.max(source)
        cross_slice_cols[name] = F.max(name).over(preceding_slices)
        within_slice_cols[f"_{name}"] = F.max(source).over(running_window)
        outputs[name] = f"greatest({name}, _{name})"
    for name, source in (previous or {}).items():
        slice_aggs[name] = F.max_by(
            source, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
        )
        cross_slice_cols[name] = F.lag(name).over(group_window)
        within_slice_cols[f"_{name}"] = F.lag(source).over(slice_window)
        outputs[name] = f"IF(_opens_slice, {name}, _{name})"

    summary_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(c.alias(name) for name, c in slice_aggs.items())
    )
    # The window output is already partitioned and sorted as a sort-merge join requires.
    cross_slice_df = summary_df.withColumns(cross_slice_cols).hint("merge")
    joined_df = sliced_df.withColumns(within_slice_cols).join(
        cross_slice_df, [*keys, SLICE_COLUMN]
    )
    return joined_df.select(
        *sliced_df.columns, *(F.expr(e).alias(name) for name, e in outputs.items())
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers. ``order_by`` must define a total ordering."""
    # These IDs are consecutive within each partition.
    id_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    slice_stats = sorted(
        sorted_df.groupBy(SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = np.zeros(
        slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1, np.int64
    )
    starts = accumulate((size for _, _, size in slice_stats), initial=0)
    for (slice_id, first_id, _), start in zip(slice_stats, starts):
        offsets[slice_id] = start - first_id
    offset = f"array({', '.join(f'{value}L' for value in offsets)})[{SLICE_COLUMN}]"
    return sorted_df.withColumn(output_col, F.expr(f"{output_col} + {offset}")).drop(
        SLICE_COLUMN
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    tiebreaker: str,
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Rows are first ranked within salt buckets, so the final ranking handles at most
    ``TOP_N_SALT_BUCKETS * n`` rows per group. The ``tiebreaker`` column must be unique per group.
    """

    def select_top_n(
        candidates_df: DataFrame, *partition_by: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by, tiebreaker)
        )
        return candidates_df.withColumn("place", rank).where(f"place <= {n}")

    salt = F.pmod(F.xxhash64(tiebreaker), F.lit(TOP_N_SALT_BUCKETS))
    return select_top_n(select_top_n(df, *keys, salt), *keys)
