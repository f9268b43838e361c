"""Exact-size samples, stratified splits and folds.

Rows are ordered by a seeded hash of their unique key. Results are therefore deterministic,
regardless of input order, partitioning or task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.defaults import SEED, TEST_FRACTION
from cellsieve.operators.ordered import SLICE_COLUMN, with_row_numbers
from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import materialize, get_parallelism

SLICES_PER_TASK = 16
# Oversampling margin, in standard deviations of the candidate count.
SPARE_DEVIATIONS = 8


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``min(size, n)`` rows uniformly without replacement, numbered from 1 in ``draw_no``.

    Rows are prefiltered by a hash threshold so that only likely candidates are shuffled. In the
    unlikely case that too few pass the filter, sampling falls back to the full input.
    """
    order_by = [_seeded_hash(key, seed), *key]
    fraction = (size + SPARE_DEVIATIONS * math.sqrt(size)) / max(df.count(), 1)
    if fraction < 1:
        candidates_df = materialize(
            df.where(order_by[0] < int((2 * fraction - 1) * 2**63))
        )
        if candidates_df.count() >= size:
            df = candidates_df
    sampled_df = with_row_numbers(df, order_by, "draw_no").where(f"draw_no < {size}")
    return sampled_df.withColumn("draw_no", F.expr("int(draw_no + 1)"))


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_share * n)`` rows and 'train' for the rest.

    Test rows are allocated proportionally to each non-null ``target`` by the largest remainder
    method. If given, ``check`` is called with the (target, class_size) DataFrame before allocation.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def compute_cuts(class_sizes_df: DataFrame) -> DataFrame:
        if check:
            check(class_sizes_df)
        return _allocate_test_quotas(class_sizes_df, test_share)

    bucketed_df = _assign_stratified_buckets(df, key, seed, compute_cuts)
    return bucketed_df.select(
        *df.columns, F.expr("IF(_cuts_ahead > 0, 'test', 'train') AS split")
    )


def assign_stratified_folds(
    df: DataFrame, key: Sequence[str], folds: int, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``. Within each ``target``, fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")
    cuts = (
        f"transform(sequence(1, {folds - 1}), i -> class_size * i div {folds}) AS cuts"
    )
    bucketed_df = _assign_stratified_buckets(
        df, key, seed, lambda sizes_df: sizes_df.selectExpr("target", cuts)
    )
    return bucketed_df.select(*df.columns, F.expr(f"{folds} - _cuts_ahead AS fold"))


def _seeded_hash(key: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *key)


def _allocate_test_quotas(classes: DataFrame, test_share: float) -> DataFrame:
    """Allocate test rows by the largest remainder method, returning one cut point per class."""
    # Equal-sized classes have equal quotas, and n rows give fewer than sqrt(2n) distinct sizes,
    # so this is safe to collect.
    size_counts = dict(classes.groupBy("class_size").count().collect())
    total = sum(size * count for size, count in size_counts.items())
    n_test = math.ceil(total * Fraction(str(test_share)))
    unallocated = n_test - sum(
        size * n_test // total * count for size, count in size_counts.items()
    )

    # In descending remainder order, give every class of a size one extra row while enough remain.
    pending = sorted((size * n_test % total, size) for size in size_counts)
    while pending and unallocated >= size_counts[pending[-1][1]]:
        unallocated -= size_counts[pending.pop()[1]]
    remainder, size = pending[-1] if pending else (0, 0)

    numerator = f"CAST(class_size AS decimal(19, 0)) * {n_test}BD"
    round_up = f"array(bigint({numerator} % {total}), class_size) > array({remainder}L, {size}L)"
    if unallocated:
        # Too few rows remain for all classes of the next size, so break ties by lowest target.
        classes = with_row_numbers(
            classes, [F.col("class_size") != size, "target"], "turn"
        )
        round_up += f" OR turn < {unallocated}"
    return classes.selectExpr(
        "target", f"array({numerator} div {total} + int({round_up})) AS cuts"
    )


def _assign_stratified_buckets(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    compute_cuts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``_cuts_ahead``, the number of cut points after each row in its class's hash order.

    ``compute_cuts`` maps (target, class_size) to (target, cuts), the row counts to split after. To
    avoid a full sort, rows are counted per hash slice, and only slices containing a cut point are
    sorted to find its boundary sort key. Each row is then compared with its class's boundaries.
    """
    slice_bits = (SLICES_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    sort_key = F.struct(_seeded_hash(key, seed).alias("_hash"), *key)
    hashed_df = df.select(
        "target",
        F.shiftright(_seeded_hash(key, seed), 64 - slice_bits).alias(SLICE_COLUMN),
        sort_key.alias("draw"),
    )
    slice_sizes_df = materialize(
        hashed_df.groupBy("target", SLICE_COLUMN).agg(F.count("*").alias("size"))
    )
    cuts_df = compute_cuts(
        slice_sizes_df.groupBy("target").agg(F.sum("size").alias("class_size"))
    )

    cumulative_size = F.sum("size").over(
        Window.partitionBy("target").orderBy(SLICE_COLUMN)
    )
    boundary_slices_df = (
        slice_sizes_df.withColumn("before", cumulative_size - F.col("size"))
        .join(
            cuts_df.selectExpr("target", "posexplode(cuts) AS (cut_no, cut)"), "target"
        )
        .where("cut > before AND cut <= before + size")
        .selectExpr("target", SLICE_COLUMN, "cut_no", "cut - before AS wanted")
    )
    rank = F.row_number().over(
        Window.partitionBy("target", SLICE_COLUMN, "cut_no").orderBy("draw")
    )
    boundaries_df = (
        lookup_join(
            hashed_df, materialize(boundary_slices_df), ["target", SLICE_COLUMN]
        )
        .withColumn("rank", rank)
        .where("rank = wanted")
        .groupBy("target")
        .agg(F.collect_list("draw").alias("_last_draws"))
    )
    cuts_ahead = F.array_size(
        F.filter("_last_draws", lambda boundary: sort_key <= boundary)
    )
    return lookup_join(df, materialize(boundaries_df), ["target"], "left").select(
        *df.columns, F.coalesce(cuts_ahead, F.lit(0)).alias("_cuts_ahead")
    )
