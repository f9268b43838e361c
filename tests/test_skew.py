"""Check that skewed groups are split without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellsieve.operators import curves, ordered, skew
from cellsieve.operators.ordered import SLICE_COLUMN
from tests.comparing import assert_same_rows, collect_rows
from tests.helpers import pairwise_auc, get_executed_plan, settings

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data with a third of the rows in group 0 and all scores within 1e-9 of each other."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, 1 + id % 1000) AS group",
        "0.5D + pmod(xxhash64(id), 20000) * 1e-14D AS prob_unsafe",
        "pmod(xxhash64(id, 1), 2) AS target",
    )


def test_only_skewed_group_is_split_into_small_ordered_slices(skewed):
    sliced_pdf = ordered.with_value_slices(skewed, ["group"], "prob_unsafe").toPandas()
    assert sliced_pdf.groupby(["group", SLICE_COLUMN]).size().max() < NUM_ROWS / 20
    assert (
        sliced_pdf[sliced_pdf.group == 0]
        .sort_values("prob_unsafe")[SLICE_COLUMN]
        .is_monotonic_increasing
    )
    assert set(sliced_pdf[sliced_pdf.group != 0][SLICE_COLUMN]) == {0}


@pytest.mark.parametrize("slicing", ["by value", "by range"])
def test_sliced_aggregates_match_native_window(spark, skewed, slicing):
    df = skewed.withColumn("sparse", F.expr("nullif(id % 5, 0)"))
    if slicing == "by value":
        sliced_df = ordered.with_value_slices(df, ["group"], "id")
    else:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            sliced_df = ordered.with_range_slices(df, ["group", "id"])
    assert sliced_df.where("group = 0").select(SLICE_COLUMN).distinct().count() > 1
    actual_df = ordered.with_window_aggregates(
        sliced_df,
        ["group"],
        ["id"],
        sums={"so_far": "target"},
        totals={"total": "target"},
        maxima={"highest": "prob_unsafe"},
        previous={"before": "sparse"},
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*",
        F.sum("target").over(window.orderBy("id")),
        F.sum("target").over(window),
        F.max("prob_unsafe").over(window.orderBy("id")),
        F.lag("sparse").over(window.orderBy("id")),
    )
    assert sorted(collect_rows(actual_df.drop(SLICE_COLUMN))) == sorted(
        collect_rows(expected_df)
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_skewed_group_roc_auc_is_exact_for_any_partitioning(skewed, partitions):
    hot_group_pdf = skewed.where("group = 0").toPandas()
    auc_df = curves.rank_scores(skewed.repartition(partitions), ["group"]).roc_auc()
    expected = pairwise_auc(hot_group_pdf.target, hot_group_pdf.prob_unsafe)
    assert auc_df.where("group = 0").first().roc_auc == pytest.approx(
        expected, abs=1e-14
    )


def test_row_numbers_are_contiguous_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.with_row_numbers(skewed, [F.desc("id")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.where(f"number = {NUM_ROWS - 1} - id").count() == NUM_ROWS


def test_top_n_per_group_matches_native_window(skewed):
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("target"), "id")
    )
    assert_same_rows(
        ordered.top_n_per_group(skewed, ["group"], [F.desc("target")], "id", 3),
        collect_rows(skewed.withColumn("place", rank).where("place <= 3")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join_above_broadcast_threshold(
    spark, skewed, no_broadcast, how
):
    df = skewed.selectExpr("id", "IF(id % 7 = 1, NULL, group) AS group")
    lookup_df = spark.range(0, 600, 2).selectExpr("int(id) AS group", "-id AS value")
    joined_df = skew.lookup_join(df, lookup_df, ["group"], how)
    assert "SortMergeJoin" in get_executed_plan(
        joined_df
    ) and "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "group", how)))


def test_is_hot_key_flags_only_skewed_keys(skewed):
    is_hot = skew.is_hot_key(skew.sample_keys(skewed, ["group"]), ["group"])
    assert_same_rows(skewed.where(is_hot).select("group").distinct(), [(0,)])


def test_fits_broadcast_checks_byte_size_not_just_row_count(spark):
    with settings(spark, {skew.BROADCAST_SETTING: "10000"}):
        assert skew.fits_broadcast(spark.range(100))
        assert not skew.fits_broadcast(spark.range(1000))
        assert not skew.fits_broadcast(
            spark.sql("SELECT array(struct(repeat('x', 20000))) AS a")
        )
