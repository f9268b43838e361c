import logging
import math
from collections import Counter

import pytest

from cellsieve.operators import sampling
from cellsieve.plans import evaluation_data, training
from tests.comparing import assert_same_rows, collect_rows
from tests.helpers import read_table_rows


def create_labels_df(spark, class_sizes):
    targets = [target for target, size in enumerate(class_sizes) for _ in range(size)]
    return spark.createDataFrame(list(enumerate(targets)), "id bigint, target bigint")


@pytest.mark.parametrize(
    "sizes", [[10, 3], [1], [], [1] * 12, [7, 7, 7, 2], [3000, 1501, 1], [5, 10]]
)
def test_split_allocates_test_rows_by_largest_remainder(spark, sizes):
    split_rows = sampling.stratified_split(
        create_labels_df(spark, sizes), ["id"]
    ).collect()
    total = sum(sizes)
    test_size = math.ceil(sum(sizes) / 5)
    assert sorted(row.id for row in split_rows) == list(range(total))
    test_counts = Counter(row.target for row in split_rows if row.split == "test")
    assert test_counts.total() == test_size
    remainders = {0: [0], 1: [total]}
    for target, size in enumerate(sizes):
        base_quota, remainder = divmod(size * test_size, total)
        remainders[test_counts[target] - base_quota].append(remainder)
    assert max(remainders[0]) <= min(remainders[1])


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = create_labels_df(spark, [1400, 600])
    split_df = sampling.stratified_split(df, ["id"])
    shuffled_df = df.orderBy("id", ascending=False).repartition(5)
    assert_same_rows(
        sampling.stratified_split(shuffled_df, ["id"]), collect_rows(split_df)
    )
    assert (
        not sampling.stratified_split(df, ["id"], seed=1).exceptAll(split_df).isEmpty()
    )
    assert 0.4 < split_df.where("split = 'test' AND id < 1000").count() / 400 < 0.6


def test_split_works_without_broadcast(spark, no_broadcast):
    split_df = sampling.stratified_split(create_labels_df(spark, [400, 100, 5]), ["id"])
    test_counts_df = split_df.where("split = 'test'").groupBy("target").count()
    assert_same_rows(test_counts_df, [(0, 80), (1, 20), (2, 1)])


def test_split_warns_about_unlabelled_rows(spark, awkward_dir, caplog):
    rows = read_table_rows(awkward_dir, "training_rows")
    with caplog.at_level(logging.WARNING):
        split_df = training.stratified_split(spark, awkward_dir)
    unlabelled_count = sum(row["note"] is None for row in rows)
    assert f"{unlabelled_count} rows have no note" in caplog.text
    assert split_df.where("text IS NOT NULL").count() == len(rows) - unlabelled_count


def test_folds_are_balanced_within_each_class(spark):
    sizes = [1003, 14, 2]
    assignments = sampling.assign_stratified_folds(
        create_labels_df(spark, sizes), ["id"], 5
    ).collect()
    counts = Counter((row.target, row.fold) for row in assignments)
    for target, size in enumerate(sizes):
        fold_sizes = [counts[target, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("spare_deviations", [8, -8])
def test_sample_is_prefix_of_full_random_order(spark, monkeypatch, spare_deviations):
    df = spark.range(5000)
    full_df = sampling.sample_rows(df, ["id"], 6000)
    assert full_df.count() == 5000
    # A negative oversampling margin yields too few candidates, which the sampler must detect.
    monkeypatch.setattr(sampling, "SPARE_DEVIATIONS", spare_deviations)
    sample_df = sampling.sample_rows(df, ["id"], 100)
    assert_same_rows(sample_df, collect_rows(full_df.where("draw_no <= 100")))


def test_sampled_test_rows_are_representative(spark, large_dir):
    sample_pdf = evaluation_data.sample_test_rows(spark, large_dir).toPandas()
    full_pdf = evaluation_data.load_test_rows(spark, large_dir).toPandas()
    assert (
        sorted(sample_pdf.draw_no) == list(range(1, 5001))
        and sample_pdf.row_id.is_unique
    )
    full_pdf["tenth"] = (full_pdf.row_id.rank() - 1) * 10 // len(full_pdf)
    sample_pdf = sample_pdf.merge(full_pdf)
    assert len(sample_pdf) == 5000
    for column in ("test_set", "target", "tenth"):
        sample_freq, full_freq = (
            pdf[column].value_counts(normalize=True) for pdf in (sample_pdf, full_pdf)
        )
        assert sample_freq.sub(full_freq, fill_value=0).abs().max() < 0.03
