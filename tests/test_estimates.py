"""Check that estimates stay within their stated error bounds of exact reference values."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cellsieve.operators import sketches
from cellsieve.plans import datasets, model_quality
from tests.helpers import (
    accuracy_and_f1,
    mean_log_loss,
    pairwise_auc,
    plain_words,
    read_table_rows,
)


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(data_dir):
    log_pdf = pd.DataFrame(read_table_rows(data_dir, "score_log")).rename(
        columns={"note": "target"}
    )
    valid_pdf = log_pdf[log_pdf.target.isin([0, 1]) & log_pdf.prob_unsafe.between(0, 1)]
    return valid_pdf.assign(prediction=(valid_pdf.prob_unsafe >= 0.5).astype(int))


@pytest.fixture(scope="module")
def cells(data_dir):
    pdf = pd.DataFrame(read_table_rows(data_dir, "dataset_cells")).drop_duplicates(
        "cell_id"
    )
    pdf = pdf.dropna(subset="cell_text")
    return pdf.assign(
        words=pdf.cell_text.map(plain_words), length=pdf.cell_text.map(len)
    )


def collect_by_key(df, num_key_columns):
    return {tuple(row[:num_key_columns]): row for row in df.collect()}


def assert_percentile(values, estimate, pct, rank_error):
    assert (values == estimate).any()
    assert (
        (values < estimate).mean() - rank_error
        <= pct / 100
        <= (values <= estimate).mean() + rank_error
    )


def test_weekly_roc_auc(spark, data_dir, scores):
    estimates = collect_by_key(model_quality.approx_roc_auc(spark, data_dir), 2)
    week_start = scores.scored_at.map(lambda ts: ts.date() - timedelta(ts.weekday()))
    for key, group in scores.groupby(["model_version", week_start]):
        row = estimates.pop(key)
        assert (row.positives, row.negatives) == (
            sum(group.target == 1),
            sum(group.target == 0),
        )
        if row.positives and row.negatives:
            assert (
                abs(row.roc_auc - pairwise_auc(group.target, group.prob_unsafe)) < 0.002
            )
        else:
            assert row.roc_auc is None
    assert not estimates


def test_roc_curve(spark, data_dir, scores):
    estimates = collect_by_key(model_quality.approx_roc_curve(spark, data_dir), 2)
    for model_version, group in scores.groupby("model_version"):
        if group.target.nunique() < 2:
            continue
        cum_counts = pd.crosstab(group.prob_unsafe, group.target)[::-1].cumsum()
        fpr, tpr = (
            np.append(0, cum_counts[target] / cum_counts[target].max())
            for target in (0, 1)
        )
        curve = [estimates.pop((model_version, pct)).tpr for pct in range(101)]
        assert curve == sorted(curve) and curve[-1] == 1
        for pct, estimate in enumerate(curve):
            low, high = (
                tpr[fpr <= pct / 100 + shift].max(initial=0)
                for shift in (-0.002, 0.002)
            )
            assert low - 0.002 <= estimate <= high + 0.002
    assert not estimates


def test_probability_percentiles(spark, data_dir, scores):
    estimates = collect_by_key(
        model_quality.approx_probability_quantiles(spark, data_dir), 3
    )
    for key, group in scores.groupby(["model_version", "target"]):
        for pct in (1, 5, 25, 50, 75, 95, 99):
            row = estimates.pop((*key, pct))
            assert row.row_count == len(group)
            assert_percentile(group.prob_unsafe, row.prob_unsafe, pct, 0.001)
    assert not estimates


def test_length_percentiles(spark, data_dir, cells):
    estimates = collect_by_key(datasets.approx_length_quantiles(spark, data_dir), 2)
    for dataset_id, group in cells.groupby("dataset_id"):
        for pct in (50, 90, 99):
            row = estimates.pop((dataset_id, pct))
            assert (row.cells, row.max_length) == (len(group), group.length.max())
            assert_percentile(group.length, row.text_length, pct, 0.001)
    assert not estimates


def test_vocabulary_size(spark, data_dir, cells):
    estimates = collect_by_key(datasets.approx_vocabulary_size(spark, data_dir), 1)
    seen = set()
    for day, group in cells.groupby(cells.read_at.dt.date):
        if daily_words := set().union(*group.words):
            seen |= daily_words
            assert estimates.pop((day,))[1:] == pytest.approx(
                (len(daily_words), len(seen)), rel=0.04
            )
    assert not estimates


def test_frequent_out_of_vocabulary_words(spark, data_dir, cells):
    vocab = {row["token"] for row in read_table_rows(data_dir, "vocab_tokens")}
    exact_counts = Counter(
        word for words in cells.words for word in words if word not in vocab
    )
    estimates = datasets.approx_frequent_words(spark, data_dir).collect()
    total = exact_counts.total()
    frequent_words = {
        word for word, count in exact_counts.items() if count >= total / 5000
    }
    assert {row.word for row in estimates} >= frequent_words
    for word, occurrences, unknown_total in estimates:
        assert unknown_total == total
        assert (
            abs(occurrences - exact_counts[word]) <= total / 10000 <= exact_counts[word]
        )


def test_finds_frequent_items_when_long_tail_exceeds_sketch_capacity(spark):
    items_df = spark.range(200_000).selectExpr(
        "string(IF(id % 100 < 3, id % 100, id)) AS item"
    )
    estimates = sketches.estimate_frequent_items(
        items_df, "item", min_share=0.01
    ).collect()
    assert sorted(row.item for row in estimates) == ["0", "1", "2"]
    assert all(abs(row.occurrences - 2000) < 500 for row in estimates)
    assert (
        sketches.estimate_frequent_items(
            items_df.limit(0), "item", min_share=0.01
        ).count()
        == 0
    )


def test_bootstrap_intervals(spark, data_dir, scores):
    intervals = collect_by_key(
        model_quality.bootstrap_metric_intervals(spark, data_dir), 2
    )
    for model_version, group in scores.groupby("model_version"):
        accuracy, f1 = accuracy_and_f1(group)
        expected = [
            ("accuracy", accuracy, accuracy * (1 - accuracy), len(group)),
            (
                "f1_unsafe",
                f1,
                f1 * (1 - f1) * (2 - f1),
                sum(group.target + group.prediction),
            ),
        ]
        for metric, value, variance, sample_size in expected:
            row = intervals.pop((model_version, metric))
            std_error = np.sqrt(variance / sample_size)
            assert (row.row_count, row.estimate) == pytest.approx((len(group), value))
            assert 0 <= row.ci_low <= value <= row.ci_high <= 1
            if sample_size >= 100:
                normal_ci = (value - 1.96 * std_error, value + 1.96 * std_error)
                assert (row.ci_low, row.ci_high) == pytest.approx(
                    normal_ci, abs=std_error / 2
                )
    assert not intervals


def test_calibration_minimizes_regularized_loss_on_unbinned_rows(
    spark, data_dir, scores
):
    fits = collect_by_key(model_quality.calibrate_probabilities(spark, data_dir), 1)
    for model_version, group in scores.groupby("model_version"):
        fit, uncalibrated = fits.pop((model_version,)), group.prob_unsafe.clip(
            1e-6, 1 - 1e-6
        )
        logits = np.log(uncalibrated / (1 - uncalibrated))
        calibrated = 1 / (1 + np.exp(-fit.slope * logits - fit.intercept))
        residual = calibrated - group.target
        assert abs((residual * logits).mean() + 0.001 * fit.slope) < 1e-10
        assert abs(residual.mean() + 0.001 * fit.intercept) < 1e-10
        expected = (
            len(group),
            *(
                mean_log_loss(group.target, probs)
                for probs in (uncalibrated, calibrated)
            ),
        )
        assert (fit.row_count, fit.loss_before, fit.loss_after) == pytest.approx(
            expected, rel=1e-9
        )
    assert not fits
