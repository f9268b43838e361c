"""Check metrics and curves on small tables against hand-computed values."""

import numpy as np
import pytest

from cellsieve.operators import binning, curves, metrics
from tests.comparing import assert_same_rows

GROUP_KEYS = ["name"]
TABLES = {
    "basic": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
    "one_class": [(0, 0.1), (0, 0.2), (0, 0.3)],
    "stray": [(0, 0.1), (1, 0.9), (2, 0.9)],
    "tied": [(0, 0.5), (1, 0.5), (0, 0.5), (1, 0.5)],
    "only_strays": [(2, 0.9), (3, 0.1)],
    "one_and_two": [(1, 0.9), (2, 0.6)],
    "straight": [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6)],
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (name, y, p, int(p >= 0.5)) for name, table in TABLES.items() for y, p in table
    ]
    return spark.createDataFrame(rows, ["name", "target", "prob_unsafe", "prediction"])


@pytest.fixture(scope="module")
def counts(scored):
    return metrics.count_outcomes(scored, GROUP_KEYS)


@pytest.fixture(scope="module")
def measured(counts):
    return {row.name: row for row in metrics.with_metrics(counts).collect()}


@pytest.fixture(scope="module")
def ranking(scored):
    return curves.rank_scores(scored, GROUP_KEYS).materialized()


def filter_by_name(name, df):
    return df.where(df["name"] == name).drop("name")


@pytest.mark.parametrize(
    ("name", "accuracy", "binary_scores", "error_rates"),
    [
        (
            "basic",
            0.75,
            [5 / 6, 0.75, 11 / 15, 11 / 15, 0.75, 1, 0.5, 2 / 3],
            [1, 0.5, 0, 0.5],
        ),
        ("one_class", 1, [1, 1, 1, 1, 1, 0, 0, 0], [1, 0, 0, 0]),
        ("stray", 2 / 3, [0] * 8, [1, 1, 0, 0]),
        ("tied", 0.5, [0.25, 0.5, 1 / 3, 1 / 3, 0.5, 0.5, 1, 2 / 3], [0, 1, 1, 0]),
        ("only_strays", 0, [0] * 8, [0, 0, 0, 0]),
        (
            "one_and_two",
            0.5,
            [0.25, 0.5, 1 / 3, 1 / 3, 0.5, 0.5, 1, 2 / 3],
            [0, 1, 0, 0],
        ),
    ],
)
def test_threshold_metrics(measured, name, accuracy, binary_scores, error_rates):
    actual = [
        measured[name][m]
        for m in ("accuracy", *metrics.BINARY_METRICS, *metrics.ERROR_RATES)
    ]
    assert actual == pytest.approx([accuracy, *binary_scores, *error_rates])


def test_multiclass_averages_are_computed_when_enabled(counts):
    row = filter_by_name(
        "stray", metrics.with_metrics(counts, zero_unless_binary=False)
    ).first()
    assert (row.precision_weighted, row.f1_macro) == pytest.approx((0.5, 5 / 9))


def test_non_binary_target_lowers_precision_in_class_report(counts):
    assert_same_rows(
        filter_by_name("stray", metrics.build_class_report(counts, GROUP_KEYS)),
        [
            ("Safe", 1.0, 1.0, 1.0, 1),
            ("Unsafe", 0.5, 1.0, 2 / 3, 1),
            ("macro avg", 0.75, 1.0, 5 / 6, 2),
            ("weighted avg", 0.75, 1.0, 5 / 6, 2),
            ("micro avg", 2 / 3, 1.0, 0.8, 2),
        ],
    )


def test_class_report_macro_average_includes_absent_class(counts):
    report_df = filter_by_name(
        "one_class", metrics.build_class_report(counts, GROUP_KEYS)
    )
    assert report_df.where("entry = 'macro avg'").first().f1 == 0.5


def test_confusion_matrix_excludes_non_binary_targets(counts):
    confusion_df = filter_by_name(
        "only_strays", metrics.confusion_cells(counts, GROUP_KEYS)
    )
    assert [row.row_count for row in confusion_df.collect()] == [0, 0, 0, 0]


def test_roc_auc(ranking):
    assert dict(ranking.roc_auc().select("name", "roc_auc").collect()) == {
        "basic": 0.75,
        "one_class": None,
        "stray": None,
        "tied": 0.5,
        "only_strays": 0.0,
        "one_and_two": 0.0,
        "straight": 1.0,
    }


def test_roc_points(ranking):
    assert_same_rows(
        filter_by_name("basic", ranking.roc_curve()).select("fpr", "tpr", "threshold"),
        [
            (0.0, 0.0, None),
            (0.0, 0.5, 0.8),
            (0.5, 0.5, 0.4),
            (0.5, 1.0, 0.35),
            (1.0, 1.0, 0.1),
        ],
    )


def test_collinear_roc_points_are_dropped_unless_requested(ranking):
    full_df, pruned_df = (
        filter_by_name("straight", ranking.roc_curve(keep_all))
        for keep_all in (True, False)
    )
    assert_same_rows(full_df.exceptAll(pruned_df).select("threshold"), [(0.8,)])


def test_precision_recall_points(ranking):
    assert_same_rows(
        filter_by_name("basic", ranking.precision_recall_curve()).select(
            "precision", "recall", "threshold"
        ),
        [
            (0.5, 1.0, 0.1),
            (2 / 3, 1.0, 0.35),
            (0.5, 0.5, 0.4),
            (1.0, 0.5, 0.8),
            (1.0, 0.0, None),
        ],
    )


@pytest.mark.parametrize("bins", [1, 2, 7, 50])
def test_histograms_match_numpy(scored, bins):
    histograms = (
        binning.probability_histogram(scored, GROUP_KEYS, bins)
        .toPandas()
        .sort_values("bin_no")
    )
    for name, histogram in histograms.groupby("name"):
        expected, edges = np.histogram([p for _, p in TABLES[name]], bins)
        assert histogram.row_count.tolist() == expected.tolist()
        assert histogram.upper_edge.tolist() == edges[1:].tolist()
