"""Test queries on small synthetic tables against hand-computed expected values."""

from datetime import UTC, date, datetime
from math import exp, log

import pytest

from cellsieve.plans import datasets, model_quality, tokens, training
from tests.comparing import assert_same_rows
from tests.worked import write_example_tables

# (model, day in January, target, probability). The last two rows are invalid and filtered out.
SCORES = [
    ("m", 1, 1, 0.9),
    ("m", 1, 0, 0.8),
    ("m", 7, 1, 0.5),
    ("m", 7, 0, 0.5),
    ("m", 8, 1, 0.3),
    ("m", 8, 0, 0.1),
    ("perfect", 1, 1, 1.0),
    ("perfect", 1, 0, 0.0),
    ("m", 1, 1, None),
    ("m", 1, 2, 0.7),
]


def build_log_rows(scores, row_ids=None) -> list[tuple]:
    return [
        (
            i,
            1,
            model,
            row_ids and row_ids[i],
            target,
            p,
            0.0,
            datetime(2025, 1, day, 23, tzinfo=UTC),
        )
        for i, (model, day, target, p) in enumerate(scores)
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    labels = ["badly GOODly goodx", "bad;bad", None]
    cells = [(1, "Bad!"), (1, "Bad!"), (2, "good"), (3, ""), (4, None), (5, "lost")]
    logits = [
        (1, 1, [0, 0]),
        (2, 1, [0, 1]),
        (3, 1, [1, 0]),
        (3, 1, [1, 0]),
        (4, 1, [0, 9]),
    ]
    logits += [(1, 2, [0, 1]), (2, 2, [5]), (1, 3, [0, 1000]), (2, 3, [1000, 0])]
    return spark, write_example_tables(
        tmp_path_factory.mktemp("worked"),
        training_rows=[
            (1, "Bad bad;", 1),
            (2, "good bad", 0),
            (3, None, 0),
            (4, "[SEP]", 2),
        ],
        test_rows=[(i, "s", label, "0") for i, label in enumerate(labels, 1)],
        dataset_cells=[(cell_id, 7, 0, "c", text, None) for cell_id, text in cells],
        score_log=build_log_rows(SCORES),
        holdout_logits=[(i, "m", epoch, values) for i, epoch, values in logits],
    )


def test_cell_scores(tables):
    scores_df = datasets.score_dataset_cells(*tables)
    assert_same_rows(
        scores_df.select("cell_id", "prob_unsafe", "prediction", "failed"),
        [
            (1, 1 / (1 + exp(-3 / 4)), 1, False),
            (2, 1 / (1 + exp(3 / 3)), 0, False),
            (3, 0.5, 1, False),
            (4, 0.5, 0, True),
            (5, 0.5, 0, True),
        ],
    )


def test_subword_encoding_uses_longest_match_without_backtracking(tables):
    expected = [(1, [2, 4, 7, 5, 7, 1, 3], 1), (2, [2, 4, 1, 4, 3], 1)]
    assert_same_rows(tokens.encode_subwords(*tables), expected)


def test_fixed_length_encoding(tables):
    token_ids_by_row = {
        1: [2, 4, 4, 1, 3],
        2: [2, 5, 4, 3],
        3: [2, 1, 3],
        4: [2, 1, 1, 1, 3],
    }
    expected = [
        (
            i,
            len(ids),
            ids + [0] * (512 - len(ids)),
            [1] * len(ids) + [0] * (512 - len(ids)),
        )
        for i, ids in token_ids_by_row.items()
    ]
    assert_same_rows(tokens.encode_fixed_length(*tables), expected)


def test_naive_bayes(tables):
    """With a vocabulary of 4 words and 3 tokens per class, the smoothed denominator is 7."""
    word_counts = {"bad": (1, 2), ";": (0, 1), "good": (1, 0), "nan": (1, 0)}
    expected_parameters = [
        (word, target, n, log((n + 1) / 7), log(prior))
        for word, class_counts in word_counts.items()
        for target, n, prior in zip((0, 1), class_counts, (2 / 3, 1 / 3))
    ]
    assert_same_rows(training.naive_bayes_parameters(*tables), expected_parameters)
    expected_scores = [(1, log(1 / 2), 0), (2, log(1 / 2 * 3 / 2 * 2 * 3 / 2), 1)]
    assert_same_rows(training.naive_bayes_scores(*tables), expected_scores)


def test_inspect_trained_model(tables):
    result_df = training.inspect_trained_model(*tables)
    assert_same_rows(
        result_df.select(
            "vocab_size", "input_ids", "decoded", "parameter_count", "prob_unsafe"
        ),
        [
            (
                8,
                [2, 1, 1, 1, 1, 4, 3],
                "[CLS] [UNK] [UNK] [UNK] [UNK] ; [SEP]",
                10,
                1 / 2,
            ),
            (
                8,
                [2, 1, 1, 1, 1, 1, 3],
                "[CLS] [UNK] [UNK] [UNK] [UNK] [UNK] [SEP]",
                10,
                1 / 3,
            ),
        ],
    )


def test_operating_points(tables):
    assert_same_rows(
        model_quality.choose_thresholds(*tables).where("model_version = 'm'"),
        [
            ("m", "best_f1", 0.3, 1, 2, 0, 3, 6 / 8),
            ("m", "fpr_1pct", 0.9, 3, 0, 2, 1, 2 / 4),
        ],
    )


def test_threshold_sweep(tables):
    sweep_df = model_quality.threshold_sweep(*tables)
    assert_same_rows(
        sweep_df.where("model_version = 'm' AND threshold_pct IN (0, 50, 51, 100)"),
        [
            ("m", 0, 0, 3, 0, 3, 1 / 2, 1.0, 6 / 9),
            ("m", 50, 1, 2, 1, 2, 1 / 2, 2 / 3, 4 / 7),
            ("m", 51, 2, 1, 2, 1, 1 / 2, 1 / 3, 2 / 5),
            ("m", 100, 3, 0, 3, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_leaderboard(tables):
    runner_up_row = ("m", 3, 3, (3 + 1.5 + 1) / 9, (1 + 2 / 4 + 3 / 5) / 3, 2)
    expected = [("perfect", 1, 1, 1.0, 1.0, 1), runner_up_row]
    assert_same_rows(model_quality.model_leaderboard(*tables), expected)


def test_calibration_bins(tables):
    calibration_df = model_quality.calibration_table(*tables)
    assert_same_rows(
        calibration_df.where("band IN (5, 9)"),
        [
            ("m", 5, 2, 1, 0.5, 0.5),
            ("m", 9, 1, 1, 0.9, 1.0),
            ("perfect", 5, 0, 0, None, None),
            ("perfect", 9, 1, 1, 1.0, 1.0),
        ],
    )


def test_rolling_metrics_use_seven_day_window(tables):
    assert_same_rows(
        model_quality.rolling_daily_metrics(*tables).where("model_version = 'm'"),
        [
            ("m", date(2025, 1, 1), 2, 0, 1, 0, 1, 1 / 2, 2 / 3),
            ("m", date(2025, 1, 7), 2, 0, 2, 0, 2, 1 / 2, 4 / 6),
            ("m", date(2025, 1, 8), 2, 1, 1, 1, 1, 1 / 2, 2 / 4),
        ],
    )


def test_epoch_metrics(tables):
    correct_loss = log(1 + exp(-1))
    incorrect_loss = log(1 + exp(1))
    assert_same_rows(
        training.holdout_epoch_metrics(*tables),
        [
            (
                "m",
                1,
                3,
                (log(2) + incorrect_loss + correct_loss) / 3,
                1 / 3,
                0.0,
                0.0,
                0.0,
                False,
            ),
            ("m", 2, 1, correct_loss, 1.0, 1.0, 1.0, 1.0, True),
            ("m", 3, 2, 0.0, 1.0, 1.0, 1.0, 1.0, False),
        ],
    )


def test_error_words(spark, tmp_path):
    """Row 1 is misclassified 6 times; rows 2 and 3 are classified correctly 4 and 5 times."""
    scores = [("m", 1, 1, 0.1)] * 6 + [("m", 1, 1, 0.5)] * 9
    data_dir = write_example_tables(
        tmp_path,
        test_rows=[
            (1, "s", "A a b ! rare", "1"),
            (2, "s", "a b ! c", "1"),
            (3, "s", "a c", "1"),
        ],
        score_log=build_log_rows(scores, [1] * 6 + [2] * 4 + [3] * 5),
    )
    assert_same_rows(
        model_quality.error_words(spark, data_dir),
        [
            ("m", 1, "!", 10, 6, 0.6),
            ("m", 2, "b", 10, 6, 0.6),
            ("m", 3, "a", 15, 6, 0.4),
        ],
    )
