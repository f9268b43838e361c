"""Test the training jobs and their model quality on holdout data."""

import logging
import math

import pandas as pd
import pytest

from cellsieve.jobs import train
from cellsieve.models.store import load_model
from cellsieve.models.word_weights import NaiveBayes
from cellsieve.plans import training
from tests.awkward import HEADER
from tests.helpers import accuracy_and_f1, mean_log_loss, pairwise_auc

TRAINING_QUERIES = [
    training.train_from_csv,
    training.classify_documents,
    training.cross_validate_classifier,
    training.train_save_evaluate,
    training.fine_tune_saved_model,
]


def held_out(scores: pd.DataFrame) -> pd.DataFrame:
    holdout = scores[scores.split == "test"]
    assert len(holdout) == math.ceil(len(scores) / 5)
    assert abs(holdout.target.sum() - scores.target.mean() * len(holdout)) < 1
    return holdout


def assert_model_quality(scores: pd.DataFrame) -> None:
    accuracy, f1 = accuracy_and_f1(scores)
    assert (
        accuracy > 0.9
        and f1 > 0.85
        and pairwise_auc(scores.target, scores.prob_unsafe) > 0.92
    )


def test_training_from_csv(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "cellsieve"):
        scores = training.train_from_csv(spark, small_dir).toPandas()
    assert len(scores) == training.ingest_training_csv(spark, small_dir).count()
    assert scores.groupby("text").prob_unsafe.nunique().max() == 1
    assert_model_quality(held_out(scores))
    assert "f1_unsafe" in caplog.text and "is predicted as class" in caplog.text


def test_cross_validation(spark, small_dir):
    scores = training.cross_validate_classifier(spark, small_dir).toPandas()
    assert scores.id.is_unique
    assert len(scores) == training.prepare_training_rows(spark, small_dir).count()
    assert_model_quality(scores)


def test_model_scores_are_unchanged_after_save_and_load(spark, small_dir):
    scores = training.train_save_evaluate(spark, small_dir).toPandas()
    assert (scores.prob_unsafe == scores.prob_before_save).all()
    assert_model_quality(
        scores[(scores.test_set == "test_model") & scores.target.isin([0, 1])]
    )


def test_document_classifier_learns_weak_signal(spark, large_dir):
    holdout = held_out(training.classify_documents(spark, large_dir).toPandas())
    assert pairwise_auc(holdout.target, holdout.prob_unsafe) > 0.75


def test_fine_tuning_saved_model_reduces_holdout_loss(spark, small_dir):
    holdout = held_out(training.fine_tune_saved_model(spark, small_dir).toPandas())
    loss_before, loss_after = (
        mean_log_loss(holdout.target, holdout[c]) for c in ("prob_before", "prob_after")
    )
    assert loss_after < 0.9 * loss_before


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, query):
    probabilities = query(spark, awkward_dir).toPandas().filter(like="prob_").to_numpy()
    assert probabilities.size and ((probabilities >= 0) & (probabilities <= 1)).all()


@pytest.fixture
def unique_words(spark):
    """Give each row a unique word, so only a model trained on that row can predict its class."""
    return spark.range(100).selectExpr(
        "id", "'w' || id AS text", "int(id % 2) AS target"
    )


def test_holdout_rows_are_excluded_from_training(spark, unique_words, tmp_path):
    result = train.split_and_train(
        unique_words, ["id"], str(tmp_path), fit=NaiveBayes.fit
    )
    scores = result.scored.toPandas()
    assert ((scores.prob_unsafe == 0.5) == (scores.split == "test")).all()
    assert not held_out(scores).prediction.any()
    assert (result.holdout.first().accuracy, result.holdout.first().roc_auc) == (
        0.5,
        0.5,
    )
    assert isinstance(load_model(spark, str(tmp_path)), NaiveBayes)


def test_cross_validation_has_no_leakage_between_folds(unique_words, tmp_path):
    scored_df = train.cross_validate(
        unique_words, ["id"], str(tmp_path), fit=NaiveBayes.fit
    )
    assert scored_df.where("prob_unsafe = 0.5").count() == 100


def test_training_raises_when_class_has_single_row(spark, tmp_path):
    (tmp_path / "few.csv").write_text(f"{HEADER}\n1,a,0\n2,b,0\n3,c,1\n")
    with pytest.raises(ValueError, match="class 1 has 1 rows"):
        train.train_from_folder(spark, str(tmp_path), str(tmp_path / "models"))
