"""Test saving, loading and scoring for every model type."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from cellsieve.jobs.inspection import describe_model
from cellsieve.models import store
from cellsieve.models.base import NULL_TEXT_ERROR
from cellsieve.models.external import NON_FINITE_ERROR, ExternalModel
from cellsieve.models.text_classifier import TextClassifier
from cellsieve.models.word_weights import NaiveBayes, WordWeights
from cellsieve.operators.cleaning import prepare_binary_training_texts
from cellsieve.operators.encoding import Tokenizer
from cellsieve.operators.scoring import score_texts
from cellsieve.sources.tables import read_table
from tests.awkward import TEXTS
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id bigint, text string")


def make_model(spark, data_dir, kind):
    corpus_df = prepare_binary_training_texts(
        read_table(spark, data_dir, "training_rows")
    )
    match kind:
        case "mean_embedding":
            return store.load_model(spark, data_dir)
        case "naive_bayes":
            return NaiveBayes.fit(corpus_df)
        case "text_classifier":
            return TextClassifier.fit(corpus_df, iterations=2)
        case "word_weights":
            weights = [("[BIAS]", -1.0), (";", 2.0)]
            return WordWeights(spark.createDataFrame(weights, ["word", "weight"]))


@pytest.mark.parametrize("kind", store.MODEL_CLASSES)
def test_save_load_round_trip_preserves_scores(
    spark, awkward_dir, texts, tmp_path, kind
):
    model = make_model(spark, awkward_dir, kind)
    before_df = score_texts(texts, ["id"], model)
    store.save_model(spark, model, str(tmp_path), "v9")
    after_df = score_texts(texts, ["id"], store.load_model(spark, str(tmp_path), "v9"))
    assert_same_rows(after_df, collect_rows(before_df))
    assert_same_rows(
        after_df.where("text IS NULL"), [(0, None, None, NULL_TEXT_ERROR, 0.5, 0, True)]
    )
    assert not after_df.where("text = ''").first().failed
    summary = describe_model(spark, str(tmp_path), "v9").first()
    assert summary.size_mb > 0 and summary.parameter_count > 1 and ";" in summary.tokens
    token_id_pairs = set(zip(summary.tokens, summary.input_ids, strict=True))
    assert len(token_id_pairs) == len(set(summary.input_ids)) <= summary.vocab_size


def test_save_overwrites_existing_version(spark, awkward_dir, tmp_path):
    for kind in ("naive_bayes", "word_weights"):
        store.save_model(
            spark, make_model(spark, awkward_dir, kind), str(tmp_path), "v1.0"
        )
    assert type(store.load_model(spark, str(tmp_path))) is WordWeights


@pytest.mark.parametrize("part", store.MODEL_COMPONENTS)
def test_load_reports_missing_component(spark, awkward_dir, tmp_path, part):
    model = make_model(spark, awkward_dir, "word_weights")
    store.save_model(spark, model, str(tmp_path / "whole"), "v1.0")
    shutil.copytree(
        tmp_path / "whole", tmp_path / "partial", ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(FileNotFoundError, match=f"not found: .*/{part}$"):
        store.load_model(spark, str(tmp_path / "partial"))


def test_load_reports_missing_shared_vocabulary(spark, awkward_dir, tmp_path):
    shutil.copy(Path(awkward_dir, "model_versions.parquet"), tmp_path)
    with pytest.raises(FileNotFoundError, match="Tokenizer not found: .*vocab_tokens"):
        store.load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("version", "error", "message"),
    [
        ("unheard_of", FileNotFoundError, "unheard_of not found"),
        ("gone", FileNotFoundError, "gone are missing"),
        ("no_bias", FileNotFoundError, "no_bias are missing"),
        ("three_way", ValueError, "three_way has 3 outputs"),
    ],
)
def test_load_rejects_invalid_version(spark, awkward_dir, version, error, message):
    with pytest.raises(error, match=message):
        store.load_model(spark, awkward_dir, version)


def test_tokenizer_rejects_vocabulary_missing_special_tokens(spark):
    with pytest.raises(ValueError, match=r"\[UNK\]"):
        Tokenizer(spark.createDataFrame([("[PAD]", 0)], ["token", "token_id"]))


def test_scorer_errors_are_isolated_to_failing_rows(spark):
    def scorer(batch):
        if "boom" in batch:
            raise KeyError("no such token")
        return [[0.0, float("inf") if text == "huge" else 2.0] for text in batch]

    valid_texts = [f"ok {i}" for i in range(100)]
    df = spark.createDataFrame(
        [(text,) for text in [*valid_texts, "boom", "huge", None]], ["text"]
    )
    scored_df = score_texts(
        df.coalesce(1), ["text"], ExternalModel("fussy", lambda: scorer)
    )
    assert_same_rows(
        scored_df.select("text", "prob_unsafe", "prediction", "error"),
        [
            *((text, 1 / (1 + np.exp(-2)), 1, None) for text in valid_texts),
            ("boom", 0.5, 0, "KeyError: 'no such token'"),
            ("huge", 0.5, 0, NON_FINITE_ERROR),
            (None, 0.5, 0, NULL_TEXT_ERROR),
        ],
    )


def test_scorer_with_three_outputs_is_rejected_at_construction():
    with pytest.raises(ValueError, match="3 outputs"):
        ExternalModel("wide", lambda: lambda batch: np.zeros((len(batch), 3)))
