"""Compare the optimisers against dense single-machine reference solutions."""

import numpy as np
import pytest

from cellsieve.jobs import train
from cellsieve.models.word_weights import BIAS_TOKEN
from cellsieve.operators import passes
from cellsieve.plans import evaluation_data, training
from cellsieve.training import logistic
from cellsieve.training.logistic import TOLERANCE, fit_logistic
from tests.helpers import mean_log_loss, plain_words, settings, read_table_rows


class DenseProblem:
    """Logistic regression on a dense document-term matrix, small enough for Newton's method."""

    def __init__(self, data_dir):
        rows = [
            row
            for row in read_table_rows(data_dir, "training_rows")
            if row["note"] in (0, 1)
        ]
        self.texts = ["nan" if row["label"] is None else row["label"] for row in rows]
        self.targets = np.array([row["note"] for row in rows])
        self.words = [
            BIAS_TOKEN,
            *{word for text in self.texts for word in plain_words(text)},
        ]
        self.x = self.features(self.texts)

    def features(self, texts):
        word_sets = [{BIAS_TOKEN, *plain_words(text)} for text in texts]
        return np.array(
            [[word in words for word in self.words] for words in word_sets], float
        )

    def objective(self, weights, decay):
        loss = mean_log_loss(self.targets, 1 / (1 + np.exp(-self.x @ weights)))
        return loss + decay / 2 * weights[1:] @ weights[1:]

    def solve(self, decay):
        weights = np.zeros(self.x.shape[1])
        penalty = np.append(0, np.full(len(weights) - 1, decay))
        for _ in range(20):
            p = 1 / (1 + np.exp(-self.x @ weights))
            gradient = (p - self.targets) @ self.x / len(p) + penalty * weights
            hessian = self.x.T * (p * (1 - p)) @ self.x / len(p) + np.diag(penalty)
            weights -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-12
        return weights

    def column(self, df, name):
        return df.toPandas().set_index("word")[name].loc[self.words].to_numpy()


@pytest.fixture(scope="module", params=["awkward_dir", "tiny_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_word_weights_minimise_objective(spark, data_dir):
    problem = DenseProblem(data_dir)
    weights_df = training.logistic_word_weights(spark, data_dir)
    assert weights_df.count() == len(problem.words)
    assert (
        problem.column(weights_df, "text_count").tolist()
        == problem.x.sum(axis=0).tolist()
    )
    optimum = problem.objective(problem.solve(0.001), 0.001)
    assert problem.objective(problem.column(weights_df, "weight"), 0.001) < optimum * (
        1 + TOLERANCE
    )


def test_fit_matches_reference_without_vocabulary_broadcast(
    spark, tiny_dir, no_broadcast
):
    problem, decay = DenseProblem(tiny_dir), 0.1
    fits = fit_logistic(
        training.prepare_training_rows(spark, tiny_dir).repartition(3), [decay]
    )
    optimum = problem.objective(problem.solve(decay), decay)
    actual = problem.objective(problem.column(fits.model(0).table, "weight"), decay)
    assert optimum <= actual <= fits.objectives[0] + 1e-12 < optimum * (1 + TOLERANCE)


def test_fit_matches_reference_with_large_vocabulary_and_low_decay(spark, tiny_dir):
    problem = DenseProblem(tiny_dir)
    decay = 1e-4
    num_extra_words = 400
    rows = [
        (
            " ".join([text, *(f"only{i}x{j}" for j in range(num_extra_words))]),
            int(target),
        )
        for i, (text, target) in enumerate(zip(problem.texts, problem.targets))
    ]
    fits = fit_logistic(spark.createDataFrame(rows, ["text", "target"]), [decay])
    assert fits.table.count() > 2**17

    # Words unique to a text get equal weights, so they act as one feature scaled by their L2 norm.
    problem.x = np.hstack([problem.x, np.sqrt(num_extra_words) * np.eye(len(rows))])
    weights = problem.solve(decay)
    assert fits.objectives[0] == pytest.approx(
        problem.objective(weights, decay), rel=TOLERANCE
    )
    validation_df = evaluation_data.load_test_rows(spark, tiny_dir).where(
        "target IN (0, 1)"
    )
    validation_pdf = validation_df.toPandas()
    logits = problem.features(validation_pdf.label) @ weights[: len(problem.words)]
    (loss,) = fits.losses(validation_df.withColumnRenamed("label", "text"), ["row_id"])
    assert loss == pytest.approx(
        mean_log_loss(validation_pdf.target, 1 / (1 + np.exp(-logits))), rel=0.003
    )


def test_non_converging_fit_writes_no_output(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    corpus_df = training.prepare_training_rows(spark, tiny_dir)
    with pytest.raises(RuntimeError, match="did not converge"):
        train.choose_weight_decay(
            corpus_df, corpus_df, ["id"], str(tmp_path), exponents=[-4]
        )
    assert not list(tmp_path.iterdir())


def test_selected_weight_decay_matches_reference(spark, data_dir):
    problem = DenseProblem(data_dir)
    test_pdf = evaluation_data.load_test_rows(spark, data_dir).toPandas()
    validation_pdf = test_pdf[
        (test_pdf.test_set == "sheets") & test_pdf.target.isin([0, 1])
    ]
    features = problem.features(validation_pdf.label.str[:512])
    results = training.tune_weight_decay(spark, data_dir).collect()
    losses = {}
    for exponent, objective, validation_loss, _ in results:
        weights = problem.solve(10.0**exponent)
        losses[exponent] = mean_log_loss(
            validation_pdf.target, 1 / (1 + np.exp(-features @ weights))
        )
        assert objective == pytest.approx(
            problem.objective(weights, 10.0**exponent), rel=TOLERANCE
        )
        assert validation_loss == pytest.approx(losses[exponent], rel=0.003)
    assert [row.decay_exponent for row in results if row.chosen] == [
        min(losses, key=losses.get)
    ]


def test_head_tuning_matches_full_batch_gradient_descent(spark, data_dir):
    problem = DenseProblem(data_dir)
    embeddings = {
        row["token"]: row["embedding"]
        for row in read_table_rows(data_dir, "vocab_tokens")
    }
    embedded_texts = [
        [
            embeddings.get(word, embeddings["[UNK]"])
            for word in ["[CLS]", *words[:510], "[SEP]"]
        ]
        for words in map(plain_words, problem.texts)
    ]
    x = np.array(
        [np.mean(vectors, axis=0) for vectors in embedded_texts if None not in vectors]
    )
    y = problem.targets[[None not in vectors for vectors in embedded_texts]]
    head = next(
        r
        for r in read_table_rows(data_dir, "model_versions")
        if r["model_version"] == "v1.2"
    )
    weights = np.array(head["head_weights"][0])
    bias = head["head_bias"][0]

    epochs = sorted(training.fine_tune_head(spark, data_dir).collect())
    assert [epoch.epoch_no for epoch in epochs] == list(range(11))
    for epoch in epochs:
        p = 1 / (1 + np.exp(-x @ weights - bias))
        expected = [len(y), mean_log_loss(y, p), bias, *weights]
        assert [*epoch[1:4], *epoch.weights] == pytest.approx(expected, rel=1e-9)
        weights = 0.999 * weights - (p - y) @ x / len(y)
        bias = bias - (p - y).mean()


def test_tree_aggregation_sums_partial_vectors(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        total = passes.single_pass(
            spark.range(1000, numPartitions=20),
            lambda batch, factor: np.array(
                [len(batch), factor * batch["id"].to_numpy().sum()]
            ),
            2,
        )
    assert total.tolist() == [1000, 999_000]
