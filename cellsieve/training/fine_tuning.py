"""Fine-tune a saved mean-embedding model on rows with ``text`` and a binary ``target``."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import EPOCHS, MAX_TOKENS, WEIGHT_DECAY
from cellsieve.functions.batch_math import to_matrix, log_loss, sigmoid
from cellsieve.functions.batch_words import list_lengths, owners
from cellsieve.functions.vectors import vector_literal
from cellsieve.models.mean_embedding import Head, MeanEmbeddingModel
from cellsieve.operators.encoding import (
    END,
    START,
    UNKNOWN,
    Tokenizer,
    get_special_token_values,
)
from cellsieve.operators.lookup import Lookup
from cellsieve.operators.passes import repeated_passes
from cellsieve.training.embeddings import EmbeddingTable
from cellsieve.training.steps import AdamW

LEARNING_RATE = 0.02


@dataclass(frozen=True)
class EpochResult:
    """Head parameters and mean training log loss after an epoch."""

    epoch_no: int
    row_count: int
    loss: float
    bias: float
    weights: list[float]


def tune_head(
    texts: DataFrame,
    key: Sequence[str],
    model: MeanEmbeddingModel,
    epochs: int = EPOCHS,
    decay: float = WEIGHT_DECAY,
) -> list[EpochResult]:
    """Train the head on frozen embeddings with full-batch gradient descent (learning rate 1).

    Epoch 0 reports the initial model. Rows the model cannot score are skipped; if none remain,
    the result is an empty list.
    """

    def compute_batch_sums(batch: pa.RecordBatch, head: np.ndarray) -> np.ndarray:
        means = to_matrix(batch["mean"], len(head))
        target = batch["target"].to_numpy()
        logits = means @ head
        totals = [len(target), log_loss(logits, target).sum()]
        return np.append(totals, (sigmoid(logits) - target) @ means)

    head, history = np.append(model.head.weights, model.head.bias), []
    with repeated_passes(_mean_embeddings(texts, key, model)) as run_pass:
        for epoch_no in range(epochs + 1):
            if (sums := run_pass(compute_batch_sums, head)) is None:
                break
            *weights, bias = head.tolist()
            history.append(
                EpochResult(
                    epoch_no, int(sums[0]), float(sums[1] / sums[0]), bias, weights
                )
            )
            head = head - sums[2:] / sums[0] - decay * np.append(weights, 0)
    return history


def tune_embeddings(
    texts: DataFrame,
    key: Sequence[str],
    model: MeanEmbeddingModel,
    version: str,
    epochs: int = EPOCHS,
    decay: float = WEIGHT_DECAY,
) -> MeanEmbeddingModel:
    """Jointly fine-tune embeddings and head, with one AdamW step per epoch on all scorable rows."""
    table = EmbeddingTable(model.tokens)
    weights = {
        "tokens": table.matrix.astype(float),
        "head": model.head.weights.copy(),
        "bias": np.array([model.head.bias]),
    }
    # A large epsilon damps updates to tokens seen only once or twice, relative to frequent ones.
    optimiser = AdamW(weights, decay, epsilon=1e-4)
    with _token_gradient_pass(texts, key, table) as evaluate:
        for _ in range(epochs):
            _, _, logit_grads = evaluate(
                weights["tokens"] @ weights["head"] + weights["bias"]
            )
            gradients = {
                "tokens": (..., np.outer(logit_grads, weights["head"])),
                "head": (..., logit_grads @ weights["tokens"]),
                "bias": (..., logit_grads.sum()),
            }
            optimiser.step(gradients, LEARNING_RATE)
    # Models are saved as float32, so round now to get the same scores before and after saving.
    rounded = {
        name: values.astype(np.float32).astype(float)
        for name, values in weights.items()
    }
    head = Head(version, rounded["head"], float(rounded["bias"][0]))
    return MeanEmbeddingModel(table.with_embeddings(weights["tokens"]), head)


def _mean_embeddings(
    texts: DataFrame, key: Sequence[str], model: MeanEmbeddingModel
) -> DataFrame:
    """Return each scorable text's target and ``mean`` embedding, with 1 appended for the bias."""
    # A missing embedding propagates NaN into the sums. The last element is the token count.
    embedding = F.coalesce(
        "embedding", F.array_repeat(F.lit(math.nan), len(model.head.weights))
    )
    lookup = Lookup(model.tokens.select("token", F.array_append(embedding, 1.0)))
    special = get_special_token_values(lookup)
    sums_df = lookup.with_word_sums(
        texts, key, "sums", special[UNKNOWN], max_words=MAX_TOKENS - 2
    )
    start_end_sum = vector_literal(np.add(special[START], special[END]))
    count = F.element_at("sums", -1) + 2
    mean = F.zip_with("sums", start_end_sum, lambda x, y: (x + y) / count)
    return sums_df.where("NOT isnan(sums[0])").select("target", mean.alias("mean"))


@contextmanager
def _token_gradient_pass(
    texts: DataFrame, key: Sequence[str], table: EmbeddingTable
) -> Iterator[Callable[[np.ndarray], tuple[int, float, np.ndarray]]]:
    """Yield a function that computes the loss and gradient in one pass over the texts.

    A text's logit is the mean of its token logits. Given the token logits, the function returns
    the scorable row count, the mean loss and its gradient with respect to each token logit. The
    head and embedding gradients both derive from that gradient, so tasks never need the embeddings.
    """

    def compute_batch_sums(
        batch: pa.RecordBatch, token_logits: np.ndarray
    ) -> np.ndarray:
        ids = batch["input_ids"]
        target = batch["target"].to_numpy()
        tokens = ids.flatten().to_numpy()
        row_indices = owners(ids)
        lengths = list_lengths(ids)
        logits = np.bincount(row_indices, token_logits[tokens]) / lengths
        is_scorable = ~np.isnan(logits)
        row_grads = np.where(is_scorable, sigmoid(logits) - target, 0) / lengths
        totals = [
            is_scorable.sum(),
            log_loss(logits[is_scorable], target[is_scorable]).sum(),
        ]
        return np.append(
            totals, np.bincount(tokens, row_grads[row_indices], len(token_logits))
        )

    def evaluate(token_logits: np.ndarray) -> tuple[int, float, np.ndarray]:
        sums = run_pass(
            compute_batch_sums, np.where(table.missing, np.nan, token_logits)
        )
        if sums is None or not sums[0]:
            return 0, math.nan, np.zeros(len(token_logits))
        return int(sums[0]), float(sums[1] / sums[0]), sums[2:] / sums[0]

    encoded_df = Tokenizer(table.by_row()).encode(texts, key)
    with repeated_passes(encoded_df.select("input_ids", "target")) as run_pass:
        yield evaluate
