"""Run models from other frameworks inside Spark tasks, with per-row error isolation."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import INSPECTION_EXAMPLE, MAX_TOKENS
from cellsieve.functions.probability import unsafe_logit
from cellsieve.functions.udfs import batch_udf
from cellsieve.models.base import (
    NULL_TEXT_ERROR,
    ModelDescription,
    Model,
    validate_output_count,
)
from cellsieve.operators.encoding import PAD
from cellsieve.sources import files

#: Takes texts and returns one row of raw outputs for each: (unsafe) or (safe, unsafe).
Scorer = Callable[[list[str]], np.ndarray]

INFERENCE_BATCH_SIZE = 32
NON_FINITE_ERROR = "the output is not finite"
ONNX_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
MAX_MODEL_BYTES = 2**30


class ExternalModel(Model):
    """A model backed by the scorer from ``load_scorer``, which is called once per task.

    ``tokenizer_json`` is needed only to inspect the model.
    """

    def __init__(
        self,
        name: str,
        load_scorer: Callable[[], Scorer],
        tokenizer_json: bytes | None = None,
    ):
        validate_output_count(name, len(load_scorer()([INSPECTION_EXAMPLE])[0]))
        self._load_scorer = load_scorer
        self._tokenizer_json = tokenizer_json

    def anatomy(self, example: str) -> ModelDescription:
        if self._tokenizer_json is None:
            return ModelDescription()
        tokenizer = _load_tokenizer(self._tokenizer_json)
        tokenizer.no_padding()
        encoding = tokenizer.encode(example)
        added_tokens = tokenizer.get_added_tokens_decoder()
        return ModelDescription(
            {"max_tokens": MAX_TOKENS},
            vocab_size=tokenizer.get_vocab_size(),
            special_tokens={
                token.content: i for i, token in added_tokens.items() if token.special
            },
            tokens=encoding.tokens,
            input_ids=encoding.ids,
        )

    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        load_scorer = self._load_scorer

        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = load_scorer()
            for texts in batches:
                yield _score_batch(texts, scorer)

        result = batch_udf(run_model, "struct<outputs: array<double>, error: string>")(
            "text"
        )
        error_expr = f"nvl2(text, coalesce(_result.error, '{NON_FINITE_ERROR}'), '{NULL_TEXT_ERROR}')"
        return (
            df.withColumn("_result", result)
            .withColumn("logit", unsafe_logit("_result.outputs"))
            .withColumn("error", F.expr(f"IF(logit IS NULL, {error_expr}, NULL)"))
            .drop("_result")
        )


def load_onnx_transformer(
    spark: SparkSession, model_dir: str, tokenizer_dir: str
) -> ExternalModel:
    """Load a transformer exported as ``model.onnx`` together with its ``tokenizer.json``.

    The graph may take input_ids, attention_mask and token_type_ids, and its first output must be
    the logits. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """
    paths = {
        "Model": f"{model_dir}/{ONNX_FILE}",
        "Tokenizer": f"{tokenizer_dir}/{TOKENIZER_FILE}",
    }
    for artifact, path in paths.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"{artifact} not found: {path}")
    if (
        sum(files.get_size_bytes(spark, path) for path in paths.values())
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"{model_dir} is too large to broadcast; install it on the executors and use "
            "ExternalModel with a function that opens it there"
        )
    graph, tokenizer_json = (files.read_bytes(spark, path) for path in paths.values())
    model_broadcast = spark.sparkContext.broadcast((graph, tokenizer_json))
    return ExternalModel(
        model_dir, lambda: onnx_scorer(*model_broadcast.value), tokenizer_json
    )


def onnx_scorer(graph: bytes | str, tokenizer_json: bytes) -> Scorer:
    """Return a scorer for an ONNX graph, given as bytes or as a local path."""
    import onnxruntime

    tokenizer = _load_tokenizer(tokenizer_json)
    pad_id = (
        tokenizer.padding["pad_id"] if tokenizer.padding else tokenizer.token_to_id(PAD)
    )
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    # Use a single thread, because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(graph, options)
    input_names = [tensor.name for tensor in session.get_inputs()]

    def score(texts: list[str]) -> np.ndarray:
        ids = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
        lengths = np.array([len(row) for row in ids])
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded = np.full(mask.shape, pad_id or 0, np.int64)
        padded[mask] = np.concatenate(ids)
        inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded),
        }
        return session.run(None, {name: inputs[name] for name in input_names})[
            0
        ].reshape(len(texts), -1)

    return score


def _load_tokenizer(tokenizer_json: bytes):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
    tokenizer.enable_truncation(MAX_TOKENS)
    return tokenizer


def _score_batch(texts: pa.Array, scorer: Scorer) -> pa.StructArray:
    """Score each distinct text once, batching texts of similar length to reduce padding."""
    encoded = texts.dictionary_encode()
    distinct_texts = encoded.dictionary.to_pylist()
    results = {}
    for batch in batched(sorted(distinct_texts, key=len), INFERENCE_BATCH_SIZE):
        results.update(zip(batch, _score_with_error_isolation(list(batch), scorer)))
    result_type = pa.struct({"outputs": pa.list_(pa.float64()), "error": pa.string()})
    return pa.array([results[text] for text in distinct_texts], result_type).take(
        encoded.indices
    )


def _score_with_error_isolation(
    texts: list[str], scorer: Scorer
) -> list[tuple[list | None, str | None]]:
    """Score a batch, recursively bisecting it on error to isolate the failing texts."""
    try:
        outputs = np.asarray(scorer(texts), float).reshape(len(texts), -1)
    except Exception as error:
        if len(texts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        middle = len(texts) // 2
        return _score_with_error_isolation(
            texts[:middle], scorer
        ) + _score_with_error_isolation(texts[middle:], scorer)
    return [(row, None) for row in outputs.tolist()]
