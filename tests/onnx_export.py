"""Export a stub transformer for tests in the same ONNX format as a user-supplied model.

The model is a single self-attention block. The graph's few protobuf messages are encoded by hand
so that the tests do not depend on the ``onnx`` package.
"""

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import BertWordPieceTokenizer

from cellsieve.models.store import load_model
from cellsieve.sources import files
from cellsieve.training.embeddings import EmbeddingTable

FLOAT, INT64 = 1, 7


def export_stub_model(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the model and tokenizer files. A token without an embedding makes the output NaN."""
    saved_model = load_model(spark, data_dir)
    embedding_table = EmbeddingTable(saved_model.tokens)
    tokens = embedding_table.by_row().orderBy("token_id").toArrow().to_pydict()
    embeddings = np.where(
        embedding_table.missing[:, None], np.nan, embedding_table.matrix
    )
    model_bytes = build_attention_model(
        embeddings, saved_model.head.weights, saved_model.head.bias
    )
    files.write_bytes(spark, f"{output_dir}/model/model.onnx", model_bytes)
    files.write_bytes(
        spark,
        f"{output_dir}/tokenizer/tokenizer.json",
        build_tokenizer_json(tokens["token"]),
    )


def build_tokenizer_json(tokens: list[str]) -> bytes:
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    return BertWordPieceTokenizer(vocabulary, strip_accents=False).to_str().encode()


def build_attention_model(
    embeddings: np.ndarray, head_weights: np.ndarray, bias: float
) -> bytes:
    """Serialize an ONNX model: masked self-attention with a residual, mean pooling, two logits."""
    initializers = {
        "embeddings": embeddings.astype(np.float32),
        "head": np.float32(np.outer(head_weights, [-0.25, 0.25])),
        "bias": np.float32([0, bias]),
        "middle_axis": np.int64([1]),
        "last_axis": np.int64([2]),
    }
    swap_last_axes = _encode_message((1, "perm"), (8, 0), (8, 2), (8, 1), (20, 7))
    nodes = [
        _encode_node("Gather", "embeddings input_ids", "embedded"),
        _encode_node(
            "Cast",
            "attention_mask",
            "mask_rows",
            _encode_message((1, "to"), (3, FLOAT), (20, 2)),
        ),
        _encode_node("Unsqueeze", "mask_rows middle_axis", "mask"),
        _encode_node("Log", "mask", "mask_penalty"),
        _encode_node("Transpose", "embedded", "keys", swap_last_axes),
        _encode_node("MatMul", "embedded keys", "affinity"),
        _encode_node("Add", "affinity mask_penalty", "masked"),
        _encode_node("Softmax", "masked", "attention"),
        _encode_node("MatMul", "attention embedded", "context"),
        _encode_node("Add", "embedded context", "hidden"),
        _encode_node("MatMul", "mask hidden", "summed"),
        _encode_node("ReduceSum", "mask last_axis", "sizes"),
        _encode_node("Div", "summed sizes", "mean"),
        _encode_node("Squeeze", "mean middle_axis", "pooled"),
        _encode_node("Gemm", "pooled head bias", "logits"),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "classifier"),
        *((5, _encode_tensor(name, values)) for name, values in initializers.items()),
        (11, _encode_value_info("input_ids", INT64, "batch", "tokens")),
        (11, _encode_value_info("attention_mask", INT64, "batch", "tokens")),
        (12, _encode_value_info("logits", FLOAT, "batch", "classes")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((1, ""), (2, 17))))


def _encode_node(op_type: str, inputs: str, output: str, *attributes: bytes) -> bytes:
    input_fields = ((1, name) for name in inputs.split())
    return _encode_message(
        *input_fields, (2, output), (4, op_type), *((5, value) for value in attributes)
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type = FLOAT if values.dtype == np.float32 else INT64
    dim_fields = ((1, size) for size in values.shape)
    return _encode_message(
        *dim_fields, (2, data_type), (8, name), (9, values.tobytes())
    )


def _encode_value_info(name: str, elem_type: int, *axes: str) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
