"""Compare batch inference with an exported transformer against an unbatched NumPy reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cellsieve.jobs.score import score_table
from cellsieve.models.base import NULL_TEXT_ERROR
from cellsieve.models.store import load_model
from cellsieve.operators.scoring import score_texts
from tests import onnx_export

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]


def test_batch_scores_match_unbatched_reference(spark, tiny_dir, tmp_path):
    head = load_model(spark, tiny_dir).head
    vocabulary = pq.read_table(f"{tiny_dir}/vocab_tokens.parquet").to_pydict()
    tokenizer = Tokenizer.from_buffer(
        onnx_export.build_tokenizer_json(vocabulary["token"])
    )
    tokenizer.enable_truncation(512)

    def compute_probability(text):
        embeddings = [
            vocabulary["embedding"][i] for i in tokenizer.encode((text or "")[:512]).ids
        ]
        if text is None or None in embeddings:
            return None
        x = np.array(embeddings)
        weights = np.exp(x @ x.T)
        hidden = x + weights / weights.sum(axis=1, keepdims=True) @ x
        return 1 / (1 + np.exp(-hidden.mean(axis=0) @ head.weights / 2 - head.bias))

    cells = pq.read_table(f"{tiny_dir}/dataset_cells.parquet").to_pylist()
    expected = {
        cell["cell_id"]: compute_probability(cell["cell_text"]) for cell in cells
    }
    onnx_export.export_stub_model(spark, tiny_dir, f"{tmp_path}/mine")
    source_path = f"{tiny_dir}/dataset_cells.parquet"
    for row in score_table(
        spark, source_path, str(tmp_path), f"{tmp_path}/scores", "mine"
    ).collect():
        expected_prob = expected.pop(row.cell_id)
        assert row.failed == (expected_prob is None) == (row.error is not None)
        assert row.prob_unsafe == pytest.approx(
            0.5 if row.failed else expected_prob, abs=1e-4
        )
    assert not expected


def test_onnx_runtime_error_is_isolated_to_failing_row(spark, tmp_path):
    # The tokenizer's vocabulary includes a token with no row in the embedding matrix.
    artifacts = {
        "model/model.onnx": onnx_export.build_attention_model(
            np.ones((5, 2)), np.ones(2), 0.0
        ),
        "tokenizer/tokenizer.json": onnx_export.build_tokenizer_json(
            [*SPECIAL_TOKENS, "ok", "boom"]
        ),
    }
    for name, content in artifacts.items():
        with pytest.raises(FileNotFoundError):
            load_model(spark, str(tmp_path), "mine")
        (tmp_path / "mine" / name).parent.mkdir(parents=True)
        (tmp_path / "mine" / name).write_bytes(content)

    texts = ["ok", "", "ok " * 2000, "🌰\x00", "ok boom", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    scored_df = score_texts(df, ["text"], load_model(spark, str(tmp_path), "mine"))
    errors = dict(scored_df.where("failed").select("text", "error").collect())
    assert errors.keys() == {"ok boom", None} and errors[None] == NULL_TEXT_ERROR
    assert "out of data bounds" in errors["ok boom"]
    model_info = load_model(spark, str(tmp_path), "mine").anatomy("ok?")
    assert (model_info.vocab_size, model_info.tokens) == (
        6,
        ["[CLS]", "ok", "[UNK]", "[SEP]"],
    )
