"""Save and load models using a directory layout shared by all jobs.

A model version is resolved from these locations, in order::

    <models>/<version>/<snapshot>/{model, tokenizer}     saved by a training job
    <models>/<version>/{model, tokenizer}                user-provided ONNX transformer
    <models>/{model_versions, vocab_tokens}.parquet      heads over a shared vocabulary
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MODEL_VERSION
from cellsieve.models.base import Model
from cellsieve.models.external import load_onnx_transformer
from cellsieve.models.mean_embedding import (
    STATUS_EXPR,
    Head,
    HeadScorer,
    MeanEmbeddingModel,
)
from cellsieve.models.text_classifier import TextClassifier
from cellsieve.models.word_weights import NaiveBayes, WordWeights
from cellsieve.operators.skew import estimate_table_bytes
from cellsieve.sources import files
from cellsieve.sources.snapshots import get_latest_snapshot, new_snapshot
from cellsieve.sources.tables import read_table, get_table_path

log = logging.getLogger(__name__)

MAX_HEADS_BYTES = 2**20
MODEL_COMPONENTS = ("model", "tokenizer")
MODEL_CLASSES = {
    "mean_embedding": MeanEmbeddingModel,
    "naive_bayes": NaiveBayes,
    "text_classifier": TextClassifier,
    "word_weights": WordWeights,
}


def save_model(spark: SparkSession, model: Model, models_dir: str, version: str) -> str:
    """Save the model and tokenizer, replacing any earlier save, and return the snapshot path."""
    (model_type,) = (
        name
        for name, model_class in MODEL_CLASSES.items()
        if type(model) is model_class
    )
    with new_snapshot(spark, f"{models_dir}/{version}") as snapshot_dir:
        model.save(f"{snapshot_dir}/model", f"{snapshot_dir}/tokenizer")
        files.write_bytes(spark, f"{snapshot_dir}/kind", model_type.encode())
    log.info("Saved model %s in %s", version, snapshot_dir)
    return snapshot_dir


def load_model(
    spark: SparkSession, models_dir: str, version: str = MODEL_VERSION
) -> Model:
    """Load a model version of any type, raising an error if it is missing or unsupported."""
    version_dir = f"{models_dir}/{version}"
    if snapshot_dir := get_latest_snapshot(spark, version_dir):
        model_type = files.read_bytes(spark, f"{snapshot_dir}/kind").decode()
        return _load_components(spark, snapshot_dir, MODEL_CLASSES[model_type].load)
    if set(MODEL_COMPONENTS) & set(files.list_directory(spark, version_dir)):
        return _load_components(spark, version_dir, load_onnx_transformer)
    row = None
    if files.exists(spark, get_table_path(models_dir, "model_versions")):
        versions_df = read_table(spark, models_dir, "model_versions")
        row = versions_df.where(F.col("model_version") == version).first()
    if row is None:
        raise FileNotFoundError(f"Model {version} not found in {models_dir}")
    return MeanEmbeddingModel(read_shared_tokens(spark, models_dir), Head.from_row(row))


def model_size_bytes(spark: SparkSession, models_dir: str, version: str) -> int:
    """Return the total size in bytes of the files a model version is loaded from."""
    version_dir = f"{models_dir}/{version}"
    base_dir = get_latest_snapshot(spark, version_dir) or version_dir
    paths = [f"{base_dir}/{component}" for component in MODEL_COMPONENTS]
    if not files.exists(spark, paths[0]):
        paths = [
            get_table_path(models_dir, name)
            for name in ("model_versions", "vocab_tokens")
        ]
    return sum(files.get_size_bytes(spark, path) for path in paths)


def read_shared_tokens(spark: SparkSession, models_dir: str) -> DataFrame:
    """Read the vocabulary and embeddings shared by all heads in model_versions."""
    path = get_table_path(models_dir, "vocab_tokens")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Tokenizer not found: {path}")
    return read_table(spark, models_dir, "vocab_tokens")


def load_usable_heads(spark: SparkSession, models_dir: str) -> HeadScorer:
    """Load all valid heads in model_versions into one scorer, logging any that are skipped."""
    versions_df = read_table(spark, models_dir, "model_versions").selectExpr(
        "*", f"{STATUS_EXPR} status"
    )
    if estimate_table_bytes(versions_df) > MAX_HEADS_BYTES:
        raise ValueError(
            f"{models_dir} has too many models to score with all of them at once"
        )
    heads = []
    for row in versions_df.collect():
        if row.status == "ok":
            heads.append(Head.from_row(row))
        else:
            log.warning("Model %s is left out as %s", row.model_version, row.status)
    return HeadScorer(read_shared_tokens(spark, models_dir), heads)


def _load_components(
    spark: SparkSession,
    base_dir: str,
    loader: Callable[[SparkSession, str, str], Model],
) -> Model:
    for component in MODEL_COMPONENTS:
        if not files.exists(spark, f"{base_dir}/{component}"):
            raise FileNotFoundError(
                f"{component.capitalize()} not found: {base_dir}/{component}"
            )
    return loader(spark, f"{base_dir}/model", f"{base_dir}/tokenizer")
