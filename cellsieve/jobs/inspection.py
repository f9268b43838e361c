"""Inspection job: validate saved models and run an example string through them."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import INSPECTION_EXAMPLE, THRESHOLD
from cellsieve.functions.probability import sigmoid, unsafe_logit
from cellsieve.functions.vectors import dot, vector_literal
from cellsieve.models.base import Model
from cellsieve.models.mean_embedding import STATUS_EXPR
from cellsieve.models.store import load_model, model_size_bytes, read_shared_tokens
from cellsieve.operators.encoding import Tokenizer
from cellsieve.operators.scoring import score_texts
from cellsieve.sources.tables import read_table


def score_example(
    spark: SparkSession, model: Model, text: str, threshold: float = THRESHOLD
) -> Row:
    """Score a single string using the same code path as table scoring."""
    return (
        score_texts(_single_text_df(spark, text), ["id"], model, threshold)
        .drop("id")
        .first()
    )


def describe_model(
    spark: SparkSession,
    models_dir: str,
    version: str,
    example: str = INSPECTION_EXAMPLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return a model version's metadata, with its tokenization and prediction for ``example``."""
    model = load_model(spark, models_dir, version)
    model_info = model.anatomy(example)
    fields = {
        "model_version string": version,
        "kind string": type(model).__name__,
        "settings map<string, string>": {
            k: str(v) for k, v in model_info.settings.items()
        },
        "special_tokens map<string, bigint>": model_info.special_tokens,
        "vocab_size bigint": model_info.vocab_size,
        "parameters map<string, bigint>": model_info.parameters,
        "parameter_count bigint": sum(model_info.parameters.values()) or None,
        "size_mb double": model_size_bytes(spark, models_dir, version) / 1e6,
        "example string": example,
        "tokens array<string>": model_info.tokens,
        "input_ids array<bigint>": model_info.input_ids,
        "attention_mask array<int>": [1] * len(model_info.tokens),
        "decoded string": " ".join(model_info.tokens),
    }
    scored_row = score_example(spark, model, example, threshold)
    for column_ddl in ("prob_unsafe double", "prediction int", "error string"):
        fields[column_ddl] = scored_row[column_ddl.split()[0]]
    return spark.createDataFrame([tuple(fields.values())], ", ".join(fields))


def inspect_models(
    spark: SparkSession, models_dir: str, example: str = INSPECTION_EXAMPLE
) -> DataFrame:
    """Describe each model in model_versions and use it to encode, decode and score ``example``."""
    tokens_df = read_shared_tokens(spark, models_dir)
    vocab_size, num_embedding_params = tokens_df.selectExpr(
        "count(*)", "sum(array_size(embedding))"
    ).first()
    tokenizer = Tokenizer(tokens_df)
    encoded = tokenizer.decode(
        tokenizer.encode(_single_text_df(spark, example), ["id"]), ["id"]
    ).first()
    pooled = _mean_embedding(tokens_df, encoded.input_ids)
    outputs = F.zip_with(
        "head_weights", "head_bias", lambda weights, bias: dot(weights, pooled) + bias
    )
    param_count_expr = (
        f"{num_embedding_params}L + size(flatten(head_weights)) + size(head_bias)"
    )
    return (
        read_table(spark, models_dir, "model_versions")
        .withColumns({"status": F.expr(STATUS_EXPR), "outputs": outputs})
        .withColumn("logit", F.when(F.expr("status = 'ok'"), unsafe_logit("outputs")))
        .select(
            "model_version",
            "num_labels",
            "status",
            F.expr(f"{vocab_size}L AS vocab_size"),
            F.expr(
                f"IF(status = 'missing', NULL, {param_count_expr}) AS parameter_count"
            ),
            F.lit(encoded.input_ids).cast("array<bigint>").alias("example_ids"),
            F.lit(encoded.decoded).alias("example_decoded"),
            sigmoid("logit").alias("example_prob"),
        )
    )


def _mean_embedding(tokens_df: DataFrame, token_ids: list[int]) -> Column:
    """Return the mean embedding of the given tokens, or null if any embedding is null."""
    embeddings_df = tokens_df.where(F.col("token_id").isin(token_ids)).select(
        "token_id", "embedding"
    )
    embeddings = dict(embeddings_df.collect())
    if None in embeddings.values():
        return F.lit(None).cast("array<double>")
    return vector_literal(
        np.mean([embeddings[token_id] for token_id in token_ids], axis=0)
    )


def _single_text_df(spark: SparkSession, text: str) -> DataFrame:
    return spark.range(1, numPartitions=1).withColumn("text", F.lit(text))
