"""Models that apply a linear head to mean-pooled token embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_TOKENS
from cellsieve.functions.vectors import dot, vector_literal
from cellsieve.models.base import (
    NULL_TEXT_ERROR,
    SUPPORTED_OUTPUTS,
    ModelDescription,
    Model,
    validate_output_count,
)
from cellsieve.operators.encoding import (
    END,
    START,
    UNKNOWN,
    Tokenizer,
    get_special_token_values,
)
from cellsieve.operators.lookup import Lookup
from cellsieve.sources.tables import SCHEMAS

MISSING_EMBEDDING_ERROR = "a token has no embedding"

# Status indicating whether a model_versions row is usable.
STATUS_EXPR = f"""CASE
    WHEN size(head_weights) = 0 OR size(head_bias) = 0 THEN 'missing'
    WHEN num_labels NOT IN {SUPPORTED_OUTPUTS} THEN 'unsupported'
    ELSE 'ok'
END"""


@dataclass(frozen=True)
class Head:
    """Weights and bias that map a mean embedding to the log odds of class 1."""

    version: str
    weights: np.ndarray
    bias: float

    @classmethod
    def from_row(cls, row: Row) -> "Head":
        """Build a head from a model_versions row; two outputs are reduced to their difference."""
        if not row.head_weights or not row.head_bias:
            raise FileNotFoundError(
                f"The weights of model {row.model_version} are missing"
            )
        validate_output_count(row.model_version, row.num_labels)
        signs = np.array([-1.0, 1.0][-row.num_labels :])
        return cls(
            row.model_version, signs @ row.head_weights, float(signs @ row.head_bias)
        )


class HeadScorer:
    """Scores texts in one pass with multiple heads that share a vocabulary.

    A text is encoded as [CLS], its words up to the token limit, and [SEP]. Heads are linear, so
    their dot products are precomputed per vocabulary token and only need averaging for each text.
    """

    def __init__(self, tokens: DataFrame, heads: Sequence[Head]):
        self.heads = list(heads)
        # A missing embedding becomes NaN, which propagates to the sums. The last entry counts words.
        products = [
            F.coalesce(dot("embedding", vector_literal(h.weights)), F.lit(np.nan))
            for h in heads
        ]
        self._products = Lookup(tokens.select("token", F.array(*products, F.lit(1.0))))
        self._special = get_special_token_values(self._products)
        self.in_place = self._products.in_place

    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a ``logits`` array with one entry per head, or null if the row cannot be scored."""
        with_sums = self._products.with_word_sums(
            df, key, "_sums", self._special[UNKNOWN], max_words=MAX_TOKENS - 2
        )
        special_token_sums = np.add(self._special[START], self._special[END])
        logits = ", ".join(
            f"(_sums[{i}] + {special_token_sums[i]}D) / (_sums[{len(self.heads)}] + 2) + {head.bias}D"
            for i, head in enumerate(self.heads)
        )
        is_scorable = "text IS NOT NULL AND NOT isnan(_sums[0])"
        return with_sums.selectExpr(
            *df.columns, f"IF({is_scorable}, array({logits}), NULL) AS logits"
        )


class MeanEmbeddingModel(Model):
    """A classifier made up of a (token_id, token, embedding) table and one linear head."""

    def __init__(self, tokens: DataFrame, head: Head):
        self.tokens, self.head = tokens, head

    @cached_property
    def _scorer(self) -> HeadScorer:
        return HeadScorer(self.tokens, [self.head])

    @property
    def is_cheap(self) -> bool:
        return self._scorer.in_place

    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._scorer.with_logits(df, key).selectExpr(
            *df.columns,
            "logits[0] AS logit",
            f"IF(logits[0] IS NULL, nvl2(text, '{MISSING_EMBEDDING_ERROR}', '{NULL_TEXT_ERROR}'), NULL) AS error",
        )

    def anatomy(self, example: str) -> ModelDescription:
        embedding_dim = len(self.head.weights)
        num_embeddings = self.tokens.where("embedding IS NOT NULL").count()
        return ModelDescription(
            {"width": embedding_dim, "max_tokens": MAX_TOKENS, "pooling": "mean"},
            {
                "embeddings": num_embeddings * embedding_dim,
                "head_weights": embedding_dim,
                "head_bias": 1,
            },
            **Tokenizer(self.tokens).describe(example),
        )

    def save(self, model_dir: str, tokenizer_dir: str) -> None:
        """Write the head as a row of model_versions and the tokens as vocab_tokens."""
        head = self.tokens.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.head.version).alias("model_version"),
            F.lit(1).alias("num_labels"),
            F.array(vector_literal(self.head.weights).cast("array<float>")).alias(
                "head_weights"
            ),
            vector_literal([self.head.bias]).cast("array<float>").alias("head_bias"),
        )
        head.write.parquet(model_dir)
        self.tokens.write.parquet(tokenizer_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, tokenizer_dir: str
    ) -> "MeanEmbeddingModel":
        """Load a model written by :meth:`save`."""
        head = spark.read.schema(SCHEMAS["model_versions"]).parquet(model_dir).first()
        tokens = spark.read.schema(SCHEMAS["vocab_tokens"]).parquet(tokenizer_dir)
        return cls(tokens, Head.from_row(head))
