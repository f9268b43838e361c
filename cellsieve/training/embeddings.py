"""A trainable in-memory copy of a vocabulary's embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellsieve.functions.batch_math import to_list_array, to_matrix
from cellsieve.operators.skew import estimate_table_bytes

# Embeddings are model weights, so their size depends on the model, not on the training data.
MAX_TRAINABLE_BYTES = 512 * 2**20


class EmbeddingTable:
    """A vocabulary's embedding matrix, ordered by token_id. Null embeddings become zero rows."""

    def __init__(self, tokens: DataFrame):
        if (size_bytes := estimate_table_bytes(tokens)) > MAX_TRAINABLE_BYTES:
            raise ValueError(f"Embeddings of {size_bytes} bytes are too large to train")
        self._spark = tokens.sparkSession
        self._tokens = tokens.toArrow().sort_by("token_id")
        embeddings = self._tokens["embedding"].combine_chunks()
        self.missing = embeddings.is_null().to_numpy(zero_copy_only=False)
        embedding_dim = len(embeddings.drop_null()[0])
        self.matrix = np.zeros((len(embeddings), embedding_dim), np.float32)
        self.matrix[~self.missing] = to_matrix(embeddings, embedding_dim)

    def by_row(self) -> DataFrame:
        """Return the vocabulary with each token_id replaced by its row index in the matrix."""
        indexed_tokens = {
            "token_id": np.arange(len(self.matrix)),
            "token": self._tokens["token"],
        }
        return self._spark.createDataFrame(pa.table(indexed_tokens))

    def with_embeddings(self, matrix: np.ndarray) -> DataFrame:
        """Return the original table with embeddings from ``matrix``, preserving nulls."""
        row_indices = pa.array(np.arange(len(matrix)), mask=self.missing)
        embeddings = to_list_array(matrix.astype(np.float32)).take(row_indices)
        tokens = self._tokens.select(["token_id", "token"]).append_column(
            "embedding", embeddings
        )
        return self._spark.createDataFrame(tokens)
