"""Two-dimensional projections of embeddings for visualisation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.batch_math import to_matrix
from cellsieve.functions.probability import all_finite
from cellsieve.functions.vectors import dot, vector_literal
from cellsieve.operators.passes import single_pass


def with_pca_projection(df: DataFrame, dimensions: int) -> DataFrame:
    """Project each centred ``embedding`` onto the top two principal components as ``x`` and ``y``.

    Rows are dropped unless their embedding has exactly ``dimensions`` values, all finite. Each
    component's sign is chosen so its largest-magnitude loading is positive, for reproducibility.
    """
    valid_df = df.where(
        F.expr(f"size(embedding) = {dimensions}") & all_finite("embedding")
    )
    first_row = valid_df.select("embedding").first()
    if first_row is None:
        return valid_df.selectExpr("*", "0D AS x", "0D AS y")

    def compute_moments(batch: pa.RecordBatch, origin: np.ndarray) -> np.ndarray:
        shifted = to_matrix(batch["embedding"], dimensions) - origin
        return np.concatenate(
            [[len(batch)], shifted.sum(axis=0), (shifted.T @ shifted).ravel()]
        )

    # Shift by one of the embeddings for numerical stability when the data is far from zero.
    sums = single_pass(
        valid_df.select("embedding"), compute_moments, np.array(first_row.embedding)
    )
    mean_offset, second_moments = np.split(sums[1:] / sums[0], [dimensions])
    covariance = second_moments.reshape(dimensions, dimensions) - np.outer(
        mean_offset, mean_offset
    )
    components = np.linalg.eigh(covariance).eigenvectors[:, [-1, -2]]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    mean = first_row.embedding + mean_offset
    x, y = (
        dot("embedding", vector_literal(axis)) - float(mean @ axis)
        for axis in components.T
    )
    return valid_df.withColumns({"x": x, "y": y})
