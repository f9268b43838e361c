"""Vectorized numeric helpers for NumPy and Arrow batches."""

import numpy as np
import pyarrow as pa


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each row's natural log loss against its 0/1 target."""
    return np.logaddexp(0, logits) - targets * logits


def to_matrix(vectors: pa.ListArray, num_cols: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_cols)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
