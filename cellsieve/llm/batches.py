"""Executor-side text utilities: size-bounded batch slicing, tokenization, and 64-bit hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cellsieve.functions.batch_words import owners

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# Intermediate arrays use tens of times this much memory. A single longer text is never split.
SLICE_BYTES = 2**20
# Odd multipliers of the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Each running task holds several copies of its batch outside the JVM heap, and whole documents
    easily fill Spark's default of 64 MiB. The limit never splits a row or affects results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows, each with about ``target_bytes`` bytes of text.

    Unused memory is released to the OS after the last slice. Workers are reused across tasks, and
    would otherwise each retain their peak allocation.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(byte_lengths)[:-1] // target_bytes, prepend=-1)
    )
    yield from (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``df`` to produce the columns of ``schema``."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_batches(batches)
        ),
        schema,
    )


def dictionary_encode_words(token_lists: pa.ListArray) -> TokenizedBatch:
    """Dictionary-encode the tokens in each list, dropping empty strings."""
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    token_counts = np.bincount(
        owners(token_lists)[is_non_empty], minlength=len(token_lists)
    )
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        sizes_to_offsets(token_counts),
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return dictionary_encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = (
        pa.concat_arrays([texts]).cast(pa.large_binary()).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Invert :func:`to_utf8_bytes`. Any offsets on character boundaries are valid."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash non-null strings to uint64, deterministically across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(byte_strings, categorize=False)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= STEP
        combined += hashes[offset : offset + len(combined)]
    return mix_hashes(combined)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that both high and low bits depend on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * SCRAMBLE
    return mixed ^ (mixed >> 29)
