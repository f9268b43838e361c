"""Hot key detection and skew-resistant joins to lookup tables with unique keys.

Sampling only determines where rows are processed. It never affects the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cellsieve.defaults import SEED
from cellsieve.workspace import get_parallelism

BROADCAST_SETTING = "spark.cellsieve.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A split is a portion of a table small enough for one task to sort or join efficiently.
ROWS_PER_SPLIT = 2_000_000
SPLITS_PER_TASK = 8
MAX_SPLITS = 2**16
SAMPLES_PER_SPLIT = 32
MAX_SAMPLE_FRACTION = 0.1


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and check whether its size is within ``spark.cellsieve.broadcast.maxBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return estimate_table_bytes(df) <= max_bytes


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes."""
    size_exprs = [
        _value_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return df.selectExpr(f"coalesce(sum(16 + {' + '.join(size_exprs)}), 0)").first()[0]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key.

    Broadcasts ``lookup_df`` if it is small enough, and otherwise uses :func:`skew_join`.
    ``lookup_df`` is read more than once, so materialize it if it is expensive to compute.
    ``how`` must be inner, left, semi or anti.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how, sample_keys(df, keys))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, sample: pa.Table
) -> DataFrame:
    """Join to a lookup table of any size, broadcasting only its rows for hot keys in ``sample``.

    There are at most ``MAX_SPLITS`` hot keys. The remaining rows shuffle evenly and use a
    sort-merge join.
    """
    keys = list(keys)
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    is_hot = is_hot_key(sample, keys)
    hot_joined = df.where(is_hot).join(F.broadcast(lookup_df.where(is_hot)), keys, how)
    return hot_joined.unionByName(
        df.where(~is_hot).join(lookup_df.hint("merge"), keys, how)
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a random sample of about ``SAMPLES_PER_SPLIT`` rows per split."""
    row_count = df.count()
    num_splits = max(
        SPLITS_PER_TASK * get_parallelism(df.sparkSession), row_count // ROWS_PER_SPLIT
    )
    fraction = SAMPLES_PER_SPLIT * min(num_splits, MAX_SPLITS) / max(row_count, 1)
    return df.sample(min(fraction, MAX_SAMPLE_FRACTION), SEED)


def sample_keys(df: DataFrame, keys: Sequence[str], *columns: Column) -> pa.Table:
    """Collect the key hash and numeric ``columns`` of the rows from :func:`sample_for_skew`."""
    return sample_for_skew(
        df.select(F.expr(_key_hash(keys)).alias("key_hash"), *columns)
    ).toArrow()


def is_hot_key(sample: pa.Table, keys: Sequence[str]) -> Column:
    """Return a predicate for keys that fill at least one split, based on :func:`sample_keys`."""
    hashes, counts = np.unique(sample["key_hash"].to_numpy(), return_counts=True)
    hot_hashes = ", ".join(f"{value}L" for value in hashes[counts >= SAMPLES_PER_SPLIT])
    return F.expr(f"{_key_hash(keys)} IN ({hot_hashes})" if hot_hashes else "false")


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _value_size_expr(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"bigint(octet_length({value}))"
        case ArrayType(elementType=NumericType()):
            payload_size = f"8L * array_size({value})"
        case ArrayType(elementType=element_type):
            payload_size = f"aggregate({value}, 0L, (total, x) -> total + {_value_size_expr('x', element_type)})"
        case StructType():
            payload_size = " + ".join(
                _value_size_expr(f"{value}.`{f.name}`", f.dataType) for f in data_type
            )
        case _:
            return "8"
    return f"8 + coalesce({payload_size}, 0)"
