"""Balanced, stable sharding using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a preference order over the slots of a prime-sized lookup table, and
shards are assigned their next free slot in round-robin order. Slot counts per shard therefore
differ by at most one, and adding or removing a shard reassigns few other slots. Assigning a row
takes one hash and one lookup in the broadcast table.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.llm.columns import quoted_column_names, text_or_empty
from cellsieve.sources.snapshots import new_snapshot

LOOKUP_TABLE_SIZE = 65_537
MAX_LOOKUP_TABLE_SIZE = 2**21


def shard_names(num_shards: int) -> list[str]:
    """Return ``num_shards`` shard names. Existing names stay the same as the count grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(
    shards: Sequence[str], size: int = LOOKUP_TABLE_SIZE
) -> list[str]:
    """Return the shard assigned to each slot, ignoring order and duplicates in ``shards``.

    Keep ``size`` constant across runs, with at least 100 slots per shard.
    """
    is_prime = size > 1 and all(
        size % factor for factor in range(2, math.isqrt(size) + 1)
    )
    if not is_prime or not 0 < len(set(shards)) <= size <= MAX_LOOKUP_TABLE_SIZE:
        raise ValueError(
            f"The size must be a prime from the number of shards to {MAX_LOOKUP_TABLE_SIZE}"
        )
    shard_preferences = [
        (name, _preferences(name, size)) for name in sorted(set(shards))
    ]
    assignments = [None] * size
    for name, preferences in islice(cycle(shard_preferences), size):
        assignments[next(slot for slot in preferences if assignments[slot] is None)] = (
            name
        )
    return assignments


def with_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    size: int = LOOKUP_TABLE_SIZE,
) -> DataFrame:
    """Add or replace ``slot`` and ``shard`` without a shuffle.

    Keys are hashed as strings, so equal keys map to the same shard regardless of type, and null
    keys are treated as empty strings. All rows and other columns are preserved.
    """
    assignments = pa.table(
        {"slot": range(size), "shard": build_lookup_table(shards, size)}
    )
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(assignments))
    slot = F.pmod(F.xxhash64(text_or_empty(key)), F.lit(size))
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(lookup_df, "slot").select(
        *quoted_column_names(with_slot), "shard"
    )


def write_shards(
    df: DataFrame,
    table: str,
    shards: Sequence[str],
    key: str = "doc_id",
    size: int = LOOKUP_TABLE_SIZE,
) -> DataFrame:
    """Write a new Parquet snapshot of ``table`` partitioned by shard, and read it back.

    Large shards and hot keys are split across multiple write tasks.
    """
    sharded = with_shards(df, shards, key, size)
    with new_snapshot(df.sparkSession, table) as snapshot_dir:
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            snapshot_dir
        )
    return df.sparkSession.read.schema(sharded.schema).parquet(snapshot_dir)


def _preferences(shard_name: str, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. ``size`` is prime, so any stride visits all slots."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))
