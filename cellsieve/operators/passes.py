"""Aggregation passes that reduce a DataFrame to one summed vector, such as a loss and gradient."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.workspace import cached, get_parallelism

#: Computes a vector from a record batch and parameters. The vector and parameters must be
#: bounded in size.
BatchAggregator = Callable[[pa.RecordBatch, Any], np.ndarray]

PARTIAL_SCHEMA = "part int, total binary"
# Maximum number of partial vectors that a single process receives.
FAN_IN = 16
BATCHES_PER_PACK = 5


def single_pass(
    df: DataFrame, aggregator: BatchAggregator, params: Any, unpack: Callable = iter
) -> np.ndarray | None:
    """Sum the output of ``aggregator`` over all batches, or return None if ``df`` is empty."""
    spark = df.sparkSession
    num_tasks = max(1, min(df.rdd.getNumPartitions(), get_parallelism(spark)))
    broadcast_params = spark.sparkContext.broadcast(params)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            aggregator(batch, broadcast_params.value) for batch in unpack(batches)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(float).tobytes()]})

    partials_df = df.coalesce(num_tasks).mapInArrow(sum_partition, "total binary")
    try:
        return tree_sum(
            partials_df.withColumn("part", F.spark_partition_id()), num_tasks
        )
    finally:
        broadcast_params.destroy()


@contextmanager
def repeated_passes(
    df: DataFrame,
) -> Iterator[Callable[[BatchAggregator, Any], np.ndarray | None]]:
    """Cache ``df`` and yield a function that runs :func:`single_pass` over the cached data.

    The data is cached as serialized Arrow batches to avoid row-by-row conversion on every pass.
    Batches lost to an executor failure are recomputed from ``df``.
    """
    with cached(df.mapInArrow(_serialize_batches, "pack binary")) as serialized_df:
        yield partial(single_pass, serialized_df, unpack=_deserialize_batches)


def serialize_partial(part: int, vector: np.ndarray) -> pa.Table:
    """Serialize a vector as a single-row table with ``PARTIAL_SCHEMA``."""
    return pa.table(
        {"part": np.int32([part]), "total": [vector.astype(float).tobytes()]}
    )


def tree_sum(partials_df: DataFrame, num_parts: int) -> np.ndarray | None:
    """Sum partial vectors by tree reduction, ``FAN_IN`` at a time and in a deterministic order.

    Every ``part`` must be less than ``num_parts``.
    """

    def sum_group(key: tuple, group: pa.Table) -> pa.Table:
        return serialize_partial(key[0].as_py(), _sum_partials(group))

    while num_parts > FAN_IN:
        num_parts = math.ceil(num_parts / FAN_IN)
        grouped = partials_df.withColumn(
            "parent", F.expr(f"part div {FAN_IN}")
        ).groupBy("parent")
        partials_df = grouped.applyInArrow(sum_group, PARTIAL_SCHEMA)
    final_partials = partials_df.toArrow()
    return _sum_partials(final_partials) if len(final_partials) else None


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer()) for total in partials.sort_by("part")["total"]
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, BATCHES_PER_PACK):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, group[0].schema) as writer:
            writer.write_table(pa.Table.from_batches(group).combine_chunks())
        yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["pack"]:
            yield from pa.ipc.open_stream(payload.as_buffer())
