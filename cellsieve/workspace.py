"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHARED_FOLDER_ENV_VAR = "CELLSIEVE_SHARED_DIR"
MAX_CONCURRENT_ACTIONS = 8
MAX_TASK_WAVES = 4


def configure_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, and make checkpoints go there.

    Only a session on a single machine may leave the setting out. It then uses the folder in
    ``CELLSIEVE_SHARED_DIR``, or else one inside its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = (
            os.environ.get(SHARED_FOLDER_ENV_VAR) or f"{warehouse_dir}/cellsieve-shared"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{configure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Best for tables that are read in full."""
    configure_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for large tables read with column pruning."""
    path = new_temp_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions so the number of per-task results stays bounded as the data grows."""
    return df.coalesce(MAX_TASK_WAVES * get_parallelism(df.sparkSession))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
