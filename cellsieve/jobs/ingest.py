"""Ingest delivered CSV files into a typed table and quarantine invalid records.

Ingestion is idempotent: each delivery is loaded once. Files from a table are keyed by id and name.
Files from a folder are also keyed by size and timestamp, so a resent file is ingested again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellsieve.operators.skew import lookup_join
from cellsieve.sources.csv_records import FILE_KEY
from cellsieve.sources.snapshots import new_snapshot, get_snapshot_chain
from cellsieve.sources.training_csv import (
    VALID_SCHEMA,
    parse_records,
    read_csv_folder,
    filter_rejected_records,
    filter_valid_records,
)
from cellsieve.workspace import materialize


@dataclass(frozen=True)
class Loaded:
    """All valid and quarantined records ingested into a folder."""

    records: DataFrame
    quarantine: DataFrame


def ingest_deliveries(deliveries_df: DataFrame, folder: str) -> Loaded:
    """Ingest files from a deliveries table, skipping those already loaded into ``folder``."""
    return _ingest_records(
        parse_records(_filter_new_files(deliveries_df, folder)), folder
    )


def ingest_folder(spark: SparkSession, csv_folder: str, folder: str) -> Loaded:
    """Ingest files from ``csv_folder``, skipping those already loaded into ``folder``."""
    return _ingest_records(
        read_csv_folder(spark, csv_folder, lambda df: _filter_new_files(df, folder)),
        folder,
    )


def read_ingested(spark: SparkSession, folder: str) -> Loaded:
    """Read the valid and quarantined records from all completed loads in ``folder``."""
    reader = spark.read.schema(f"{VALID_SCHEMA}, reason string, record string")
    records_df = reader.parquet(
        *get_snapshot_chain(spark, folder), recursiveFileLookup=True
    )
    return Loaded(filter_valid_records(records_df), filter_rejected_records(records_df))


def _filter_new_files(df: DataFrame, folder: str) -> DataFrame:
    if not get_snapshot_chain(df.sparkSession, folder):
        return df
    ingested = read_ingested(df.sparkSession, folder)
    join_keys = [name for name in FILE_KEY if name in df.columns]
    existing_df = ingested.records.select(join_keys).union(
        ingested.quarantine.select(join_keys)
    )
    return lookup_join(df, materialize(existing_df.distinct()), join_keys, "anti")


def _ingest_records(records_df: DataFrame, folder: str) -> Loaded:
    """Write valid and quarantined records in one pass and publish them atomically."""
    output_df = records_df.selectExpr(
        "*", "IF(reason IS NULL, 'records', 'quarantine') AS part"
    )
    spark = records_df.sparkSession
    with new_snapshot(spark, folder, get_snapshot_chain(spark, folder)) as snapshot_dir:
        output_df.write.partitionBy("part").parquet(snapshot_dir)
    return read_ingested(spark, folder)
