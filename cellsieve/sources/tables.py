"""Schemas and readers for the standard tables.

In the labelled source tables ``label`` is the text and ``note`` is the target. The cleaning
operators rename them to ``text`` and ``target``, which everything downstream uses.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "training_files": "file_id bigint, file_name string, content string",
    "training_rows": "id bigint, label string, note bigint",
    "test_rows": "row_id bigint, test_set string, label string, note string",
    "test_databases": "db_id bigint, file_name string, content binary",
    "dataset_cells": (
        "cell_id bigint, dataset_id bigint, row_no bigint, column_name string, "
        "cell_text string, read_at timestamp"
    ),
    "score_log": (
        "score_id bigint, run_id bigint, model_version string, row_id bigint, note bigint, "
        "prob_unsafe double, elapsed_s double, scored_at timestamp"
    ),
    "holdout_logits": "id bigint, model_version string, epoch_no int, logits array<float>",
    "vocab_tokens": "token_id bigint, token string, embedding array<float>",
    "model_versions": (
        "model_version string, num_labels int, head_weights array<array<float>>, "
        "head_bias array<float>"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table, which may be a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_folder(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory using the schema of a standard table."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return reader.schema(SCHEMAS[table_name]).parquet(input_dir)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table as a stream that picks up files as they are added."""
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return stream_folder(
        spark, get_table_path(data_dir, "{" + table_name + "}"), table_name
    )


def read_source(
    spark: SparkSession, source: str, jdbc_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, or else as a catalog table or view.

    If ``jdbc_options`` is given (``url``, plus ``partitionColumn`` and its bounds for a parallel
    read), ``source`` is the name of a database table.
    """
    if jdbc_options:
        return (
            spark.read.format("jdbc")
            .options(**jdbc_options)
            .option("dbtable", source)
            .load()
        )
    return spark.read.parquet(source) if "/" in source else spark.table(source)
