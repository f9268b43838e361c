"""Bulk inference over dataset cells."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MODEL_VERSION, THRESHOLD
from cellsieve.models.base import Model
from cellsieve.models.store import load_model
from cellsieve.operators import findings
from cellsieve.operators.scoring import score_cells_for_join, score_cells
from cellsieve.sources.snapshots import (
    get_latest_snapshot,
    publish_snapshot,
    read_latest,
)
from cellsieve.sources.tables import read_source


def score_table(
    spark: SparkSession,
    source: str,
    models_dir: str,
    output: str,
    version: str = MODEL_VERSION,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score every cell of a table, publish to ``<output>/<version>``, and return the snapshot.

    Failed cells are kept, with the reason in ``error``. The snapshot replaces the previous one
    only after the write completes, so each cell appears exactly once even after a restart.
    """
    model = load_model(spark, models_dir, version)
    scored_df = score_cells(
        read_source(spark, source), ["dataset_id"], model, threshold
    )
    columns = ["cell_id", "dataset_id", "prob_unsafe", "prediction", "failed", "error"]
    return publish_snapshot(scored_df.select(columns), f"{output}/{version}")


def update_findings(
    cells: DataFrame,
    model: Model,
    version: str,
    table: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Upsert a model's verdicts into the findings ``table``, creating it if needed, and return it."""
    spark = cells.sparkSession
    verdicts_df = score_cells_for_join(cells, model, threshold)
    if get_latest_snapshot(spark, table) is None:
        return publish_snapshot(
            findings.build_initial_findings(verdicts_df, version), table
        )
    return publish_snapshot(
        findings.upsert_findings(read_latest(spark, table), verdicts_df, version), table
    )


def measure_throughput(
    cells: DataFrame, models_dir: str, version: str = MODEL_VERSION
) -> DataFrame:
    """Measure the wall-clock time to read the cells, load the model, and score all cells."""
    spark = cells.sparkSession
    started_at = time.monotonic()
    cells.select("cell_id", "cell_text").write.format("noop").mode("append").save()
    data_loaded_at = time.monotonic()
    scored_df = score_cells(cells, [], load_model(spark, models_dir, version))
    model_loaded_at = time.monotonic()
    counts = scored_df.agg(*findings.prediction_count_aggs()).toArrow()
    scoring_seconds = time.monotonic() - model_loaded_at
    return spark.createDataFrame(counts).select(
        F.lit(version).alias("model_version"),
        "*",
        F.lit(data_loaded_at - started_at).alias("data_load_s"),
        F.lit(model_loaded_at - data_loaded_at).alias("model_load_s"),
        F.lit(scoring_seconds).alias("total_s"),
        F.try_divide(F.lit(1000 * scoring_seconds), "cells").alias("mean_ms"),
        (F.col("cells") / scoring_seconds).alias("rows_per_s"),
    )
