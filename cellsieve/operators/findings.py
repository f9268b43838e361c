"""Reports on the dataset cells that a model flags as unsafe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.operators.ordered import top_n_per_group

# Maps each count column in a report to the predicate selecting the cells it counts.
CELL_COUNTS = {"cells": "true", "failed": "failed", "flagged": "prediction = 1"}
FLAGGED_PCT = "100D * flagged / cells AS flagged_pct"
# Round probabilities to this many decimals so floating-point noise does not affect the ranking.
RANKING_DECIMALS = 9


def prediction_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total, failed and flagged cell counts."""
    return [
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in CELL_COUNTS.items()
    ]


def summarise_by_column(scored_df: DataFrame) -> DataFrame:
    """Summarise predictions per dataset and column."""
    keys = ["dataset_id", "column_name"]
    agg_exprs = {
        "mean_prob": "avg(prob_unsafe)",
        "max_prob": "max(prob_unsafe)",
        "first_flagged_row": "min(IF(prediction = 1, row_no, NULL))",
    }
    report_df = scored_df.groupBy(*keys).agg(
        *prediction_count_aggs(),
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items()),
    )
    return report_df.selectExpr(
        *keys, "cells", "failed", "flagged", FLAGGED_PCT, *agg_exprs
    )


def get_top_flagged_cells(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each dataset's top flagged cells by probability, with the rank in ``place``."""
    order_by = [F.expr(f"rint(prob_unsafe * 1e{RANKING_DECIMALS}D)").desc()]
    flagged_df = scored_df.where("prediction = 1")
    return top_n_per_group(flagged_df, ["dataset_id"], order_by, "cell_id", top_n)


def build_initial_findings(scored_df: DataFrame, version: str) -> DataFrame:
    """Build the initial findings table from the cells a model flags."""
    return scored_df.where("prediction = 1").select(
        "cell_id",
        "dataset_id",
        F.lit("new").alias("status"),
        "prob_unsafe",
        F.expr("double(NULL) AS previous_prob"),
        F.lit(version).alias("model_version"),
    )


def upsert_findings(
    findings_df: DataFrame, scored_df: DataFrame, version: str
) -> DataFrame:
    """Upsert a model's predictions into a findings table, keyed on cell_id.

    A rescored open finding becomes 'confirmed' or 'cleared', and any other flagged cell is 'new'.
    Findings already scored by this version are left unchanged, so the upsert is idempotent.
    """
    existing_df = findings_df.select(
        "cell_id", F.struct(*findings_df.columns).alias("stored")
    )
    predictions_df = scored_df.select(
        "cell_id", "dataset_id", "prob_unsafe", "prediction"
    )

    def build_finding_expr(status: str, previous_prob: str) -> str:
        return f"""struct(cell_id, dataset_id, {status} AS status, prob_unsafe,
                          {previous_prob} AS previous_prob, version AS model_version)"""

    rescored_expr = build_finding_expr(
        "IF(prediction = 1, 'confirmed', 'cleared')", "stored.prob_unsafe"
    )
    merge_expr = f"""CASE
        WHEN prediction IS NULL OR stored.model_version = version THEN stored
        WHEN stored.status != 'cleared' THEN {rescored_expr}
        WHEN prediction = 1 THEN {build_finding_expr("'new'", "double(NULL)")}
        ELSE stored
    END AS finding"""
    return (
        predictions_df.join(existing_df, "cell_id", "full")
        .where("stored IS NOT NULL OR prediction = 1")
        .withColumn("version", F.lit(version))
        .selectExpr(merge_expr)
        .select("finding.*")
    )
