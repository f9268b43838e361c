"""Model-agnostic text scoring. Rows that cannot be scored are flagged without failing the job."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_CHARS, THRESHOLD
from cellsieve.functions.probability import (
    FALLBACK_PROBABILITY,
    predict_by_argmax,
    sigmoid,
    predict_by_threshold,
    unsafe_logit,
)
from cellsieve.functions.text import truncate_text
from cellsieve.models.base import Model
from cellsieve.models.mean_embedding import HeadScorer
from cellsieve.operators.cleaning import with_truncated_text, with_targets

PAIR_COUNTS = {
    "both_right": "a = target AND b = target",
    "only_a_right": "a = target AND b != target",
    "only_b_right": "a != target AND b = target",
    "both_wrong": "a != target AND b != target",
    "only_a_flags": "a > b",
    "only_b_flags": "b > a",
}


def with_predictions(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add prob_unsafe, prediction and failed based on ``logit``, which is null for failed rows."""
    return df.withColumn("prob_unsafe", sigmoid("logit")).withColumns(
        {
            "prob_unsafe": F.coalesce("prob_unsafe", F.lit(FALLBACK_PROBABILITY)),
            "prediction": predict_by_threshold("prob_unsafe", threshold),
            "failed": F.expr("logit IS NULL"),
        }
    )


def score_texts(
    df: DataFrame, key: Sequence[str], model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the ``text`` column, adding logit, error, prob_unsafe, prediction and failed."""
    return with_predictions(model.with_logits(df, key), threshold)


def with_probability(
    df: DataFrame, key: Sequence[str], model: Model, output_col: str
) -> DataFrame:
    """Add only ``output_col``: the probability that ``text`` is unsafe, or null if scoring fails."""
    return model.with_logits(df, key).select(
        *df.columns, sigmoid("logit").alias(output_col)
    )


def score_test_rows(
    test_df: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each truncated ``label``. Incomplete rows are kept, with nulls in all added columns."""
    labelled_df = with_targets(test_df).withColumn(
        "label", F.expr("nvl2(target, label, NULL)")
    )
    texts_df = with_truncated_text(labelled_df).drop("label", "note")
    scored_df = score_texts(texts_df, ["row_id"], model, threshold).drop(
        "text", "logit"
    )
    result_cols = ("prob_unsafe", "prediction", "failed", "error")
    return scored_df.withColumns(
        {name: F.expr(f"nvl2(target, {name}, NULL)") for name in result_cols}
    )


def prepare_cell_texts(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select cell_id, the requested columns and the truncated ``text``."""
    passthrough_cols = [column for column in columns if column != "text"]
    return cells_df.select(
        "cell_id", *passthrough_cols, truncate_text("cell_text").alias("text")
    )


def score_cells(
    cells_df: DataFrame,
    columns: Sequence[str],
    model: Model,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score and deduplicate cells, keeping cell_id and ``columns``.

    Cheap models score before deduplication, which avoids shuffling the text and lets filters on the
    result be pushed below the shuffle. ``columns`` may include the truncated ``text``.
    """
    texts_df = prepare_cell_texts(cells_df, columns)
    logits_df = model.with_logits(
        texts_df if model.is_cheap else texts_df.distinct(), ["cell_id"]
    )
    projected_df = logits_df.select("cell_id", *columns, "logit", "error")
    return with_predictions(
        projected_df.distinct() if model.is_cheap else projected_df, threshold
    )


def score_cells_for_join(
    cells_df: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Score and deduplicate cells, leaving them partitioned by cell_id for a downstream join."""
    texts_df = prepare_cell_texts(cells_df, ["dataset_id"])
    logits_df = model.with_logits(
        texts_df if model.is_cheap else texts_df.distinct(), ["cell_id"]
    )
    dedup_aggs = [F.max(name).alias(name) for name in ("dataset_id", "logit")]
    return with_predictions(logits_df.groupBy("cell_id").agg(*dedup_aggs), threshold)


def predict_from_logits(
    outputs_df: DataFrame, key: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Convert raw ``logits`` to class probabilities and threshold and argmax predictions per key."""
    logits_df = outputs_df.groupBy(*key).agg(
        F.max(unsafe_logit("logits")).alias("logit")
    )
    return with_predictions(logits_df, threshold).select(
        *key,
        F.coalesce(sigmoid("-logit"), F.lit(FALLBACK_PROBABILITY)).alias("prob_safe"),
        "prob_unsafe",
        F.col("prediction").alias("threshold_prediction"),
        predict_by_argmax("logit").alias("argmax_prediction"),
        "failed",
    )


def compare_truncated_and_full(
    test_df: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Compare predictions on the truncated and full text of labels longer than ``MAX_CHARS``."""
    long_labels_df = test_df.selectExpr(
        "row_id", "label", "length(label) AS text_length"
    ).where(f"text_length > {MAX_CHARS}")
    variants = F.create_map(
        F.lit("cut"), truncate_text("label"), F.lit("whole"), "label"
    )
    texts_df = long_labels_df.select(
        "row_id", "text_length", F.explode(variants).alias("variant", "text")
    )
    pivot_aggs = [
        F.expr(f"max(IF(variant = '{variant}', {column}, NULL)) AS {prefix}_{variant}")
        for prefix, column in (("prob", "prob_unsafe"), ("prediction", "prediction"))
        for variant in ("cut", "whole")
    ]
    return (
        score_texts(texts_df, ["row_id", "variant"], model, threshold)
        .groupBy("row_id", "text_length")
        .agg(*pivot_aggs)
        .selectExpr("*", "prediction_cut != prediction_whole AS flipped")
    )


def compare_heads(
    texts_df: DataFrame,
    key: Sequence[str],
    scorer: HeadScorer,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute :data:`PAIR_COUNTS` for each pair of models over texts with a 0/1 target.

    All models score in a single pass. Rows are pre-aggregated by target and prediction pattern, so
    only the aggregated counts are exploded across model pairs.
    """
    versions = [head.version for head in scorer.heads]
    predictions = [
        F.coalesce((sigmoid(f"logits[{i}]") >= threshold).cast("int"), F.lit(0))
        for i in range(len(versions))
    ]
    patterns_df = (
        scorer.with_logits(texts_df, key)
        .groupBy(
            "target", F.array(*predictions).cast("array<int>").alias("predictions")
        )
        .count()
        .withColumn("versions", F.lit(versions).cast("array<string>"))
    )
    sorted_indices = sorted(range(len(versions)), key=versions.__getitem__)
    pairs = ", ".join(f"array({a}, {b})" for a, b in combinations(sorted_indices, 2))
    count_aggs = [
        F.expr(f"sum(IF({cond}, count, 0)) AS {name}")
        for name, cond in PAIR_COUNTS.items()
    ]
    return (
        patterns_df.selectExpr(
            "*", f"explode(CAST(array({pairs}) AS array<array<int>>)) AS pair"
        )
        .selectExpr("*", "predictions[pair[0]] AS a", "predictions[pair[1]] AS b")
        .groupBy(
            F.expr("versions[pair[0]] AS model_a"),
            F.expr("versions[pair[1]] AS model_b"),
        )
        .agg(*count_aggs)
    )
