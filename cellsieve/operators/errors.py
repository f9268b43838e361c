"""Error analysis of logged scores with 0/1 targets, joined to their source texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    rate_columns,
    sum_columns,
)
from cellsieve.functions.text import truncate_text, words
from cellsieve.operators.ordered import top_n_per_group
from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import materialize

LENGTH_BAND = """CASE
    WHEN length IS NULL THEN 'unknown'
    WHEN length <= 15 THEN '0-15'
    WHEN length <= 63 THEN '16-63'
    WHEN length <= 512 THEN '64-512'
    ELSE '513+'
END"""


def compute_metrics_by_length(scored_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return confusion counts, accuracy and F1 per model and text length band."""
    lengths_df = test_df.selectExpr("row_id", "length(label) AS length")
    return (
        _aggregate_by_text(scored_df)
        .join(lengths_df, "row_id", "left")
        .groupBy("model_version", F.expr(LENGTH_BAND).alias("length_band"))
        .agg(*sum_columns("row_count", *CONFUSION_CELLS))
        .select("*", *rate_columns("accuracy", "f1_unsafe"))
    )


def find_error_prone_words(
    scored_df: DataFrame, test_df: DataFrame, top_n: int = 50, min_rows: int = 10
) -> DataFrame:
    """Return each model's top words by error rate, among those in at least ``min_rows`` rows."""
    error_rates_df = (
        _aggregate_by_text(scored_df)
        .join(_select_truncated_texts(test_df), "row_id")
        .withColumn("word", F.explode(words("text", distinct=True)))
        .groupBy("model_version", "word")
        .agg(*sum_columns("row_count"), F.expr("sum(fp + fn) AS wrong_count"))
        .where(f"row_count >= {min_rows}")
        .selectExpr("*", "wrong_count / row_count AS error_rate")
    )
    order_by = [F.desc("error_rate"), F.desc("row_count")]
    return top_n_per_group(
        error_rates_df, ["model_version"], order_by, "word", top_n
    ).select("model_version", "place", "word", "row_count", "wrong_count", "error_rate")


def find_most_confident_errors(
    scored_df: DataFrame, test_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each model's most confident false positives and negatives, with text if available."""
    keys = ["model_version", "kind"]
    columns = ["score_id", "row_id", "prob_unsafe"]
    errors_df = scored_df.where("prediction != target").selectExpr(
        "model_version",
        "IF(target = 0, 'false_positive', 'false_negative') AS kind",
        *columns,
    )
    confidence_order = F.expr("IF(kind = 'false_positive', -prob_unsafe, prob_unsafe)")
    top_errors_df = materialize(
        top_n_per_group(errors_df, keys, [confidence_order], "score_id", top_n)
    )
    texts_df = lookup_join(
        _select_truncated_texts(test_df),
        top_errors_df.select("row_id"),
        ["row_id"],
        "semi",
    )
    return top_errors_df.join(texts_df, "row_id", "left").select(
        *keys, "place", *columns, "text"
    )


def _aggregate_by_text(scored_df: DataFrame) -> DataFrame:
    """Pre-aggregate retries and reruns so a hot or null row_id is joined only once per model."""
    return scored_df.groupBy("model_version", "row_id").agg(*confusion_counts())


def _select_truncated_texts(test_df: DataFrame) -> DataFrame:
    return test_df.select("row_id", truncate_text("label").alias("text"))
