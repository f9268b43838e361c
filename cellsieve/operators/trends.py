"""Model performance by run, day and training epoch, and rankings across models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsieve.defaults import THRESHOLD
from cellsieve.functions.probability import predict_by_argmax, log_loss, unsafe_logit
from cellsieve.functions.rates import (
    CONFUSION_CELLS,
    RATE_DEFINITIONS,
    confusion_counts,
    fraction_sort_key,
    rate_columns,
)
from cellsieve.functions.times import utc_date, format_utc_timestamp
from cellsieve.operators import curves, metrics
from cellsieve.operators.cleaning import get_labelled_scores
from cellsieve.operators.ordered import (
    with_range_slices,
    with_row_numbers,
    with_window_aggregates,
)
from cellsieve.workspace import materialize

RUN_KEYS = ["model_version", "run_id"]
TRAILING_DAYS = 7


def build_run_records(score_log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one evaluation record per logged run, timestamped with its latest ``scored_at``."""
    timing_aggs = [
        F.expr("max(scored_at) AS scored_at"),
        F.expr("sum(seconds) AS seconds"),
    ]
    scored = get_labelled_scores(score_log, threshold)
    ties = curves.aggregate_ties(scored, [*RUN_KEYS, "prediction"], *timing_aggs)
    counts = ties.groupBy(*RUN_KEYS).agg(*confusion_counts("tied"), *timing_aggs)
    records = metrics.with_confusion_matrix(counts).select(
        *RUN_KEYS,
        format_utc_timestamp("scored_at").alias("stamp"),
        F.lit(float(threshold)).alias("threshold"),
        F.col("row_count").alias("dataset_size"),
        F.col("seconds").alias("inference_time"),
        *rate_columns("accuracy"),
        "confusion_matrix",
    )
    auc_metrics = curves.compute_auc_metrics(
        curves.rank_ties(ties, RUN_KEYS).points, RUN_KEYS
    )
    return records.join(auc_metrics.select(*RUN_KEYS, "roc_auc"), RUN_KEYS, "left")


def compute_run_changes(scored: DataFrame) -> DataFrame:
    """Compare each run's accuracy with the same model's previous run and running maximum."""
    runs = scored.groupBy(*RUN_KEYS).agg(
        F.expr("max(scored_at) AS ended_at"),
        F.expr("count(*) AS row_count"),
        F.expr("count_if(prediction = target) / count(*) AS accuracy"),
    )
    order_by = ["ended_at", "run_id"]
    history = with_window_aggregates(
        with_range_slices(runs, ["model_version", *order_by]),
        ["model_version"],
        order_by,
        previous={"previous_run_id": "run_id", "previous_accuracy": "accuracy"},
        maxima={"best_accuracy": "accuracy"},
    )
    return history.selectExpr(
        *runs.columns,
        "previous_run_id",
        "previous_accuracy",
        "best_accuracy",
        "(accuracy < previous_accuracy) IS TRUE AS regressed",
    )


def compute_rolling_metrics(
    scored: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute confusion counts, accuracy and F1 over a trailing window per model and UTC date."""
    daily_counts = scored.groupBy(
        "model_version", utc_date("scored_at").alias("score_date")
    ).agg(*confusion_counts())
    date_window = Window.partitionBy("model_version").orderBy(F.unix_date("score_date"))
    trailing_window = date_window.rangeBetween(1 - window_days, 0)
    rolling_counts = daily_counts.select(
        "model_version",
        "score_date",
        F.col("row_count").alias("day_rows"),
        *(
            F.sum(count_col).over(trailing_window).alias(count_col)
            for count_col in (*CONFUSION_CELLS, "row_count")
        ),
    )
    return rolling_counts.select("*", *rate_columns("accuracy", "f1_unsafe")).drop(
        "row_count"
    )


def build_leaderboard(scored: DataFrame) -> DataFrame:
    """Rank the models by exact ROC AUC over 0/1 targets; tied models share a rank."""
    keys = ["model_version"]
    auc_metrics = materialize(
        curves.compute_auc_metrics(
            curves.compute_binary_curve_points(scored, keys), keys
        )
    )
    numbered = with_row_numbers(auc_metrics, [F.desc("roc_auc"), *keys], "place")
    min_tied_rank = F.min("place").over(Window.partitionBy("roc_auc"))
    return numbered.withColumn("place", (min_tied_rank + 1).cast("int"))


def compute_epoch_metrics(holdout_logits: DataFrame, targets: DataFrame) -> DataFrame:
    """Evaluate two-logit outputs per model and epoch against the (id, target) rows in ``targets``.

    ``is_best`` marks each model's earliest epoch with the highest F1.
    """
    keys = ["model_version", "epoch_no"]
    logits = (
        holdout_logits.where("size(logits) = 2")
        .groupBy("id", *keys)
        .agg(F.max(unsafe_logit("logits")).alias("logit"))
        .where("logit IS NOT NULL")
    )
    predictions = logits.join(targets.select("id", "target"), "id").withColumn(
        "prediction", predict_by_argmax("logit")
    )
    loss = F.avg(log_loss("logit", "target")).alias("loss")
    f1_window = Window.partitionBy("model_version").orderBy(
        fraction_sort_key(*RATE_DEFINITIONS["f1_unsafe"]).desc(), "epoch_no"
    )
    is_best = (F.row_number().over(f1_window) == 1).alias("is_best")
    return metrics.compute_summary_metrics(predictions, keys, loss).select(
        *keys, "row_count", "loss", *metrics.SUMMARY_METRICS, is_best
    )
