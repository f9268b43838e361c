"""Queries that measure each model's quality over its full score log.

All queries pool a model's runs and use only successfully scored rows with a target of 0 or 1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.functions.times import utc_week_start
from cellsieve.operators import (
    binning,
    cleaning,
    curves,
    errors,
    sketches,
    trends,
    uncertainty,
)
from cellsieve.sources.tables import read_table

MODEL_KEY = ["model_version"]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact ROC AUC and report their average precision."""
    return trends.build_leaderboard(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at thresholds from 0 to 1."""
    return binning.threshold_sweep(_scores(spark, data_dir), MODEL_KEY)


def choose_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's F1-optimal threshold and its lowest threshold with at most 1% FPR."""
    return curves.select_operating_points(
        curves.compute_binary_curve_points(_scores(spark, data_dir), MODEL_KEY),
        MODEL_KEY,
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed unsafe rate in ten bins."""
    return binning.calibration_bands(_scores(spark, data_dir), MODEL_KEY)


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Platt scaling slope and intercept that calibrate each model's probabilities."""
    return uncertainty.fit_calibration(_scores(spark, data_dir), MODEL_KEY)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals for each model's accuracy and F1, to tell differences from noise."""
    return uncertainty.bootstrap_intervals(_scores(spark, data_dir), MODEL_KEY)


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day confusion counts, accuracy and F1 per model and day."""
    return trends.compute_rolling_metrics(_scores(spark, data_dir))


def metrics_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's metrics by text length."""
    test_rows = read_table(spark, data_dir, "test_rows")
    return errors.compute_metrics_by_length(_scores(spark, data_dir), test_rows)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 most confident false positives and negatives, with their texts."""
    test_rows = read_table(spark, data_dir, "test_rows")
    return errors.find_most_confident_errors(_scores(spark, data_dir), test_rows)


def error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words whose texts each model misclassifies most often."""
    test_rows = read_table(spark, data_dir, "test_rows")
    return errors.find_error_prone_words(_scores(spark, data_dir), test_rows)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weekly ROC AUC in a single pass, without sorting the log."""
    weekly_scores = _scores(spark, data_dir).withColumn(
        "week_start", utc_week_start("scored_at")
    )
    return sketches.estimate_roc_auc(weekly_scores, [*MODEL_KEY, "week_start"])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per model, small enough to plot."""
    return sketches.estimate_roc_curve(_scores(spark, data_dir), MODEL_KEY)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability percentiles per model and true class to show class separation."""
    return sketches.estimate_percentiles(
        _scores(spark, data_dir).withColumnRenamed("target", "note"),
        [*MODEL_KEY, "note"],
        "prob_unsafe",
        [1, 5, 25, 50, 75, 95, 99],
        F.count("*").alias("row_count"),
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.binary_scores(read_table(spark, data_dir, "score_log"))
