"""Per-run metrics and chart data computed from the score log."""

from pyspark.sql import DataFrame, SparkSession

from cellsieve.jobs.history import update_history
from cellsieve.operators import binning, cleaning, curves, metrics, profiling, trends
from cellsieve.sources.tables import read_table
from cellsieve.workspace import new_temp_path

RUN_KEY = ["run_id"]


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safe and unsafe predictions per run, including unlabelled rows."""
    return profiling.class_distribution(
        _read_all_scores(spark, data_dir), RUN_KEY, "prediction"
    )


def true_vs_predicted_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the true and predicted class distributions of each run."""
    return profiling.compare_class_distributions(
        _read_labelled_scores(spark, data_dir), RUN_KEY
    )


def probability_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each run's unsafe probabilities."""
    return profiling.summarise_probabilities(_read_all_scores(spark, data_dir), RUN_KEY)


def inference_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's failure count, inference time and throughput."""
    return profiling.summarise_timing(_read_all_scores(spark, data_dir), RUN_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cells of each run's confusion matrix."""
    return metrics.confusion_cells(_count_run_outcomes(spark, data_dir), RUN_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, averaged and unsafe-class metrics, and error rates."""
    return metrics.with_metrics(_count_run_outcomes(spark, data_dir)).select(
        *RUN_KEY,
        "row_count",
        "correct",
        "accuracy",
        *metrics.BINARY_METRICS,
        *metrics.ERROR_RATES
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, with their averages."""
    return metrics.build_class_report(_count_run_outcomes(spark, data_dir), RUN_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    return curves.rank_scores(_read_labelled_scores(spark, data_dir), RUN_KEY).roc_auc()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of each run with two classes, dropping redundant points."""
    return curves.rank_scores(
        _read_labelled_scores(spark, data_dir), RUN_KEY
    ).roc_curve()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve of each run with binary targets."""
    return curves.rank_scores(
        _read_labelled_scores(spark, data_dir), RUN_KEY
    ).precision_recall_curve()


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin probability histogram per run, flagging the bin containing the threshold."""
    return binning.probability_histogram(_read_all_scores(spark, data_dir), RUN_KEY)


def run_over_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's consecutive runs and flag accuracy regressions."""
    return trends.compute_run_changes(_read_labelled_scores(spark, data_dir))


def write_evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per run under its model version and read them back as a DataFrame."""
    return update_history(
        read_table(spark, data_dir, "score_log"), new_temp_path(spark, "history")
    )


def _read_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_score_log(read_table(spark, data_dir, "score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_labelled_scores(read_table(spark, data_dir, "score_log"))


def _count_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(_read_labelled_scores(spark, data_dir), RUN_KEY)
