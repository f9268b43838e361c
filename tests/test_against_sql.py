"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from cellsieve.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_data,
    evaluation_data_sql,
    evaluation_sql,
    model_quality,
    model_quality_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    tokens,
    tokens_sql,
    training,
    training_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    evaluation_data.load_test_rows: evaluation_data_sql.LOAD_TEST_ROWS,
    evaluation_data.truncate_test_texts: evaluation_data_sql.TRUNCATE_TEST_TEXTS,
    evaluation_data.null_drop_report: evaluation_data_sql.NULL_DROP_REPORT,
    evaluation_data.note_cast_audit: evaluation_data_sql.NOTE_CAST_AUDIT,
    evaluation_data.target_domain_check: evaluation_data_sql.TARGET_DOMAIN_CHECK,
    evaluation_data.label_distribution: evaluation_data_sql.LABEL_DISTRIBUTION,
    evaluation_data.text_length_report: evaluation_data_sql.TEXT_LENGTH_REPORT,
    evaluation.evaluate_model: evaluation_sql.EVALUATE_MODEL,
    evaluation.evaluation_run_report: evaluation_sql.EVALUATION_RUN_REPORT,
    evaluation.inspect_saved_models: evaluation_sql.INSPECT_SAVED_MODELS,
    evaluation.compare_saved_models: evaluation_sql.COMPARE_SAVED_MODELS,
    evaluation.truncation_effect: evaluation_sql.TRUNCATION_EFFECT,
    runs.prediction_distribution: runs_sql.PREDICTION_DISTRIBUTION,
    runs.true_vs_predicted_distribution: runs_sql.TRUE_VS_PREDICTED_DISTRIBUTION,
    runs.probability_stats: runs_sql.PROBABILITY_STATS,
    runs.inference_timing: runs_sql.INFERENCE_TIMING,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX,
    runs.classification_metrics: runs_sql.CLASSIFICATION_METRICS,
    runs.classification_report: runs_sql.CLASSIFICATION_REPORT,
    runs.roc_auc: runs_sql.ROC_AUC,
    runs.roc_curve: runs_sql.ROC_CURVE,
    runs.precision_recall_curve: runs_sql.PRECISION_RECALL_CURVE,
    runs.probability_histogram: runs_sql.PROBABILITY_HISTOGRAM,
    runs.run_over_run_change: runs_sql.RUN_OVER_RUN_CHANGE,
    runs.write_evaluation_history: runs_sql.WRITE_EVALUATION_HISTORY,
    model_quality.model_leaderboard: model_quality_sql.MODEL_LEADERBOARD,
    model_quality.threshold_sweep: model_quality_sql.THRESHOLD_SWEEP,
    model_quality.choose_thresholds: model_quality_sql.CHOOSE_THRESHOLDS,
    model_quality.calibration_table: model_quality_sql.CALIBRATION_TABLE,
    model_quality.rolling_daily_metrics: model_quality_sql.ROLLING_DAILY_METRICS,
    model_quality.metrics_by_text_length: model_quality_sql.METRICS_BY_TEXT_LENGTH,
    model_quality.worst_errors: model_quality_sql.WORST_ERRORS,
    model_quality.error_words: model_quality_sql.ERROR_WORDS,
    tokens.tokenize_texts: tokens_sql.TOKENIZE_TEXTS,
    tokens.build_vocabulary: tokens_sql.BUILD_VOCABULARY,
    tokens.encode_fixed_length: tokens_sql.ENCODE_FIXED_LENGTH,
    tokens.encode_subwords: tokens_sql.ENCODE_SUBWORDS,
    tokens.decode_token_ids: tokens_sql.DECODE_TOKEN_IDS,
    tokens.displayable_vocabulary: tokens_sql.DISPLAYABLE_VOCABULARY,
    training.validate_training_files: training_sql.VALIDATE_TRAINING_FILES,
    training.ingest_training_csv: training_sql.INGEST_TRAINING_CSV,
    training.prepare_training_rows: training_sql.PREPARE_TRAINING_ROWS,
    training.naive_bayes_parameters: training_sql.NAIVE_BAYES_PARAMETERS,
    training.naive_bayes_scores: training_sql.NAIVE_BAYES_SCORES,
    training.logits_to_decisions: training_sql.LOGITS_TO_DECISIONS,
    training.holdout_epoch_metrics: training_sql.HOLDOUT_EPOCH_METRICS,
    datasets.score_dataset_cells: datasets_sql.SCORE_DATASET_CELLS,
    datasets.dataset_unsafe_report: datasets_sql.DATASET_UNSAFE_REPORT,
    datasets.top_unsafe_cells: datasets_sql.TOP_UNSAFE_CELLS,
    datasets.rescore_cells_upgrade: datasets_sql.RESCORE_CELLS_UPGRADE,
    datasets.vocabulary_coverage: datasets_sql.VOCABULARY_COVERAGE,
    streams.stream_ingest_training_csv: streams_sql.STREAM_INGEST_TRAINING_CSV,
    streams.stream_update_word_counts: streams_sql.STREAM_UPDATE_WORD_COUNTS,
    streams.stream_score_cells: streams_sql.STREAM_SCORE_CELLS,
    streams.stream_hourly_unsafe_rate: streams_sql.STREAM_HOURLY_UNSAFE_RATE,
    streams.stream_running_metrics: streams_sql.STREAM_RUNNING_METRICS,
    streams.stream_latest_scores: streams_sql.STREAM_LATEST_SCORES,
    streams.stream_failure_windows: streams_sql.STREAM_FAILURE_WINDOWS,
}
QUERIES_WITH_LOOKUPS = [
    datasets.score_dataset_cells,
    datasets.vocabulary_coverage,
    evaluation.compare_saved_models,
    evaluation.inspect_saved_models,
    model_quality.worst_errors,
    runs.probability_histogram,
    runs.roc_curve,
    streams.stream_hourly_unsafe_rate,
    streams.stream_score_cells,
    tokens.decode_token_ids,
    tokens.encode_subwords,
    training.naive_bayes_scores,
]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_dir, no_broadcast, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
