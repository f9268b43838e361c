"""Tests for the output and rerun behavior of the evaluation, scoring and history jobs."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from cellsieve.jobs import evaluate, history, score
from cellsieve.models.store import load_model
from cellsieve.plans import datasets, datasets_sql, evaluation, evaluation_sql, runs_sql
from cellsieve.sources.snapshots import read_latest
from cellsieve.sources.tables import read_table, get_table_path
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

FULL_MAIN_SET_METRICS_SQL = f"""
SELECT 'v1.0' AS model_version, dataset_size, tn, fp, fn, tp, accuracy, roc_auc
FROM ({evaluation_sql.EVALUATE_MODEL}) WHERE test_set = 'test_model'
"""


def read_json_records(directory) -> list[dict]:
    files = Path(directory).rglob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_evaluation_writes_records_and_charts_and_preserves_previous_runs(
    spark, awkward_dir, tmp_path, caplog
):
    args = (spark, get_table_path(awkward_dir, "test_rows"), awkward_dir, str(tmp_path))
    first_run = evaluate.evaluate_table(*args, "v2.0", 0.0)
    assert Path(first_run.folder).is_relative_to(tmp_path / "v2.0")
    assert all(warning in caplog.text for warning in evaluate.WARNING_MESSAGES.values())
    for chart in ("confusion", "histogram", "roc", "precision_recall"):
        assert not spark.read.parquet(f"{first_run.folder}/{chart}").isEmpty()

    records = {
        record["test_set"]: record for record in read_json_records(first_run.folder)
    }
    metrics = records["test_model"]
    assert (
        metrics["threshold"] == 0
        and metrics["inference_time"] > 0
        and len(metrics["timestamp"]) == 15
    )
    assert metrics["confusion_matrix"] == [
        [metrics["tn"], metrics["fp"]],
        [metrics["fn"], metrics["tp"]],
    ]
    assert metrics["tn"] + metrics["fn"] == metrics["failed"] > 0
    assert metrics["classification_report"]["Unsafe"]["f1"] == metrics["f1_unsafe"]
    assert records["only_safe"]["roc_auc"] is None
    scored_pdf = first_run.scored.where("test_set = 'test_model'").toPandas()
    probs = scored_pdf.prob_unsafe
    stat_names = ("mean_prob", "std_prob", "min_prob", "max_prob")
    assert [metrics[name] for name in stat_names] == pytest.approx(
        [probs.mean(), probs.std(ddof=0), probs.min(), probs.max()]
    )
    assert metrics["mean_final_length"] == pytest.approx(
        scored_pdf.original_length.clip(0, 512).mean()
    )
    assert metrics["time_per_row"] == pytest.approx(
        metrics["inference_time"] / len(scored_pdf)
    )
    assert metrics["load_time"] > 0 and metrics["rows_per_second"] > 0

    evaluate.evaluate_table(*args, "v2.0", test_set="sheets", charts=False)
    assert len(read_json_records(tmp_path)) == len(records) + 1


def test_sample_covering_all_rows_matches_full_evaluation(spark, awkward_dir):
    sample_metrics_df = evaluation.evaluate_model_sample(spark, awkward_dir)
    assert_matches_sql(sample_metrics_df, FULL_MAIN_SET_METRICS_SQL, awkward_dir)


def test_sample_of_large_dataset_approximates_full_evaluation(spark, large_dir):
    sample_metrics = evaluation.evaluate_model_sample(spark, large_dir).first()
    _, (full_metrics,) = run_sql(FULL_MAIN_SET_METRICS_SQL, large_dir)
    assert sample_metrics.dataset_size == 5000
    assert (sample_metrics.accuracy, sample_metrics.roc_auc) == pytest.approx(
        full_metrics[-2:], abs=0.02
    )


def test_sample_of_empty_dataset_returns_zero_counts(spark, tmp_path):
    sample_metrics_df = evaluation.evaluate_model_sample(
        spark, write_edge_case_tables(tmp_path, test_rows=[])
    )
    assert_same_rows(sample_metrics_df, [("v1.0", 0, 0, 0, 0, 0, None, None)])


def test_model_comparison_logs_skipped_models(spark, awkward_dir, caplog):
    evaluation.compare_saved_models(spark, awkward_dir)
    assert "gone is left out as missing" in caplog.text
    assert "three_way is left out as unsupported" in caplog.text


def test_scoring_is_idempotent_and_records_failure_reasons(
    spark, awkward_dir, tmp_path
):
    cells_path = get_table_path(awkward_dir, "dataset_cells")
    for _ in range(2):
        score.score_table(spark, cells_path, awkward_dir, str(tmp_path))
    scores_df = read_latest(spark, f"{tmp_path}/v1.0")
    assert scores_df.where("failed != (error IS NOT NULL)").isEmpty()
    assert_matches_sql(
        scores_df.drop("error"), datasets_sql.SCORE_DATASET_CELLS, awkward_dir
    )


def test_findings_merge_is_idempotent(spark, awkward_dir, tmp_path):
    cells_df = read_table(spark, awkward_dir, "dataset_cells")
    for version in ("v1.0", "v1.0", "v2.0", "v2.0"):
        model = load_model(spark, awkward_dir, version)
        findings_df = score.update_findings(
            cells_df, model, version, str(tmp_path)
        ).drop("model_version")
    assert_matches_sql(findings_df, datasets_sql.RESCORE_CELLS_UPGRADE, awkward_dir)


def test_throughput_counts_all_cells_and_uses_elapsed_time(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        score, "time", SimpleNamespace(monotonic=[14.0, 4.0, 3.0, 1.0].pop)
    )
    metrics = datasets.scoring_throughput(spark, awkward_dir).first()
    assert (
        metrics.cells
        == read_table(spark, awkward_dir, "dataset_cells").distinct().count()
    )
    assert (metrics.data_load_s, metrics.model_load_s, metrics.total_s) == (2, 1, 10)
    assert (metrics.rows_per_s, metrics.mean_ms) == (
        metrics.cells / 10,
        1e4 / metrics.cells,
    )


def test_history_preserves_old_runs_and_upserts_runs_with_new_rows(
    spark, awkward_dir, tmp_path
):
    score_log_df = read_table(spark, awkward_dir, "score_log")
    history.update_history(
        score_log_df.where("run_id > 5 OR score_id < 10"), str(tmp_path)
    )
    for _ in range(2):
        history_df = history.update_history(
            score_log_df.where("run_id <= 5"), str(tmp_path)
        )
    assert_matches_sql(history_df, runs_sql.WRITE_EVALUATION_HISTORY, awkward_dir)
    _, upsert_dir, noop_dir = sorted(tmp_path.iterdir())
    assert {
        record["model_version"]
        for record in read_json_records(upsert_dir / "version=v1")
    } == {"v1"}
    assert max(record["run_id"] for record in read_json_records(upsert_dir)) <= 5
    assert not read_json_records(noop_dir)
