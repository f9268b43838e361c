"""Check the physical plan properties that the queries rely on at scale."""

import re

import pytest

from cellsieve.models.store import load_model
from cellsieve.operators import findings
from cellsieve.operators.scoring import score_cells_for_join, score_cells
from cellsieve.plans import (
    datasets,
    evaluation_data,
    model_quality,
    runs,
    tokens,
    training,
)
from cellsieve.sources.tables import read_table
from cellsieve.workspace import stage_to_parquet
from tests.helpers import get_executed_plan


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (.*)", plan)


def test_null_filters_are_pushed_down(spark, tiny_dir):
    plan = get_executed_plan(evaluation_data.load_test_rows(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(label), IsNotNull(note)]" in plan


def test_threshold_metrics_use_single_column_pruned_scan(spark, tiny_dir):
    plan = get_executed_plan(runs.classification_metrics(spark, tiny_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["run_id:bigint,note:bigint,prob_unsafe:double"]


@pytest.mark.parametrize(
    "query",
    [
        evaluation_data.truncate_test_texts,
        tokens.tokenize_texts,
        tokens.encode_fixed_length,
        tokens.encode_subwords,
        tokens.decode_token_ids,
        training.naive_bayes_scores,
        training.stratified_split,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, tiny_dir, query):
    assert not find_shuffles(get_executed_plan(query(spark, tiny_dir)))


@pytest.mark.parametrize(
    "query",
    [
        runs.roc_auc,
        runs.roc_curve,
        runs.precision_recall_curve,
        runs.run_over_run_change,
        model_quality.choose_thresholds,
        datasets.top_unsafe_cells,
    ],
)
def test_ranking_avoids_single_partition_and_cross_join(spark, tiny_dir, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (runs, runs.roc_auc),
        (runs, runs.roc_curve),
        (runs, runs.precision_recall_curve),
        (runs, runs.write_evaluation_history),
        (model_quality, model_quality.choose_thresholds),
    ],
)
def test_query_scans_score_log_once(spark, small_dir, monkeypatch, module, query):
    log_df = read_table(spark, small_dir, "score_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        module, "read_table", lambda *_: log_df.mapInArrow(count_rows, log_df.schema)
    )
    assert query(spark, small_dir).collect()
    assert rows_read.value == log_df.count()


def test_upsert_shuffles_cells_and_findings_once_each(spark, tiny_dir):
    cells_df = read_table(spark, tiny_dir, "dataset_cells")
    scored_df = score_cells_for_join(cells_df, load_model(spark, tiny_dir))
    existing_df = stage_to_parquet(findings.build_initial_findings(scored_df, "old"))
    assert (
        len(
            find_shuffles(
                get_executed_plan(
                    findings.upsert_findings(existing_df, scored_df, "new")
                )
            )
        )
        == 2
    )


def test_cells_are_scored_once_without_shuffling_text(spark, tiny_dir):
    cells_df = read_table(spark, tiny_dir, "dataset_cells")
    plan = get_executed_plan(
        score_cells(cells_df, [], load_model(spark, tiny_dir)).where("prediction = 1")
    )
    assert plan.count("ArrowEvalPython") == 1
    (shuffle,) = find_shuffles(plan)
    assert "text" not in shuffle
