import random
import zlib

import numpy as np
import pytest

from cellsieve.llm import toxicity
from cellsieve.llm.tables import read_table
from tests.helpers import pairwise_auc, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on synthetic data: "grobble" marks insults and "smite" marks threats."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(400):
        insult = int(doc_id % 8 == 0)
        threat = int(doc_id % 10 == 1)
        texts.append(
            generate_text(rng, 30, 300) + " grobble" * insult + " smite" * threat
        )
        labels.append((doc_id, insult, threat if doc_id % 7 else None, insult | threat))
    labels += [(None, 1, 1, 1), (9999, 1, 1, 1), labels[0], (400, None, None, None)]
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return toxicity.fit_chain(
        create_documents_df(spark, [*texts, None]), labels_df, CATEGORIES
    )


def test_chain_distinguishes_categories_and_uses_them_to_predict_toxicity(spark, chain):
    texts = ["you «GROBBLE»!", "i,smite.you", "nothing to see"]
    rows = collect_by_id(
        toxicity.with_toxicity(create_documents_df(spark, texts), chain)
    )
    predictions = [[p > 0.5 for p in rows[i].categories] for i in range(3)]
    assert predictions == [
        [True, False, True],
        [False, True, True],
        [False, False, False],
    ]
    assert np.all(chain.weights["toxic"][-2:] > 1)


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    clean_text = generate_text(random.Random(2), 1_000_000, 300)
    rows = collect_by_id(
        toxicity.with_toxicity(
            create_documents_df(spark, [clean_text, clean_text + " grobble"]), chain
        )
    )
    assert [rows[0].toxic, rows[1].toxic] == [False, True]


def test_preserves_edge_case_rows_duplicates_and_input_columns(spark, chain):
    texts = [*EDGE_CASE_TEXTS, "fine", "fine", "grobble"]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51]
    docs_df = create_documents_df(
        spark, texts, ids, toxicity="mine", **{"a.b": "dotted"}
    )
    assert toxicity.drop_toxic(docs_df, chain).collect() == docs_df.collect()[:-1]
    assert toxicity.with_toxicity(docs_df, chain).columns.count("toxicity") == 1
    assert toxicity.with_toxicity(create_documents_df(spark, []), chain).collect() == []


def test_no_documents_are_flagged_without_labels(spark):
    docs_df = create_documents_df(spark, ["grobble", None])
    chain = toxicity.fit_chain(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert {
        (r.toxicity, r.toxic) for r in toxicity.with_toxicity(docs_df, chain).collect()
    } == {(0.5, False)}


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    docs_df = create_documents_df(spark, [f"text {i}" for i in range(500)], [7] * 500)
    labels_df = spark.createDataFrame([(7, 0, 0, 0)], LABELS_SCHEMA)
    assert (
        toxicity._prepare_examples(
            docs_df, labels_df, CATEGORIES, folds=2, max_rows=30
        ).count()
        == 30
    )


def test_overfitted_classifier_gets_low_downstream_weight(spark):
    """Each predictive word occurs in three rows, too few to learn from once one is held out."""
    texts = [f"own{i // 3} row{i}" if i < 30 else f"row{i}" for i in range(600)]
    labels_df = spark.createDataFrame(
        [(i, int(i < 30), 0, int(i < 30)) for i in range(600)], LABELS_SCHEMA
    )
    chain = toxicity.fit_chain(
        create_documents_df(spark, texts), labels_df, ["insult", "toxic"]
    )
    assert len(chain.words) == 10
    assert abs(chain.weights["toxic"][-1]) < 0.5 < chain.weights["insult"][:10].min()


def test_held_out_metrics_meet_thresholds(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("crc32(string(doc_id)) % 4 > 0").selectExpr(
        "*", "1 - quality AS poor"
    )
    chain = toxicity.fit_chain(docs_df, train_labels_df, ["poor", "toxic"])
    scores = collect_by_id(
        toxicity.with_toxicity(docs_df, chain).select("doc_id", "toxicity")
    )
    label_rows = read_table_rows(large_dir, "labels")
    held_out_rows = [
        row for row in label_rows if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 0
    ]
    y_true = np.array([row["toxic"] for row in held_out_rows])
    y_score = np.array([scores[row["doc_id"]].toxicity for row in held_out_rows])
    assert pairwise_auc(y_true, y_score) > 0.93
    assert (y_score[y_true == 1] > 0.5).mean() > 0.85
    assert (y_score[y_true == 0] > 0.5).mean() < 0.01
