"""The toxic term, email address and benchmark item in these tests are synthetic."""

import random

import pytest

import corpus_pipeline
from cellsieve.llm import sentence_pieces
from cellsieve.llm.tables import SCHEMAS, read_table
from cellsieve.workspace import stage_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

CONFLICTING_COLUMNS = ["toxicity", "component_id", "text_key", "pii", "key"]


def write_tables(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: generate_text(rng, 100) + " grobble" * (i < 20) for i in range(100)}
    item = generate_text(rng, 20)
    texts |= {
        100: texts[50] + " more",
        101: texts[51],
        102: f"{generate_text(rng, 50)} {item}",
    }
    texts |= {103: "write to someone@mail.example", 104: generate_text(rng, 200_000)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 200)) | {None: "no id"}
    docs = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    labels = [(i, None if i % 9 == 0 else 1, int(i < 20)) for i in range(5, 100)]
    docs.append(docs[60])
    return write_tables(
        spark, tmp_path, documents=docs, labels=labels, benchmark=[(0, item)]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = read_table(spark, corpus, "documents").selectExpr(
        "*", *(f"7 AS {c}" for c in CONFLICTING_COLUMNS)
    )
    expected_dtypes, removed_ids = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage_to_parquet(run_stage(spark, docs_df, corpus))
        removed_df = input_df.select("doc_id", *CONFLICTING_COLUMNS).exceptAll(
            docs_df.select("doc_id", *CONFLICTING_COLUMNS)
        )
        removed_ids.append(sorted(row.doc_id for row in removed_df.collect()))
        assert docs_df.dtypes == expected_dtypes
    assert removed_ids == [list(range(20)), [60, 100, 101], [102], []]

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, corpus)
    rows = sentence_pieces.decode(
        tokens_df, sentence_pieces.load_model(spark)
    ).collect()
    assert len(rows) == docs_df.count() and all(
        r.n_tokens == len(r.token_ids) for r in rows
    )
    assert [(r.decoded, r.n_chars) for r in rows if r.doc_id == 103] == [
        ("write to [EMAIL]", 16)
    ]
    assert [r.doc_id for r in rows if not r.lossless] == [199 + len(EDGE_CASE_TEXTS)]


def test_empty_tables_produce_empty_result(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.collect() == [] and "token_ids" in result_df.columns
