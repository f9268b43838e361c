import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cellsieve.llm import queries, sentence_pieces
from cellsieve.llm.piece_merges import MergeRule
from tests.helpers import get_executed_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    return sentence_pieces.load_model(spark)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return sentence_pieces.Codec(model)


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("ae ▁t=-.\n", max_size=120), min_size=1, max_size=5
    )
)
def test_codec_matches_sentencepiece_for_arbitrary_texts(codec, library, texts):
    ids = codec.encode(pa.array(texts), 1000)
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids, 1000).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(0, 31999) | st.just(28705), min_size=1
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, ids):
    rows = pa.array([[], ids], pa.list_(pa.int32()))
    assert codec.decode(rows, 1000).to_pylist() == ["", library.decode(ids)]


def test_round_trip_handles_edge_cases_merge_ties_and_long_texts(spark, model, library):
    long_text = generate_text(random.Random(1), 900_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "=" * 39,
        "a" * 41,
        " " * 100,
        long_text,
        long_text[:100_000].replace(" ", ""),
    ]
    encoded_df = sentence_pieces.encode(
        create_documents_df(spark, texts, token_ids="mine", kept="yes"), model
    )
    rows = collect_by_id(sentence_pieces.decode(encoded_df, model))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == library.encode(text or "")
        assert rows[doc_id].decoded == (text or "").replace("▁", " ")
    assert rows[0].asDict() == dict(
        doc_id=0, text=None, token_ids=[], kept="yes", decoded=""
    )


def test_handles_duplicate_rows_null_arrays_and_empty_tables(spark, model):
    docs_df = create_documents_df(spark, ["a b"] * 2, [None] * 2, **{"a.b": "dotted"})
    rows = sentence_pieces.round_trip(docs_df, model).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["a.b"] == "dotted"
    assert (
        sentence_pieces.round_trip(create_documents_df(spark, []), model).collect()
        == []
    )
    null_tokens_df = spark.createDataFrame([(None,)], "token_ids array<bigint>")
    assert sentence_pieces.decode(null_tokens_df, model).first().decoded == ""


def test_decode_rejects_out_of_vocabulary_ids(codec):
    for invalid_id in (-1, 32000, None):
        with pytest.raises(ValueError, match="from 0 to 31999"):
            codec.decode(pa.array([[5, invalid_id]]), 1)


def test_encode_detects_incorrect_merge_in_any_text(model, monkeypatch):
    monkeypatch.setattr(MergeRule, "_merge_long", lambda self, symbols: symbols)
    with pytest.raises(ValueError, match="differ"):
        sentence_pieces.Codec(model).encode(pa.array(["fine", "the" * 20]), 1000)


def test_corpus_digests_match_sentencepiece(spark, small_dir, library):
    result_df = queries.sentence_piece_digests(spark, small_dir)
    rows = collect_by_id(result_df)
    for doc in read_table_rows(small_dir, "documents"):
        ids = library.encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert rows.pop(doc["doc_id"])[1:] == (len(ids), *digests)
    assert not rows and "Exchange" not in get_executed_plan(result_df)
