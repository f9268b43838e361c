import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellsieve.functions.batch_words import split_words
from cellsieve.functions.probability import log_loss
from cellsieve.functions.rates import fraction_sort_key
from cellsieve.functions.targets import lenient_integer, classify_note
from cellsieve.functions.text import is_displayable, words
from cellsieve.functions.times import utc_date, format_utc_timestamp, utc_week_start
from tests.awkward import TEXTS
from tests.comparing import assert_same_rows
from tests.helpers import plain_words

edge_case_text = st.text(
    st.sampled_from("aZ09 \t\x00;[É🌰 ") | st.characters(codec="utf-8")
)


def test_split_words_lowercases_and_separates_punctuation():
    assert split_words(pa.array(["Ab1'; X--"])).to_pylist() == [
        ["ab1", "'", ";", "x", "-", "-"]
    ]


def test_spark_tokenization_matches_python_on_edge_cases(spark):
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    expected = [(text, None if text is None else plain_words(text)) for text in TEXTS]
    assert_same_rows(texts_df.select("text", words("text")), expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | edge_case_text), st.none() | st.integers(0, 5), st.booleans()
)
def test_batch_tokenization_matches_python(texts, max_words, distinct):
    expected = [plain_words(text or "")[:max_words] for text in texts]
    if distinct:
        expected = [list(dict.fromkeys(tokens)) for tokens in expected]
    sliced_array = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert split_words(sliced_array, max_words, distinct).to_pylist() == expected


def test_notes_are_parsed_leniently(spark):
    expected = [
        ("abc", 0, "no_number"),
        ("", 0, "no_number"),
        ("- 1", 0, "no_number"),
        ("１", 0, "no_number"),
        ("1.9", 1, "prefix"),
        (" 1x", 1, "prefix"),
        ("1e3", 1, "prefix"),
        ("-0.5", 0, "prefix"),
        ("+1", 1, "integer"),
        ("\t-1\n", -1, "integer"),
        ("0" * 25 + "2", 2, "integer"),
        (str(-(2**63)), -(2**63), "integer"),
        ("9" * 20, 2**63 - 1, "clamped"),
        ("-" + "9" * 20, -(2**63), "clamped"),
    ]
    notes_df = spark.createDataFrame([row[:1] for row in expected], "note string")
    note = F.col("note")
    assert_same_rows(
        notes_df.select(note, lenient_integer(note), classify_note(note)), expected
    )


def test_only_latin_1_tokens_without_leading_bracket_are_displayable(spark):
    tokens = ["the", "[CLS]", "[", "[unused1]", "é", "ÿ", "Ā", "中", "🌰", "##s", "a["]
    displayable_df = spark.createDataFrame(tokens, "string").where(
        is_displayable("value")
    )
    assert_same_rows(displayable_df, [("the",), ("é",), ("ÿ",), ("##s",), ("a[",)])


def test_log_loss_stays_finite_for_large_logits(spark):
    losses = [log_loss("1e30D", "0"), log_loss("1e30D", "1"), log_loss("0D", "1")]
    assert list(spark.range(1).select(losses).first()) == pytest.approx(
        [1e30, 0, math.log(2)]
    )


def test_fractions_that_collide_as_doubles_are_ordered_exactly(spark):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    fractions = [(n - 1, n), (n, n + 1), (2 * n, 2 * n + 2)]
    sort_keys = [
        fraction_sort_key(f"{numerator}L", f"{denominator}L")
        for numerator, denominator in fractions
    ]
    lower, higher, equivalent = spark.range(1).select(sort_keys).first()
    assert lower < higher == equivalent


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    instant = "TIMESTAMP '2025-01-05 23:59:59.999999Z'"
    columns = [
        utc_date(instant),
        utc_week_start(instant),
        format_utc_timestamp(instant),
    ]
    day, week_start, timestamp = spark.range(1).select(columns).first()
    assert (str(day), str(week_start), timestamp) == (
        "2025-01-05",
        "2024-12-30",
        "20250105_235959",
    )
