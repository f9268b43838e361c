import pytest
from pyspark.errors import SparkRuntimeException

from cellsieve.operators import cleaning, profiling, scoring, vocabulary
from tests.comparing import assert_same_rows


def test_truncates_text_by_code_points(spark):
    labels_df = spark.createDataFrame(
        ["a" * 511, "a" * 512, "a" * 513, "🌰" * 600], "string"
    )
    truncated_df = cleaning.with_truncated_text(labels_df.toDF("label"))
    assert_same_rows(
        truncated_df.select("original_length", "final_length", "truncated"),
        [(511, 511, False), (512, 512, False), (513, 512, True), (600, 512, True)],
    )


def test_completeness_filter_drops_only_rows_with_nulls(spark):
    raw_df = spark.createDataFrame(
        [(None, 1), ("a", None), ("", 0), ("b", 1)], ["label", "note"]
    )
    normalized_df = cleaning.normalize_test_rows(raw_df, "mine")
    assert normalized_df.select("row_id").distinct().count() == 4
    complete_df = cleaning.filter_complete_test_rows(normalized_df)
    assert_same_rows(complete_df.select("label", "target"), [("", 0), ("b", 1)])
    assert_same_rows(
        profiling.count_null_drops(normalized_df), [("mine", 4, 1, 1, 2, 2, 50.0)]
    )


@pytest.mark.parametrize(
    ("kind", "notes", "targets"),
    [
        ("double", [1.9, -0.5, 1e10, 1e30, -1e30], [1, 0, 10**10, 2**63 - 1, -(2**63)]),
        ("boolean", [True, False], [1, 0]),
    ],
)
def test_casts_notes_to_integers_and_labels_to_strings(spark, kind, notes, targets):
    raw_df = spark.createDataFrame(list(enumerate(notes)), f"label int, note {kind}")
    complete_df = cleaning.filter_complete_test_rows(
        cleaning.normalize_test_rows(raw_df, "typed")
    )
    assert_same_rows(
        complete_df.select("label", "target"),
        [(str(i), t) for i, t in enumerate(targets)],
    )


def test_strict_mode_raises_on_non_integer_note(spark):
    df = spark.createDataFrame([("a", " +1"), ("b", "1.9")], ["label", "note"])
    assert (
        cleaning.filter_complete_test_rows(df.where("label = 'a'"), strict=True)
        .first()
        .target
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="not an integer: 1.9"):
        cleaning.filter_complete_test_rows(df, strict=True).collect()


def test_missing_training_texts_are_filled_or_dropped(spark):
    df = spark.createDataFrame([(None, 1), ("x", 0)], "label string, note int")
    assert_same_rows(cleaning.prepare_training_texts(df), [("nan", 1), ("x", 0)])
    assert_same_rows(cleaning.prepare_training_texts(df, missing_text=None), [("x", 0)])


def test_tied_logits_are_unsafe_by_threshold_and_safe_by_argmax(spark):
    logits_df = spark.createDataFrame(
        [(1, [2.0, 2.0]), (2, [1.0, 2.0, 3.0])], ["id", "logits"]
    )
    assert_same_rows(
        scoring.predict_from_logits(logits_df, ["id"]),
        [(1, 0.5, 0.5, 1, 0, False), (2, 0.5, 0.5, 0, 0, True)],
    )


def test_vocabulary_respects_min_count_and_max_size(spark):
    texts_df = spark.createDataFrame([("b a B c",), ("a b d d",)], ["text"])
    frequent_tokens_df = vocabulary.build(texts_df, min_count=2).where("token_id >= 3")
    assert_same_rows(
        frequent_tokens_df, [("[SEP]", 3, 0), ("b", 4, 3), ("a", 5, 2), ("d", 6, 2)]
    )
    assert vocabulary.build(texts_df, max_size=5).count() == 5
