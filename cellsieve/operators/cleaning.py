"""Normalize source tables into the columns used by all other operators.

Labelled rows get ``text`` and ``target``. Scored rows get ``prob_unsafe``, ``prediction`` and
``failed``, whether they come from a log or from :mod:`cellsieve.operators.scoring`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cellsieve.defaults import MAX_CHARS, THRESHOLD
from cellsieve.functions.probability import FALLBACK_PROBABILITY, predict_by_threshold
from cellsieve.functions.targets import (
    MAX_TARGET,
    MIN_TARGET,
    lenient_integer,
    strict_integer,
)
from cellsieve.functions.text import truncate_text
from cellsieve.workspace import stage_to_parquet

# Placeholder for null text in training data.
MISSING_TEXT = "nan"
IS_COMPLETE = "label IS NOT NULL AND note IS NOT NULL"
IS_BINARY = "target IN (0, 1)"
IS_VALID_PROBABILITY = "prob_unsafe >= 0 AND prob_unsafe <= 1"


def normalize_test_rows(df: DataFrame, test_set_name: str) -> DataFrame:
    """Conform a table with ``label`` and ``note`` columns of any type to the test_rows schema.

    A missing ``test_set`` column defaults to ``test_set_name``. If ``row_id`` is missing, ids are
    generated and staged to Parquet so they stay stable across task retries.
    """
    note_expr = "note"
    if isinstance(df.schema["note"].dataType, NumericType | BooleanType):
        note_expr = f"""coalesce(
            try_cast(note AS bigint),
            CASE sign(double(note)) WHEN -1 THEN {MIN_TARGET} WHEN 1 THEN {MAX_TARGET} END
        )"""
    normalized_df = df.select(
        (
            "row_id"
            if "row_id" in df.columns
            else F.monotonically_increasing_id().alias("row_id")
        ),
        (
            "test_set"
            if "test_set" in df.columns
            else F.lit(test_set_name).alias("test_set")
        ),
        F.expr("string(label) AS label"),
        F.expr(f"string({note_expr}) AS note"),
    )
    return normalized_df if "row_id" in df.columns else stage_to_parquet(normalized_df)


def with_targets(test_df: DataFrame) -> DataFrame:
    """Add an integer ``target``, which is null if and only if label or note is null."""
    target = F.when(F.expr(IS_COMPLETE), lenient_integer(F.col("note")))
    return test_df.withColumn("target", target)


def filter_complete_test_rows(test_df: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to rows with a non-null label and note, and add an integer ``target``.

    With ``strict``, a note that is not a plain integer fails the job.
    """
    parse_target = strict_integer if strict else lenient_integer
    return test_df.where(IS_COMPLETE).withColumn("target", parse_target(F.col("note")))


def with_truncated_text(df: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Add the truncated label as ``text``, its original and final length, and a truncation flag."""
    return df.withColumns(
        {
            "text": truncate_text("label", max_chars),
            "original_length": F.length("label"),
            "final_length": F.length(truncate_text("label", max_chars)),
            "truncated": F.length("label") > max_chars,
        }
    )


def prepare_training_texts(
    df: DataFrame, missing_text: str | None = MISSING_TEXT
) -> DataFrame:
    """Rename label and note to ``text`` and ``target``.

    Null text is filled with ``missing_text``, or the row is dropped if ``missing_text`` is None.
    """
    renamed_df = df.withColumnsRenamed({"label": "text", "note": "target"})
    if missing_text is None:
        return renamed_df.where("text IS NOT NULL")
    return renamed_df.withColumn("text", F.coalesce("text", F.lit(missing_text)))


def prepare_binary_training_texts(
    df: DataFrame, missing_text: str | None = MISSING_TEXT
) -> DataFrame:
    """Apply :func:`prepare_training_texts` and keep rows with a 0/1 target, cast to int."""
    binary_df = prepare_training_texts(df, missing_text).where(IS_BINARY)
    return binary_df.withColumn("target", F.expr("int(target)"))


def clean_score_log(score_log_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Convert each log row to a scored row, with its elapsed time in ``seconds``.

    Rows whose probability is null, NaN or outside [0, 1] are marked as failed, with probability
    0.5, prediction 0 and 0 seconds. Null, negative or non-finite elapsed times also become 0.
    """
    has_valid_time = (
        f"{IS_VALID_PROBABILITY} AND elapsed_s >= 0 AND elapsed_s < double('inf')"
    )
    valid_prob = f"IF({IS_VALID_PROBABILITY}, prob_unsafe, NULL)"
    return score_log_df.withColumnRenamed("note", "target").withColumns(
        {
            "prob_unsafe": F.expr(f"coalesce({valid_prob}, {FALLBACK_PROBABILITY}D)"),
            "prediction": predict_by_threshold(valid_prob, threshold),
            "failed": F.expr(f"{valid_prob} IS NULL"),
            "seconds": F.expr(f"IF({has_valid_time}, elapsed_s, 0D)"),
        }
    )


def get_labelled_scores(
    score_log_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows from :func:`clean_score_log` with a non-null target, including failed rows."""
    return clean_score_log(score_log_df, threshold).where("target IS NOT NULL")


def binary_scores(score_log_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return successfully scored rows from :func:`clean_score_log` with a 0/1 target."""
    return clean_score_log(score_log_df.where(IS_VALID_PROBABILITY), threshold).where(
        IS_BINARY
    )
