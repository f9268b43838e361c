"""Parse loosely typed notes into integer targets using the source database's cast semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TARGET = -(2**63)
MAX_TARGET = 2**63 - 1
LEADING_INTEGER_PATTERN = r"^[\t-\r ]*([+-]?[0-9]+)"
FULL_INTEGER_PATTERN = LEADING_INTEGER_PATTERN + r"[\t-\r ]*\z"


def lenient_integer(note: Column) -> Column:
    """Parse a note's leading integer, clamped to 64 bits; default to 0 and preserve nulls."""
    digits = F.regexp_extract(note, LEADING_INTEGER_PATTERN, 1)
    fallback = (
        F.when(digits == "", 0)
        .when(digits.startswith("-"), MIN_TARGET)
        .when(digits.isNotNull(), MAX_TARGET)
    )
    # Fast path: nearly all notes are exactly 0 or 1 and can skip the regex.
    return (
        F.when(note == "0", 0)
        .when(note == "1", 1)
        .otherwise(F.coalesce(digits.try_cast("bigint"), fallback))
    )


def classify_note(note: Column) -> Column:
    """Classify how :func:`lenient_integer` parses a note: no_number, clamped, integer or prefix."""
    digits = F.regexp_extract(note, LEADING_INTEGER_PATTERN, 1)
    return (
        F.when(digits == "", "no_number")
        .when(digits.try_cast("bigint").isNull(), "clamped")
        .when(note.rlike(FULL_INTEGER_PATTERN), "integer")
        .otherwise("prefix")
    )


def strict_integer(note: Column) -> Column:
    """Parse a note as a 64-bit integer, failing the job on any invalid non-null value."""
    parse_error = F.raise_error(F.concat(F.lit("A note is not an integer: "), note))
    is_valid = note.isNull() | (classify_note(note) == "integer")
    return F.when(is_valid, lenient_integer(note)).otherwise(parse_error)


def class_name(value: str) -> Column:
    """Map class 0 to SAFE and every other class to UNSAFE."""
    return F.expr(f"IF({value} = 0, 'SAFE', 'UNSAFE')")
