"""Column expressions for text truncation and word tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_CHARS

# Matches a run of ASCII letters and digits, or any other single code point above U+0020. The JVM
# matches the named character class about twice as fast as the equivalent explicit ranges.
WORD_PATTERN = r"\p{Alnum}++|[^\x00-\x20]"


def truncate_text(text: Column | str, max_chars: int = MAX_CHARS) -> Column:
    """Truncate text to ``max_chars`` code points, the model's input limit for scoring."""
    return F.substring(text, 1, max_chars)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(
    text: Column | str, max_words: int | None = None, distinct: bool = False
) -> Column:
    """Tokenize text into lowercase words and symbols, in order: ``"Ab1; X"`` yields ab1, ; and x.

    ``max_words`` is the model's input limit. ``distinct`` deduplicates, keeping first occurrences.
    """
    tokens = F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0)
    if max_words is not None:
        tokens = F.slice(tokens, 1, max_words)
    return F.array_distinct(tokens) if distinct else tokens


def is_displayable(token: Column | str) -> Column:
    """Check that a token is usable as a chart label: Latin-1 only, with no leading ``[``."""
    return ~F.regexp_like(token, F.lit(r"^\[|[^\x00-\xFF]"))
