"""Building a vocabulary, and measuring how well a saved one covers new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_TOKENS
from cellsieve.functions.rates import safe_divide
from cellsieve.functions.text import is_displayable, words
from cellsieve.operators.encoding import SPECIAL_TOKENS
from cellsieve.operators.ordered import with_row_numbers
from cellsieve.operators.skew import lookup_join


def build(
    texts: DataFrame, min_count: int = 1, max_size: int | None = None
) -> DataFrame:
    """Build a vocabulary with dense ids: special tokens, then ``text`` words, most frequent first."""
    counts = (
        texts.select(F.explode(words("text")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .where(f"occurrences >= {min_count}")
    )
    vocabulary = assign_token_ids(counts, [F.desc("occurrences"), "token"]).fillna(
        0, "occurrences"
    )
    return (
        vocabulary if max_size is None else vocabulary.where(f"token_id < {max_size}")
    )


def assign_token_ids(tokens: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign a dense ``token_id`` to the special tokens, then to ``tokens`` sorted by ``order_by``."""
    special_tokens = tokens.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(SPECIAL_TOKENS))).alias("token_id", "token")
    )
    ranked = with_row_numbers(tokens, order_by, "token_id")
    regular_tokens = ranked.withColumn(
        "token_id", F.col("token_id") + len(SPECIAL_TOKENS)
    )
    return special_tokens.select("token", "token_id").unionByName(
        regular_tokens, allowMissingColumns=True
    )


def filter_displayable_tokens(
    vocabulary: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return tokens usable as chart labels, optionally only the first ``limit`` by id."""
    displayable = vocabulary.where(is_displayable("token"))
    return (
        displayable if limit is None else displayable.orderBy("token_id").limit(limit)
    )


def find_unknown_words(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one ``word`` row per out-of-vocabulary occurrence in the deduplicated cells."""
    cell_words = _deduplicate_texts(cells).select(
        F.explode(words("cell_text")).alias("word")
    )
    return lookup_join(
        cell_words, vocabulary.selectExpr("token AS word"), ["word"], "anti"
    )


def compute_coverage(
    cells: DataFrame, vocabulary: DataFrame, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Count words, out-of-vocabulary words and cells over the token limit for each dataset."""
    cell_words = _deduplicate_texts(cells, "dataset_id").select(
        "dataset_id", F.posexplode_outer(words("cell_text")).alias("position", "word")
    )
    tokens = vocabulary.selectExpr("token AS word", "true AS known")
    counts = (
        lookup_join(cell_words, tokens, ["word"], "left")
        .groupBy("dataset_id")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS cells"),
            F.expr("count(word) AS word_count"),
            F.expr("count(IF(known, NULL, word)) AS unknown_count"),
            F.expr("count(DISTINCT IF(known, NULL, word)) AS distinct_unknown"),
            F.expr(f"count_if(position = {max_tokens - 2}) AS overlong_cells"),
        )
    )
    oov_rate = safe_divide("unknown_count", "word_count").alias("unknown_share")
    return counts.select(*counts.columns[:-1], oov_rate, "overlong_cells")


def _deduplicate_texts(cells: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        cells.where("cell_text IS NOT NULL")
        .select("cell_id", "cell_text", *extra_cols)
        .distinct()
    )
