"""Clean and tokenize raw documents for language model training.

Each stage is a function of (spark, docs, data_dir). Its output is written as Parquet to the shared
folder and read by the next stage, so losing an executor recomputes at most part of one stage.
``data_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``.

Every stage accepts empty tables, nulls in any column and extra columns of any name. Null or empty
texts pass all filters and produce no tokens.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.llm import decontamination, jaccard, pii, sentence_pieces, toxicity
from cellsieve.llm.queries import fit_chain_from_labels
from cellsieve.llm.tables import read_table
from cellsieve.session import build_session
from cellsieve.workspace import stage_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on the labelled documents."""
    return toxicity.drop_toxic(docs, fit_chain_from_labels(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of 5-word shingles, with a threshold of 0.8.

    Keeps a single row, the one with the lowest id, per connected component.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, verbatim or with altered numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags in every row and recompute ``n_chars``."""
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token_ids, n_tokens and a ``lossless`` flag for exact round trips."""
    encoded_df = sentence_pieces.round_trip(docs, sentence_pieces.load_model(spark))
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": F.expr("decoded = coalesce(text, '')"),
    }
    return encoded_df.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
