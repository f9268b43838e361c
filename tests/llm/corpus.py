"""Synthetic test documents and shared Python reference implementations."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "Word",
    "  two  spaces,\ttabs\r\nand ends   ",
    "ÉCOLE école İstanbul no\u00a0break zero\u200bwidth \ufeffmark \x00nul \x1cseparator",
    "😀 𝔘nicode 漢字かな e\u0301 ▁marked▁ <s> </s> <unk> <0x41>",
]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random lowercase words without digits."""
    digits_to_letters = str.maketrans(string.digits, "aeioubdkrn")
    return " ".join(
        f"w{rng.randrange(vocab_size)}" for _ in range(num_words)
    ).translate(digits_to_letters)


def create_documents_df(
    spark: SparkSession, texts, ids=None, **extra_cols: str
) -> DataFrame:
    """Create a DataFrame with doc_id, text and a constant column per extra keyword argument."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    constants = {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in extra_cols.items()
    }
    return spark.createDataFrame(pa.table(columns | constants))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
