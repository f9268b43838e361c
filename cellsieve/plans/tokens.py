"""Tokenization, vocabulary building, token encoding and embedding projections."""

from pyspark.sql import DataFrame, SparkSession

from cellsieve.functions.text import truncate_text, words
from cellsieve.operators import cleaning, projection, vocabulary
from cellsieve.operators.encoding import Tokenizer
from cellsieve.sources.snapshots import publish_snapshot
from cellsieve.sources.tables import read_table
from cellsieve.workspace import new_temp_path

MAX_PLOT_TOKENS = 200
EMBEDDING_DIMENSIONS = 64


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training text into lowercase words and symbols."""
    tokenized = _read_training_texts(spark, data_dir).select(
        "id", words("text").alias("words")
    )
    return tokenized.selectExpr("*", "size(words) AS word_count")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a vocabulary from the full training corpus, most frequent words first."""
    vocab = vocabulary.build(_read_training_texts(spark, data_dir))
    return publish_snapshot(vocab, new_temp_path(spark, "vocabulary"))


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training text as 512 token ids with an attention mask."""
    tokenizer = _load_tokenizer(spark, data_dir)
    padded = tokenizer.pad(
        tokenizer.encode(_read_training_texts(spark, data_dir), ["id"])
    )
    return padded.select("id", "token_count", "input_ids", "attention_mask")


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the truncated evaluation texts as subword ids for transformer input."""
    texts = _read_test_texts(spark, data_dir).withColumn("text", truncate_text("text"))
    encoded = _load_tokenizer(spark, data_dir).encode_subwords(texts, ["row_id"])
    return encoded.select("row_id", "input_ids", "unknown_count")


def decode_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the evaluation texts through the tokenizer to show the actual model input."""
    tokenizer = _load_tokenizer(spark, data_dir)
    encoded = tokenizer.encode(_read_test_texts(spark, data_dir), ["row_id"]).drop(
        "text"
    )
    decoded = tokenizer.decode(encoded, ["row_id"])
    return decoded.select("row_id", "input_ids", "decoded", "complete")


def displayable_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 tokens usable as chart labels, with their embeddings."""
    return vocabulary.filter_displayable_tokens(
        read_table(spark, data_dir, "vocab_tokens"), MAX_PLOT_TOKENS
    )


def embedding_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings onto their first two principal components."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return projection.with_pca_projection(embeddings, EMBEDDING_DIMENSIONS).select(
        "vec_id", "x", "y"
    )


def _load_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    return Tokenizer(read_table(spark, data_dir, "vocab_tokens"))


def _read_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    training_rows = read_table(spark, data_dir, "training_rows")
    return cleaning.prepare_training_texts(training_rows).select("id", "text")


def _read_test_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    test_rows = read_table(spark, data_dir, "test_rows").where("label IS NOT NULL")
    return test_rows.selectExpr("row_id", "label AS text")
