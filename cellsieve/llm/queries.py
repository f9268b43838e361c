"""Predefined queries over a corpus directory. Each takes (spark, data_dir)."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.llm import (
    decontamination,
    jaccard,
    pii,
    sentence_pieces,
    sharding,
    suffix_tree,
    toxicity,
    url_filter,
    warc,
)
from cellsieve.llm.tables import read_table
from cellsieve.workspace import new_temp_path

SHARDS = 64
SITE_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 5 = 1, false)"


def fit_chain_from_labels(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Fit a classifier chain on the two categories in ``labels``: low quality, then toxic."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "low_quality", 1 - F.col("quality")
    )
    return toxicity.fit_chain(
        _read_texts(spark, data_dir), labels, ["low_quality", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, toxic flag and low-quality prediction."""
    scored = toxicity.with_toxicity(
        _read_texts(spark, data_dir), fit_chain_from_labels(spark, data_dir)
    )
    return scored.select("doc_id", "toxicity", "toxic", "categories.low_quality")


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = sentence_pieces.round_trip(
        _read_texts(spark, data_dir), sentence_pieces.load_model(spark)
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and read the records back."""
    captures = warc.pages_to_captures(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archive_dir = warc.write_deduplicated(captures, new_temp_path(spark, "archives"))
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, content=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard.jaccard_groups(_read_texts(spark, data_dir), words=4, threshold=0.85)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", items)

    return pii.with_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_contamination(
        _read_texts(spark, data_dir), benchmark
    ).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, and return each document's slot and shard."""
    docs = read_table(spark, data_dir, "documents")
    shard_names = sharding.shard_names(SHARDS)
    sharded = sharding.write_shards(docs, new_temp_path(spark, "shards"), shard_names)
    return sharded.select("doc_id", "slot", "shard")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``SITE_RULES``, falling back to the wildcard rules."""
    classified = url_filter.with_verdicts(
        read_table(spark, data_dir, "pages"), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "glob")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on an 80% training split, and score all documents."""
    texts = _read_texts(spark, data_dir)
    tree = suffix_tree.fit_suffix_tree(texts.where(f"NOT {HOLDOUT_PREDICATE}"))
    return tree.score(texts).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{tree.tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
        "mean_depth",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
