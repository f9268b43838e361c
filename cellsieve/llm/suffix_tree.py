"""A word-level language model as a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root holds the unigram counts of the corpus, and the tree grows by one counting pass per depth.
A context stores the words that follow it at least ``min_count`` times, regardless of corpus size;
other words back off to its suffix. A context is retained if its smoothed distribution diverges
significantly from that of its suffix. Each token is scored using the longest retained context that
precedes it.

All counts are exact and cover all training texts. Each depth is a table of unbounded size, with
n-grams keyed by 64-bit hash. An n-gram's weights are deltas relative to its suffix, so a text's
score is a sum over its n-grams. Frequent n-grams are broadcast and summed map-side; the rest are
shuffled in arrays to the bucket holding their weights and summed there. Bloom filters drop
irrelevant n-grams before shuffling and never affect the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import SEED
from cellsieve.functions.batch_words import list_lengths, split_by_sizes
from cellsieve.llm.batches import (
    STEP,
    select_id_and_text,
    map_slices,
    mix_hashes,
    tokenize_whitespace,
    hash_strings,
)
from cellsieve.llm.bloom import build_bloom_filter, might_contain
from cellsieve.operators import skew
from cellsieve.workspace import get_parallelism, stage_to_parquet

# Additive smoothing for every unigram count, including that of the unknown word.
PSEUDO_COUNT = 0.5
# Weight, in observations, of the suffix's distribution as a prior for a longer context.
PRIOR_STRENGTH = 50.0
# Worker memory per broadcast n-gram, including its index entry.
HEAD_ROW_BYTES = 48
TOKENS_PER_BUCKET = 1_000_000
KEYS_PER_FILTER_WORD = 6
END = 0

#: What each occurrence of an n-gram contributes to a text's totals:
#:
#: * ``known``: 1 for an in-vocabulary unigram;
#: * ``base``: a word's log10 unigram probability minus that of the unknown word;
#: * ``gain``: its log10 adjustments as a stored next word and as a retained context;
#: * ``depth``: for a retained context, its length minus that of its longest retained suffix.
WEIGHT_COLUMNS = ("known", "base", "gain", "depth")
WEIGHT_SUMS_SCHEMA = ", ".join(f"{name} double" for name in WEIGHT_COLUMNS)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``weights`` has each n-gram's ``key``, ``count`` and ``WEIGHT_COLUMNS``."""

    weights: DataFrame
    tokens: int
    distinct_tokens: int
    depth: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score, score and mean_depth for each row.

        Scores are log10 probabilities of the whole text: ``score`` uses the full tree and
        ``base_score`` uses only unigrams. mean_depth is the mean length of the contexts used. A
        null or empty text has only the end token. Rows are scored independently, regardless of
        their ids; other columns are ignored.
        """
        is_frequent = F.col("count") > _broadcast_count_threshold(self.weights)
        head = (
            self.weights.where(is_frequent)
            .drop("count")
            .toArrow()
            .to_pandas()
            .set_index("key")
        )
        tail = self.weights.where(~is_frequent).drop("count")
        bloom = _build_ngram_filter(self.weights)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (head, bloom, self.depth)
        )
        schema = (
            f"doc_id bigint, n_tokens bigint, {WEIGHT_SUMS_SCHEMA}, rare array<bigint>"
        )
        head_sums = map_slices(
            select_id_and_text(docs),
            lambda batch: _score_batch(batch, *broadcast_model.value),
            schema,
        )
        head_sums = stage_to_parquet(
            head_sums.withColumn("row_no", F.monotonically_increasing_id())
        )

        tail_sums = _sum_rare_weights(head_sums.select("row_no", "rare"), tail)
        totals = {
            name: F.expr(f"{name} + coalesce(rare_{name}, 0)")
            for name in WEIGHT_COLUMNS
        }
        unk_log_prob = math.log10(
            PSEUDO_COUNT / _mass(self.tokens, self.distinct_tokens)
        )
        summed = head_sums.join(tail_sums, "row_no", "left").withColumns(totals)
        return summed.selectExpr(
            "doc_id",
            "n_tokens",
            "bigint(known) AS n_known",
            f"n_tokens * {unk_log_prob}D + base AS base_score",
            f"n_tokens * {unk_log_prob}D + base + gain AS score",
            "depth / n_tokens AS mean_depth",
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    context_share: float = 0.0,
    *,
    min_count: int = 5,
) -> SuffixTree:
    """Fit a suffix tree on full texts, tokenized on ASCII whitespace with A-Z lowercased.

    Every text, even a null or empty one, ends with an end token, which is also the context of its
    first word. Rows are not deduplicated. With empty input, every token is unknown and has
    probability 1. To shrink the model, set ``context_share`` to the minimum frequency of a context
    as a fraction of all tokens.
    """
    texts = select_id_and_text(docs).select("text")
    vocabulary = stage_to_parquet(_count_words(texts))
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    smoothed = f"(count + {PSEUDO_COUNT}D)"
    level = vocabulary.selectExpr(
        "*", f"{smoothed} / {_mass(num_tokens, vocab_size)}D AS p", "0 AS used"
    )
    base_expr = f"log10({smoothed} / {PSEUDO_COUNT}D) AS base"
    weight_parts = vocabulary.selectExpr(
        "*", "1 AS known", base_expr, "0D AS gain", "0 AS depth"
    )
    filters = []
    for depth in range(1, max_depth + 1):
        if level.isEmpty():
            break
        filters.append(_build_ngram_filter(level))
        _clean_up_shuffle_files(docs.sparkSession)
        ngrams = stage_to_parquet(_count_ngrams(texts, num_tokens, filters, min_count))
        suffixes = level.selectExpr("key AS suffix", "p AS before", "used")
        ngrams = stage_to_parquet(_skew_join(ngrams, suffixes, "suffix").drop("suffix"))
        _clean_up_shuffle_files(docs.sparkSession)
        ngrams = ngrams.withColumn(
            "mass", F.expr(f"count + {PRIOR_STRENGTH}D * before")
        )
        candidates = level.where(F.col("count") >= context_share * num_tokens)
        contexts = stage_to_parquet(
            _select_significant_contexts(candidates, ngrams, depth)
        )
        level = stage_to_parquet(_build_next_level(ngrams, contexts))
        for part in (
            contexts.selectExpr(
                "context AS key", "seen AS count", "log_backoff AS gain", "depth"
            ),
            level.where("gain IS NOT NULL").select("key", "count", "gain"),
        ):
            weight_parts = weight_parts.unionByName(part, allowMissingColumns=True)
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in WEIGHT_COLUMNS)
    downcasts = {
        "known": F.col("known").cast("tinyint"),
        "depth": F.col("depth").cast("smallint"),
    }
    weights = stage_to_parquet(
        weight_parts.groupBy("key", "count").agg(*sums).withColumns(downcasts)
    )
    _clean_up_shuffle_files(docs.sparkSession)
    return SuffixTree(weights, num_tokens, vocab_size, len(filters))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        keys, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
        return {"key": keys.view(np.int64), "count": counts}

    partial_counts = map_slices(texts, count_batch, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_ngrams(
    texts: DataFrame, tokens: int, filters: Sequence[np.ndarray], min_count: int
) -> DataFrame:
    """Count n-grams one token longer than those in ``filters``, dropping any below ``min_count``.

    An n-gram's ``context`` and ``suffix`` are at least as frequent as it is, so both are in the
    last Bloom filter. Most n-grams occur once per task, so they are packed into arrays by key
    bucket for the shuffle.
    """
    spark = texts.sparkSession
    array_cols = ("context", "suffix", "count")
    broadcast_filters = spark.sparkContext.broadcast(list(filters))
    num_buckets = _bucket_count(spark, tokens)

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _tokens(batch["text"])[0]
        ends = np.arange(len(words))
        for bloom, ((keys, _), (_, within_text)) in zip(
            broadcast_filters.value, pairwise(_iter_ngram_keys(words))
        ):
            in_filter = np.zeros(len(keys), bool)
            in_filter[ends] = might_contain(bloom, keys[ends])
            ends = np.flatnonzero(within_text & in_filter & np.roll(in_filter, 1))
        ngram_keys, *columns = _aggregate_ngram_counts(
            keys[ends - 1].view(np.int64), keys[ends].view(np.int64)
        )
        return _pack_buckets(ngram_keys, num_buckets, dict(zip(array_cols, columns)))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(len(part[0]) for part in buffer[1:]) > TOKENS_PER_BUCKET:
                buffer = [_aggregate_ngram_counts(*np.hstack(buffer))[1:]]
            buffer.append([batch[name].flatten().to_numpy() for name in array_cols])
        columns = _aggregate_ngram_counts(*np.hstack(buffer))
        frequent_indices = np.flatnonzero(columns[-1] >= min_count)
        yield pa.record_batch(
            [column[frequent_indices] for column in columns], ["key", *array_cols]
        )

    array_schema = ", ".join(f"{name} array<bigint>" for name in array_cols)
    by_bucket = map_slices(
        texts, count_batch, f"bucket bigint, {array_schema}"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(
        merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
    )


def _bucket_count(spark: SparkSession, num_ngrams: int) -> int:
    return max(
        skew.SPLITS_PER_TASK * get_parallelism(spark), num_ngrams // TOKENS_PER_BUCKET
    )


def _pack_buckets(
    hashes: np.ndarray, num_buckets: int, columns: dict[str, np.ndarray]
) -> dict:
    """Partition ``columns`` by ``hashes`` into one row of arrays per non-empty ``bucket``."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = bucket_ids.argsort(kind="stable")
    distinct_buckets, sizes = np.unique(bucket_ids[order], return_counts=True)
    arrays = {
        name: split_by_sizes(pa.array(column[order]), sizes)
        for name, column in columns.items()
    }
    return {"bucket": distinct_buckets.astype(np.int64), **arrays}


def _unpack_bucket(bucket: pa.Table) -> dict[str, np.ndarray]:
    """Flatten the array columns produced by :func:`_pack_buckets`."""
    names = bucket.drop_columns("bucket").column_names
    return {name: pc.list_flatten(bucket[name]).to_numpy() for name in names}


def _aggregate_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and total count of each distinct n-gram."""
    codes, keys = pd.factorize(
        _hash_ngrams(contexts.view(np.uint64), suffixes.view(np.uint64))
    )
    indices = np.empty(len(keys), np.int64)
    indices[codes] = np.arange(len(codes))
    totals = np.bincount(codes, counts).astype(np.int64)
    return keys.view(np.int64), contexts[indices], suffixes[indices], totals


def _select_significant_contexts(
    candidates: DataFrame, ngrams: DataFrame, depth: int
) -> DataFrame:
    """Return the contexts that pass the divergence test, with their backoff and depth weights.

    The test is the Bayesian information criterion (BIC): for a context seen n times, n times the
    Kullback-Leibler divergence from its suffix must exceed ln(n) / 2 per stored next word. A word's
    smoothed probability is its ``mass`` divided by the context's total.
    """
    context_stats = ngrams.groupBy("context").agg(
        F.expr("count(*) AS words"),
        F.expr("sum(mass) AS mass"),
        F.expr("sum(before) AS before"),
        F.expr("sum(mass * ln(mass / before)) AS log_ratios"),
        F.expr(f"{depth} - max(used) AS depth"),
    )
    total = f"(seen + {PRIOR_STRENGTH}D)"
    epsilon = f"{np.finfo(float).eps}D"
    residual_prob = f"greatest(1 - mass / {total}, {epsilon})"
    backoff = f"{residual_prob} / greatest(1 - before, {epsilon})"
    divergence = (
        f"(log_ratios - mass * ln({total})) / {total} + {residual_prob} * ln({backoff})"
    )
    return (
        context_stats.join(
            candidates.selectExpr("key AS context", "count AS seen"), "context"
        )
        .where(f"seen * ({divergence}) > words * ln(seen) / 2")
        .selectExpr("context", "seen", f"log10({backoff}) AS log_backoff", "depth")
    )


def _build_next_level(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Compute the probability ``p`` of each n-gram's last word, and the context length ``used``.

    N-grams with a retained context also get a ``gain``, which cancels that context's backoff.
    """
    smoothed_prob = f"mass / (seen + {PRIOR_STRENGTH}D)"
    return _skew_join(ngrams, contexts, "context", "left").selectExpr(
        "key",
        "count",
        f"coalesce({smoothed_prob}, before) AS p",
        "used + coalesce(depth, 0) AS used",
        f"log10({smoothed_prob} / before) - log_backoff AS gain",
    )


def _broadcast_count_threshold(weights: DataFrame) -> int:
    """Return the count above which all n-grams together fit the session's broadcast limit."""
    max_bytes = weights.sparkSession.conf.get(
        skew.BROADCAST_SETTING, str(skew.DEFAULT_BROADCAST_BYTES)
    )
    histogram = (
        weights.groupBy("count").agg(F.count("*").alias("grams")).toArrow().to_pandas()
    )
    cumulative = (
        histogram.set_index("count")["grams"].sort_index(ascending=False).cumsum()
    )
    return int(
        max(cumulative.index[cumulative * HEAD_ROW_BYTES > int(max_bytes)], default=0)
    )


def _score_batch(
    batch: pa.RecordBatch, head: pd.DataFrame, bloom: np.ndarray, depth: int
) -> dict:
    """Sum ``head`` weights per text, and collect other n-grams that pass ``bloom`` in ``rare``."""
    tokens, offsets = _tokens(batch["text"])
    token_rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
    sums = {name: np.zeros(len(batch)) for name in WEIGHT_COLUMNS}
    rare_keys = []
    rare_rows = []
    for keys, within_text in islice(_iter_ngram_keys(tokens), depth + 1):
        ends = np.flatnonzero(within_text & might_contain(bloom, keys))
        keys, ngram_rows = keys[ends], token_rows[ends]
        head_indices = head.index.get_indexer(keys.view(np.int64))
        hits = np.flatnonzero(head_indices >= 0)
        hit_rows = ngram_rows[hits]
        weight_indices = head_indices[hits]
        for name in WEIGHT_COLUMNS:
            sums[name] += np.bincount(
                hit_rows, head[name].to_numpy()[weight_indices], len(batch)
            )
        misses = np.flatnonzero(head_indices < 0)
        rare_keys.append(keys[misses].view(np.int64))
        rare_rows.append(ngram_rows[misses])
    rare_rows = np.concatenate(rare_rows)
    keys_by_row = np.concatenate(rare_keys)[np.argsort(rare_rows, kind="stable")]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        **sums,
        "rare": split_by_sizes(
            pa.array(keys_by_row), np.bincount(rare_rows, minlength=len(batch))
        ),
    }


def _sum_rare_weights(texts: DataFrame, tail: DataFrame) -> DataFrame:
    """Look up the ``rare`` n-grams in ``tail``, and sum their weights per ``row_no``.

    The more a model exceeds the broadcast limit, the more n-grams are rare, up to several per
    token. Both shuffles therefore use packed arrays: n-grams are bucketed by key, then partial sums
    by row. Hot keys that would fill a bucket are spread across all buckets, with their weights
    replicated to each.
    """
    occurrences = texts.selectExpr("coalesce(sum(size(rare)), 0)").first()[0]
    num_buckets = _bucket_count(texts.sparkSession, occurrences + tail.count())
    hot_keys = _find_hot_keys(texts, occurrences / num_buckets)
    is_hot_key = F.col("key").isin(hot_keys.tolist())
    hot_weights = tail.where(is_hot_key).toArrow()

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch["rare"].flatten().to_numpy()
        row_numbers = np.repeat(batch["row_no"].to_numpy(), list_lengths(batch["rare"]))
        hashes = np.where(np.isin(keys, hot_keys), _hash_row_numbers(row_numbers), keys)
        return pa.record_batch(
            _pack_buckets(hashes, num_buckets, {"key": keys, "row_no": row_numbers})
        )

    def sum_bucket_weights(packed: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        combined = {
            name: np.append(bucket_weights[name], hot_weights[name])
            for name in ("key", *WEIGHT_COLUMNS)
        }
        ngrams = _unpack_bucket(packed)
        weights = _sum_weights_by_key("key", combined)
        indices = pd.Index(weights["key"]).get_indexer(ngrams["key"])
        row_numbers, indices = ngrams["row_no"][indices >= 0], indices[indices >= 0]
        sums = _sum_weights_by_key(
            "row_no",
            {"row_no": row_numbers, **{n: weights[n][indices] for n in WEIGHT_COLUMNS}},
        )
        return pa.table(
            _pack_buckets(_hash_row_numbers(sums["row_no"]), num_buckets, sums)
        )

    def merge_sums(packed: pa.Table) -> pa.Table:
        return pa.table(_sum_weights_by_key("row_no", _unpack_bucket(packed)))

    schema = "bucket bigint, key array<bigint>, row_no array<bigint>"
    array_schema = ", ".join(f"{name} array<double>" for name in WEIGHT_COLUMNS)
    return (
        texts.mapInArrow(lambda batches: map(pack_batch, batches), schema)
        .groupBy("bucket")
        .cogroup(
            tail.where(~is_hot_key)
            .withColumn("bucket", F.pmod("key", num_buckets))
            .groupBy("bucket")
        )
        .applyInArrow(
            sum_bucket_weights, f"bucket bigint, row_no array<bigint>, {array_schema}"
        )
        .groupBy("bucket")
        .applyInArrow(merge_sums, f"row_no bigint, {WEIGHT_SUMS_SCHEMA}")
        .withColumnsRenamed({name: f"rare_{name}" for name in WEIGHT_COLUMNS})
    )


def _find_hot_keys(texts: DataFrame, min_occurrences: float) -> np.ndarray:
    """Sample ``rare`` and return the keys estimated to occur at least ``min_occurrences`` times."""
    fraction = skew.SAMPLES_PER_SPLIT / max(min_occurrences, 1)
    sample = texts.select(
        F.explode(F.filter("rare", lambda _: F.rand(SEED) < fraction)).alias("key")
    )
    hot_keys = (
        sample.groupBy("key").count().where(F.col("count") >= skew.SAMPLES_PER_SPLIT)
    )
    return hot_keys.toArrow()["key"].to_numpy()


def _sum_weights_by_key(
    key: str, columns: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Group by column ``key`` and sum the ``WEIGHT_COLUMNS``."""
    codes, distinct_keys = pd.factorize(columns[key])
    return {
        key: distinct_keys,
        **{n: np.bincount(codes, columns[n]).astype(float) for n in WEIGHT_COLUMNS},
    }


def _hash_row_numbers(row_numbers: np.ndarray) -> np.ndarray:
    return mix_hashes(row_numbers.view(np.uint64)).view(np.int64)


def _iter_ngram_keys(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the keys of the n-grams ending at each token, and a within-text mask."""
    keys = tokens
    within_text = np.ones(len(tokens), bool)
    is_context = within_text
    while True:
        yield keys, within_text
        # Every text ends with the end token, so rolling puts one before each text's first word.
        keys = _hash_ngrams(np.roll(keys, 1), keys)
        within_text = np.roll(is_context, 1)
        is_context = within_text & (tokens != END)


def _hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash n-grams from their context (first n-1 words) and suffix (last n-1 words) keys."""
    return mix_hashes((contexts + 1) * STEP + suffixes)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes with ``END`` after each text, and the text offsets."""
    distinct_words, codes, offsets = tokenize_whitespace(texts)
    hashes = hash_strings(distinct_words)[codes]
    return np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _mass(tokens: int, distinct: int) -> float:
    return tokens + PSEUDO_COUNT * (distinct + 1)


def _build_ngram_filter(ngrams: DataFrame) -> np.ndarray:
    return build_bloom_filter(ngrams, "key", ngrams.count() // KEYS_PER_FILTER_WORD)


def _skew_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return skew.skew_join(df, table, [key], how, skew.sample_keys(df, [key]))


def _clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark keeps finished shuffles' files until it runs.

    The latest query may still be referenced, so rely on this only for earlier queries.
    """
    spark.sparkContext._jvm.System.gc()
