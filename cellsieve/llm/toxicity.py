"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose features are the words of a text and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
learn how reliable the earlier ones are on unseen texts.

A few abusive words make a text toxic regardless of its length, so word features are binary and are
not length-normalised. Spark counts the words in the labelled sample and selects those associated
with a category. Only these are used for fitting. The fitted chain scores texts without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.batch_math import log_loss, sigmoid
from cellsieve.functions.batch_words import owners, split_by_sizes
from cellsieve.functions.udfs import batch_udf
from cellsieve.llm.batches import (
    dictionary_encode_words,
    from_utf8_bytes,
    select_id_and_text,
    map_slices,
    configure_arrow_batch_size,
    hash_strings,
    iter_text_slices,
    to_utf8_bytes,
)
from cellsieve.llm.columns import quoted_column_names, text_or_empty, unique_column_name
from cellsieve.training.steps import LBFGS
from cellsieve.workspace import stage_to_parquet

THRESHOLD = 0.5
# Minimum G statistic to select a word for a category; one word in 20,000 reaches it by chance.
MIN_EVIDENCE = 15.0
# Precision of the Gaussian prior on each weight.
REG_PARAM = 0.1
MAX_ITERATIONS = 2000

# Maps every ASCII byte other than a letter or digit to a space.
ASCII_WORD_BYTES = np.uint8(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)]
)
NON_ASCII_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—、。，！？"


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def beside(self, column: np.ndarray) -> "Features":
        """Return a copy with ``column`` appended."""
        num_rows, num_columns = self.shape
        return Features(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_columns)),
            np.append(self.values, column),
            (num_rows, num_columns + 1),
        )

    def within(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "Features":
        """Return a copy with all entries outside the row and column masks set to zero."""
        mask = row_mask[self.rows] & column_mask[self.columns]
        return Features(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain. Each category has weights for ``words``, a bias and preceding categories."""

    words: pd.Index
    weights: dict[str, np.ndarray]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct with each category's probability. A null or empty text has no words."""

        def predict(texts: pa.Array) -> pa.Array:
            features = _build_features(
                _to_vocabulary_indices(_hash_distinct_words(texts), self.words),
                len(self.words),
            )
            predictions = []
            for weights in self.weights.values():
                predictions.append(sigmoid(features.times(weights)))
                features = features.beside(predictions[-1])
            return pa.StructArray.from_arrays(predictions, list(self.weights))

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict(texts[rows]) for rows in iter_text_slices(texts)]
            )

        fields = ", ".join(f"`{category}`: double" for category in self.weights)
        return batch_udf(predict_batch, f"struct<{fields}>")(text_or_empty(text))

    def toxicity(self, probabilities: Column) -> Column:
        """Return the last category's probability, which is the overall toxicity score."""
        return probabilities[list(self.weights)[-1]]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    max_rows: int = 50_000,
    max_words: int = 20_000,
) -> ToxicityChain:
    """Fit a chain to the 0/1 columns ``categories`` of ``labels``, joined on ``doc_id``.

    Training uses a deterministic sample of at most ``max_rows`` untruncated texts and keeps the
    ``max_words`` most informative words. A label applies to all texts with its id. Identical texts
    are deduplicated and count as positive if any of their labels is. A null label excludes the text
    for that category, and a null id never matches. With no labelled texts every probability is 0.5.
    """
    if folds < 2 or not categories:
        raise ValueError("A chain needs a category and at least two folds")
    examples = _prepare_examples(docs, labels, categories, folds, max_rows)
    vocabulary, is_informative = _select_informative_words(
        examples, len(categories), folds, max_words
    )
    word_indices = batch_udf(
        lambda hashes: _to_vocabulary_indices(hashes, vocabulary), "array<int>"
    )("words")
    table = examples.withColumn("words", word_indices).toArrow().sort_by("text_key")

    features = _build_features(table["words"].combine_chunks(), len(vocabulary))
    fold_ids, weights = table["fold"].to_numpy(), {}
    for category_idx, category in enumerate(categories):
        target = table[f"target_{category_idx}"].fill_null(-1).to_numpy()
        out_of_fold = np.zeros(len(target))
        # Fold index ``folds`` is empty, so the last fit uses all labelled rows and gives the final
        # weights. The other fits only produce out-of-fold features for later categories.
        for held_out in range(
            0 if category_idx + 1 < len(categories) else folds, folds + 1
        ):
            train_mask = (target >= 0) & (fold_ids != held_out)
            feature_mask = np.append(
                is_informative[:, category_idx, held_out], [True] * (category_idx + 1)
            )
            weights[category] = _fit_logistic(
                features.within(train_mask, feature_mask), target, train_mask
            )
            out_of_fold += (fold_ids == held_out) * sigmoid(
                features.times(weights[category])
            )
        features = features.beside(out_of_fold)
    return ToxicityChain(vocabulary, weights)


def with_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``categories``, ``toxicity`` and ``toxic`` (true if strictly above the threshold).

    Rows are scored independently, including duplicates. Columns with these names are replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    toxicity = chain.toxicity(F.col("categories"))
    scored = docs.withColumn("categories", chain.probabilities("text"))
    return scored.withColumns({"toxicity": toxicity, "toxic": toxicity > threshold})


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`with_toxicity` flags as toxic, leaving all columns unchanged."""
    configure_arrow_batch_size(docs.sparkSession)
    score_col = unique_column_name(docs, "toxicity")
    scored = docs.withColumn(score_col, chain.toxicity(chain.probabilities("text")))
    return scored.where(F.col(score_col) <= threshold).select(quoted_column_names(docs))


def _prepare_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_rows: int,
) -> DataFrame:
    """Stage the training sample with text_key, fold, words, and a target column per category."""
    target_cols = [f"target_{i}" for i in range(len(categories))]
    int_labels = labels.select(
        "doc_id", *(F.col(category).cast("int") for category in categories)
    )
    # Pre-filter by hash so that only about 2 * max_rows rows are shuffled for the sort and limit.
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * max_rows / max(int_labels.count(), 1)
    candidates = int_labels.toDF("doc_id", *target_cols).where(
        id_hash / 2.0**64 + 0.5 <= fraction
    )
    sample = candidates.orderBy(id_hash, *target_cols).limit(max_rows)

    def hash_words(batch: pa.RecordBatch) -> dict:
        passthrough = {name: batch[name] for name in ["text_key", *target_cols]}
        return passthrough | {"words": _hash_distinct_words(batch["text"])}

    texts = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    deduplicated = texts.groupBy("text").agg(
        *(F.max(name).alias(name) for name in target_cols)
    )
    schema = f"text_key bigint, {' int, '.join(target_cols)} int, words array<bigint>"
    keyed = deduplicated.withColumn("text_key", F.xxhash64("text"))
    hashed = map_slices(keyed, hash_words, schema)
    examples = stage_to_parquet(
        hashed.withColumn("fold", F.pmod("text_key", F.lit(folds)))
    )
    # A doc_id can match any number of texts, so apply the row limit again after the join.
    first_keys = examples.select("text_key").orderBy("text_key").limit(max_rows)
    return examples.where(
        F.col("text_key") <= first_keys.agg(F.max("text_key")).first()[0]
    )


def _select_informative_words(
    examples: DataFrame, num_categories: int, folds: int, max_words: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the selected word hashes and a feature mask indexed [word, category, held-out fold]."""
    count_cols = {
        (category_idx, target, fold): f"n_{category_idx}_{target}_{fold}"
        for category_idx, target, fold in np.ndindex(num_categories, 2, folds)
    }
    count_exprs = [
        F.expr(
            f"count_if(target_{category_idx} = {target} AND fold = {fold}) AS {name}"
        )
        for (category_idx, target, fold), name in count_cols.items()
    ]
    totals = examples.agg(*count_exprs).first()

    def build_g_test_input(category_idx: int, held_out: int) -> str:
        train_cols = [
            [count_cols[category_idx, t, f] for f in range(folds) if f != held_out]
            for t in (0, 1)
        ]
        negatives, positives = (
            sum(totals[name] for name in names) for names in train_cols
        )
        misses, hits = (" + ".join(names) for names in train_cols)
        base_rate = (positives + 0.5) / (positives + negatives + 1)
        return f"named_struct('hits', {hits}, 'misses', {misses}, 'rate', {base_rate}D)"

    g_test_inputs = ", ".join(
        build_g_test_input(*index) for index in np.ndindex(num_categories, folds + 1)
    )
    counts = (
        examples.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    in_multiple_texts = f"{' + '.join(count_cols.values())} > {num_categories}"
    top_words = (
        counts.where(in_multiple_texts)
        .select(
            "word",
            F.transform(F.expr(f"array({g_test_inputs})"), _g_statistic).alias(
                "evidence"
            ),
        )
        .where(F.array_max("evidence") >= MIN_EVIDENCE)
        .orderBy(F.array_max("evidence").desc(), "word")
        .limit(max_words)
        .toArrow()
    )
    g_statistics = top_words["evidence"].combine_chunks().flatten().to_numpy()
    is_informative = g_statistics.reshape(-1, num_categories, folds + 1) >= MIN_EVIDENCE
    return pd.Index(top_words["word"].to_numpy()), is_informative


def _g_statistic(test: Column) -> Column:
    """Return the G statistic if a word's positive rate exceeds the base ``rate``, otherwise 0."""
    num_texts = test["hits"] + test["misses"]

    def term(observed: Column, expected_rate: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (num_texts * expected_rate))
        ).otherwise(0.0)

    statistic = term(test["hits"], test["rate"]) + term(
        test["misses"], 1 - test["rate"]
    )
    return F.when(test["hits"] > num_texts * test["rate"], statistic).otherwise(0.0)


def _fit_logistic(
    features: Features, target: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised log loss on the ``train_mask`` rows."""
    rows, columns, values, (_, num_features) = features
    optimizer = LBFGS(np.zeros(num_features))
    for _ in range(MAX_ITERATIONS):
        weights = optimizer.trial
        logits = features.times(weights)
        p = sigmoid(logits)
        hessian_diag = (
            np.bincount(columns, values**2 * (p * (1 - p))[rows], num_features)
            + REG_PARAM
        )
        optimizer.tell(
            log_loss(logits[train_mask], target[train_mask]).sum()
            + REG_PARAM / 2 * weights @ weights,
            np.bincount(columns, values * (p - target)[rows], num_features)
            + REG_PARAM * weights,
            lambda step, scale=hessian_diag: step / scale,
        )
        # By strong convexity, this condition means the loss is within 0.1% of its minimum.
        if (
            optimizer.gradient @ optimizer.gradient
            <= 2e-3 * REG_PARAM * optimizer.value
        ):
            return optimizer.point
    raise RuntimeError(
        f"A link of the chain did not converge in {MAX_ITERATIONS} steps"
    )


def _hash_distinct_words(texts: pa.Array) -> pa.ListArray:
    """Hash the distinct words of each text after lowercasing and stripping punctuation."""
    data, offsets = to_utf8_bytes(texts)
    cleaned = from_utf8_bytes(ASCII_WORD_BYTES[data], offsets)
    words = dictionary_encode_words(pc.utf8_split_whitespace(cleaned))
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.distinct, NON_ASCII_PUNCTUATION)
    ).dictionary_encode()
    pairs = np.sort(words.owners << 32 | normalized.indices.to_numpy()[words.codes])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    hashes = hash_strings(normalized.dictionary).view(np.int64)[pairs & 0xFFFFFFFF]
    return split_by_sizes(
        pa.array(hashes), np.bincount(pairs >> 32, minlength=len(texts))
    )


def _to_vocabulary_indices(
    word_hashes: pa.ListArray, vocabulary: pd.Index
) -> pa.ListArray:
    """Map word hashes to their indices in ``vocabulary``, dropping out-of-vocabulary words."""
    indices = vocabulary.get_indexer(word_hashes.flatten().to_numpy()).astype(np.int32)
    sizes = np.bincount(owners(word_hashes)[indices >= 0], minlength=len(word_hashes))
    return split_by_sizes(pa.array(indices[indices >= 0]), sizes)


def _build_features(word_indices: pa.ListArray, vocab_size: int) -> Features:
    columns = word_indices.flatten().to_numpy()
    word_features = Features(
        owners(word_indices),
        columns,
        np.ones(len(columns)),
        (len(word_indices), vocab_size),
    )
    return word_features.beside(np.ones(len(word_indices)))
