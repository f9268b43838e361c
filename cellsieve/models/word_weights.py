"""Linear bag-of-words models that support weight tables of any size."""

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellsieve.functions.text import WORD_PATTERN, words
from cellsieve.models.base import NULL_TEXT_ERROR, ModelDescription, Model
from cellsieve.operators.encoding import SPECIAL_TOKENS, Tokenizer
from cellsieve.operators.lookup import Lookup
from cellsieve.operators.vocabulary import assign_token_ids
from cellsieve.sources import files
from cellsieve.workspace import materialize

# Reserved tokens cannot collide with real words because brackets are tokenized separately.
BIAS_TOKEN = "[BIAS]"
ROW_COUNT_TOKEN = "[ROWS]"
WORD_COUNTS_SCHEMA = "word string, safe_count bigint, unsafe_count bigint"


class WordWeights(Model):
    """Sums the weights of a text's distinct words plus ``[BIAS]``; unseen words contribute 0."""

    distinct_words = True

    def __init__(self, table: DataFrame):
        self.table = table

    def weights(self) -> DataFrame:
        """Return (word, weight) rows, including the bias term."""
        return self.table.select("word", "weight")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.weights().select("word", F.array("weight")))

    @property
    def is_cheap(self) -> bool:
        return self._lookup.in_place

    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        (bias,) = self._lookup.entries([BIAS_TOKEN]).get(BIAS_TOKEN, [0.0])
        sums_df = self._lookup.with_word_sums(
            df, key, "_sum", [0], distinct=self.distinct_words
        )
        return sums_df.selectExpr(
            *df.columns,
            f"nvl2(text, _sum[0] + {bias}D, NULL) AS logit",
            f"nvl2(text, NULL, '{NULL_TEXT_ERROR}') AS error",
        )

    def anatomy(self, example: str) -> ModelDescription:
        vocab_df = self.table.selectExpr("word AS token").where(
            ~F.col("token").isin(BIAS_TOKEN, ROW_COUNT_TOKEN)
        )
        tokenizer_info = Tokenizer(assign_token_ids(vocab_df, ["token"])).describe(
            example
        )
        param_counts = self._parameters(
            tokenizer_info["vocab_size"] - len(SPECIAL_TOKENS)
        )
        return ModelDescription(self._rule(), param_counts, **tokenizer_info)

    def _parameters(self, word_count: int) -> dict[str, int]:
        return {"word_weights": word_count, "bias": 1}

    def _rule(self) -> dict:
        return {
            "lower_case": "A-Z",
            "pattern": WORD_PATTERN,
            "distinct": self.distinct_words,
            "ids": f"{' '.join(SPECIAL_TOKENS)}, then the words in code point order",
        }

    def save(self, model_dir: str, tokenizer_dir: str) -> None:
        """Save the model table as Parquet and the tokenizer config as JSON."""
        self.table.write.parquet(model_dir)
        path = f"{tokenizer_dir}/words.json"
        files.write_bytes(
            self.table.sparkSession, path, json.dumps(self._rule()).encode()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, tokenizer_dir: str
    ) -> "WordWeights":
        """Load a model written by :meth:`save`; its pattern must match ``WORD_PATTERN``."""
        tokenizer_config = json.loads(
            files.read_bytes(spark, f"{tokenizer_dir}/words.json")
        )
        if tokenizer_config["pattern"] != WORD_PATTERN:
            raise ValueError(
                f"The tokenizer in {tokenizer_dir} uses an unsupported word pattern"
            )
        return cls(spark.read.parquet(model_dir))


def count_words(df: DataFrame) -> DataFrame:
    """Count word occurrences per 0/1 target, storing the row counts under ``[ROWS]``.

    These are the sufficient statistics for :class:`NaiveBayes` and can be summed across batches.
    """
    words_df = df.select(
        "target",
        F.explode(F.array_append(words("text"), ROW_COUNT_TOKEN)).alias("word"),
    )
    return words_df.groupBy("word").agg(
        F.expr("count_if(target = 0) AS safe_count"),
        F.expr("count_if(target = 1) AS unsafe_count"),
    )


class NaiveBayes(WordWeights):
    """Multinomial naive Bayes with add-one smoothing over a table from :func:`count_words`."""

    distinct_words = False
    _SIDES = ("safe", "unsafe")

    @classmethod
    def fit(cls, train_df: DataFrame) -> "NaiveBayes":
        """Fit in a single pass over rows with non-null ``text`` and a 0/1 ``target``."""
        return cls(materialize(count_words(train_df)))

    @cached_property
    def _totals(self) -> Row:
        return (
            self.table.selectExpr(
                *(
                    f"sum(IF(word = '{ROW_COUNT_TOKEN}', {c}_count, 0)) AS {c}_rows"
                    for c in self._SIDES
                ),
                *(
                    f"sum(IF(word = '{ROW_COUNT_TOKEN}', 0, {c}_count + 1)) AS {c}_mass"
                    for c in self._SIDES
                ),
            )
            .na.fill(0)
            .first()
        )

    @property
    def knows_both_classes(self) -> bool:
        """Whether the training data had both classes, which is required to compute log-odds."""
        return self._totals.safe_rows > 0 and self._totals.unsafe_rows > 0

    def parameters(self) -> DataFrame:
        """Return occurrences, log_likelihood and log_prior per word and observed class."""
        row_counts = [self._totals[f"{class_name}_rows"] for class_name in self._SIDES]
        stack_args = ", ".join(
            f"{target}, {class_name}_count, ln({self._likelihood(class_name)}), "
            f"ln(try_divide({row_counts[target]}, {sum(row_counts)}))"
            for target, class_name in enumerate(self._SIDES)
        )
        columns = "target, occurrences, log_likelihood, log_prior"
        stacked_df = self.table.where(f"word != '{ROW_COUNT_TOKEN}'").selectExpr(
            "word", f"stack(2, {stack_args}) AS ({columns})"
        )
        return stacked_df.where("log_prior IS NOT NULL")

    def weights(self) -> DataFrame:
        if not self.knows_both_classes:
            raise ValueError("Naive Bayes needs training rows of both classes to score")
        prior_log_odds = math.log(self._totals.unsafe_rows / self._totals.safe_rows)
        log_likelihood_ratio = (
            f"ln({self._likelihood('unsafe')} / {self._likelihood('safe')})"
        )
        return self.table.selectExpr(
            f"IF(word = '{ROW_COUNT_TOKEN}', '{BIAS_TOKEN}', word) AS word",
            f"IF(word = '{ROW_COUNT_TOKEN}', {prior_log_odds}D, {log_likelihood_ratio}) AS weight",
        )

    def _parameters(self, word_count: int) -> dict[str, int]:
        return {"word_likelihoods": 2 * word_count, "class_priors": 2}

    def _likelihood(self, class_name: str) -> str:
        return (
            f"try_divide({class_name}_count + 1, {self._totals[f'{class_name}_mass']})"
        )
