"""General-purpose text classifier: Spark ML logistic regression on hashed word features."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.functions.text import WORD_PATTERN
from cellsieve.models.base import NULL_TEXT_ERROR, ModelDescription, Model
from cellsieve.workspace import limit_partitions, run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 15
# Elastic net: the L1 half of the penalty zeroes the weights of the many uninformative words.
REG_PARAM = 0.01
L1_RATIO = 0.5


class TextClassifier(Model):
    """A tokenizer that maps ``_text`` to ``_features``, followed by logistic regression."""

    is_cheap = True

    def __init__(self, tokenizer: PipelineModel, regression: LogisticRegressionModel):
        self.tokenizer = tokenizer
        self.regression = regression

    @staticmethod
    def with_features(
        df: DataFrame, hashed_features: int = NUM_HASHED_FEATURES
    ) -> DataFrame:
        """Add ``_features`` and stage the result to Parquet for reuse in fitting and scoring."""
        return stage_to_parquet(_with_features(df, _build_tokenizer(hashed_features)))

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        reg_param: float = REG_PARAM,
        iterations: int = MAX_ITERATIONS,
    ) -> "TextClassifier":
        """Fit on the ``text`` and 0/1 ``target`` of all rows, capped at ``iterations``.

        Logs the number of iterations run. To use a different number of hash buckets, pass the
        output of :meth:`with_features`.
        """
        if "_features" not in train_df.columns:
            train_df = cls.with_features(train_df.select("text", "target"))
        if train_df.isEmpty():
            raise ValueError("There are no labelled rows to train on")
        tokenizer = _build_tokenizer(
            train_df.schema["_features"].metadata["ml_attr"]["num_attrs"]
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="target",
            rawPredictionCol="_outputs",
            maxIter=iterations,
            regParam=reg_param,
            elasticNetParam=L1_RATIO,
        )
        regression = estimator.fit(
            limit_partitions(train_df.select("_features", "target"))
        )
        losses = regression.summary.objectiveHistory
        iterations_run = len(losses) - 1
        improvement = losses[-2:][0] - losses[-1]
        status = "converged" if iterations_run < iterations else "reached its limit"
        log.info(
            "The fit %s after %d iterations; the last one gained %.2g",
            status,
            iterations_run,
            improvement,
        )
        return cls(tokenizer, regression.setProbabilityCol("").setPredictionCol(""))

    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        logit = F.when(
            F.expr("text IS NOT NULL"), vector_to_array(F.col("_outputs"))[1]
        )
        return self.regression.transform(_with_features(df, self.tokenizer)).select(
            *df.columns,
            logit.alias("logit"),
            F.expr(f"nvl2(text, NULL, '{NULL_TEXT_ERROR}') AS error"),
        )

    def anatomy(self, example: str) -> ModelDescription:
        regex_tokenizer, hashing_tf = self.tokenizer.stages
        example_df = SparkSession.active().range(1).withColumn("_text", F.lit(example))
        tokens = regex_tokenizer.transform(example_df).first()["_words"]
        settings = {
            "pattern": regex_tokenizer.getPattern(),
            "max_iterations": self.regression.getMaxIter(),
            "penalty": self.regression.getRegParam(),
            "l1_share": self.regression.getElasticNetParam(),
        }
        return ModelDescription(
            settings,
            {"bucket_weights": self.regression.numFeatures, "bias": 1},
            vocab_size=hashing_tf.getNumFeatures(),
            tokens=tokens,
            input_ids=list(map(hashing_tf.indexOf, tokens)),
        )

    def save(self, model_dir: str, tokenizer_dir: str) -> None:
        """Save the model and tokenizer in Spark ML's native format."""
        run_concurrently(
            SparkSession.active(),
            [
                lambda: self.tokenizer.save(tokenizer_dir),
                lambda: self.regression.save(model_dir),
            ],
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, tokenizer_dir: str
    ) -> "TextClassifier":
        """Load a classifier written by :meth:`save`."""
        loaders = [
            lambda: PipelineModel.load(tokenizer_dir),
            lambda: LogisticRegressionModel.load(model_dir),
        ]
        return cls(*run_concurrently(spark, loaders))


def _build_tokenizer(hashed_features: int) -> PipelineModel:
    regex_tokenizer = RegexTokenizer(
        inputCol="_text", outputCol="_words", pattern=WORD_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="_words",
        outputCol="_features",
        numFeatures=hashed_features,
        binary=True,
    )
    return PipelineModel([regex_tokenizer, hashing_tf])


def _with_features(df: DataFrame, tokenizer: PipelineModel) -> DataFrame:
    if "_features" in df.columns:
        return df
    filled_df = df.selectExpr("*", "coalesce(text, '') AS _text")
    return tokenizer.transform(filled_df).drop("_text", "_words")
