"""Training data preparation, model training and evaluation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import (
    INSPECTION_EXAMPLE,
    MODEL_VERSION,
    THRESHOLD,
    TRAINING_EXAMPLE,
)
from cellsieve.functions.text import truncate_text
from cellsieve.jobs import evaluate, ingest, inspection, train
from cellsieve.models.store import load_model, save_model
from cellsieve.models.text_classifier import TextClassifier
from cellsieve.models.word_weights import NaiveBayes
from cellsieve.operators import cleaning, scoring, trends
from cellsieve.sources import training_csv
from cellsieve.sources.snapshots import publish_snapshot
from cellsieve.sources.tables import read_table
from cellsieve.training import fine_tuning
from cellsieve.training.logistic import fit_logistic
from cellsieve.workspace import new_temp_path, stage_to_parquet

ID_KEY = ["id"]
ONE_LOGIT_VERSION = "v1.2"
VALIDATION_SET = "sheets"


def validate_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's record counts by error type and class, and whether it can be split."""
    return training_csv.file_report(read_table(spark, data_dir, "training_files")).drop(
        "file_name"
    )


def ingest_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, quarantining invalid records and returning the valid ones."""
    deliveries = read_table(spark, data_dir, "training_files")
    result = ingest.ingest_deliveries(
        deliveries, new_temp_path(spark, "training-table")
    )
    return result.records.select("file_id", "id", "label", "note")


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training corpus as text and a binary target, with missing texts filled in."""
    return _read_corpus(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus 80/20 deterministically, preserving exact class proportions."""
    texts = cleaning.prepare_training_texts(
        read_table(spark, data_dir, "training_rows")
    )
    return train.split_with_report(texts, ID_KEY)


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered CSV files and return each valid record with its split and score."""
    records = training_csv.parse_records(read_table(spark, data_dir, "training_files"))
    models_dir = new_temp_path(spark, "models")
    result = train.train_from_records(
        records, models_dir, prepare=TextClassifier.with_features
    )
    return result.scored.select(
        "file_id", "id", "text", "target", "split", "prob_unsafe", "prediction"
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-form documents to their labels, then split, train and score."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "target")
    documents = read_table(spark, data_dir, "documents").where("text IS NOT NULL")
    labelled = documents.withColumn("text", truncate_text("text")).join(
        labels, "doc_id"
    )
    texts = stage_to_parquet(labelled.where(cleaning.IS_BINARY))
    models_dir = new_temp_path(spark, "models")
    result = train.split_and_train(texts, ["doc_id"], models_dir, threshold=THRESHOLD)
    return result.scored.select(
        "doc_id", "target", "split", "prob_unsafe", "prediction"
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold probability for each labelled row using five stratified folds."""
    texts = TextClassifier.with_features(_read_corpus(spark, data_dir))
    return train.cross_validate(texts, ID_KEY, new_temp_path(spark, "models"))


def train_save_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload and evaluate a model, scoring each row before and after saving."""
    release_dir = new_temp_path(spark, "release")
    test_rows = read_table(spark, data_dir, "test_rows")
    model = TextClassifier.fit(_read_corpus(spark, data_dir))
    save_model(spark, model, f"{release_dir}/models", MODEL_VERSION)
    reloaded_model = load_model(spark, f"{release_dir}/models", MODEL_VERSION)

    texts = test_rows.withColumn("text", truncate_text("label"))
    scored = scoring.with_probability(texts, ["row_id"], model, "prob_before_save")
    return evaluate.evaluate(
        scored, reloaded_model, f"{release_dir}/results", charts=False
    ).scored.select(
        "row_id", "test_set", "target", "prob_unsafe", "prob_before_save", "prediction"
    )


def inspect_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then report its saved metadata and two example predictions."""
    models_dir = new_temp_path(spark, "models")
    save_model(
        spark, NaiveBayes.fit(_read_corpus(spark, data_dir)), models_dir, MODEL_VERSION
    )
    inspection_report, training_report = (
        inspection.describe_model(
            spark, models_dir, MODEL_VERSION, example, train.ARGMAX_THRESHOLD
        )
        for example in (INSPECTION_EXAMPLE, TRAINING_EXAMPLE)
    )
    return inspection_report.union(training_report).select(
        "example",
        "vocab_size",
        "tokens",
        "input_ids",
        "attention_mask",
        "decoded",
        "parameter_count",
        "size_mb",
        "prob_unsafe",
        "prediction",
    )


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier on the full corpus and return its saved parameter table."""
    model = NaiveBayes.fit(_read_corpus(spark, data_dir))
    models_dir = new_temp_path(spark, "models")
    save_model(spark, model, models_dir, MODEL_VERSION)
    return publish_snapshot(
        model.parameters(), f"{models_dir}/{MODEL_VERSION}/parameters"
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each evaluation text with naive Bayes as a fully reproducible baseline."""
    model = NaiveBayes.fit(_read_corpus(spark, data_dir))
    if not model.knows_both_classes:
        return spark.createDataFrame(
            [], "row_id bigint, log_odds double, prediction int"
        )
    test_rows = read_table(spark, data_dir, "test_rows").where("label IS NOT NULL")
    scored = model.with_logits(
        _truncate_test_texts(test_rows).select("row_id", "text"), ["row_id"]
    )
    return scored.selectExpr(
        "row_id", "logit AS log_odds", "int(logit >= 0) AS prediction"
    )


def logistic_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on all corpus words and return its saved weights."""
    fits = fit_logistic(_read_corpus(spark, data_dir))
    models_dir = new_temp_path(spark, "models")
    save_model(spark, fits.model(0), models_dir, MODEL_VERSION)
    return load_model(spark, models_dir, MODEL_VERSION).table


def tune_weight_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic models with four weight decay values and save the one that validates best."""
    test_rows = cleaning.filter_complete_test_rows(
        read_table(spark, data_dir, "test_rows")
    )
    validation_rows = test_rows.where(F.col("test_set") == VALIDATION_SET).where(
        cleaning.IS_BINARY
    )
    validation = _truncate_test_texts(validation_rows).selectExpr(
        "row_id AS id", "text", "target"
    )
    corpus = _read_corpus(spark, data_dir)
    return train.choose_weight_decay(
        corpus, validation, ID_KEY, new_temp_path(spark, "models")
    )


def fine_tune_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a saved head for ten epochs with frozen embeddings and save the final head."""
    model = load_model(spark, data_dir, ONE_LOGIT_VERSION)
    models_dir = new_temp_path(spark, "models")
    version = f"{ONE_LOGIT_VERSION}-tuned"
    return train.retrain_head(
        _read_corpus(spark, data_dir), ID_KEY, model, models_dir, version
    )


def fine_tune_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled rows before and after fine-tuning the saved embeddings and head."""
    model = load_model(spark, data_dir)
    version = f"{MODEL_VERSION}-tuned"
    baseline = scoring.with_probability(
        _read_corpus(spark, data_dir), ID_KEY, model, "prob_before"
    )
    scorable = stage_to_parquet(baseline.where("prob_before IS NOT NULL"))
    fit = partial(fine_tuning.tune_embeddings, key=ID_KEY, model=model, version=version)
    result = train.split_and_train(
        scorable, ID_KEY, new_temp_path(spark, "models"), version, fit
    )
    return result.scored.selectExpr(
        "id", "target", "split", "prob_before", "prob_unsafe AS prob_after"
    )


def logits_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdout logits to probabilities and to threshold and argmax predictions."""
    logits = read_table(spark, data_dir, "holdout_logits")
    return scoring.predict_from_logits(logits, ["id", "model_version", "epoch_no"])


def holdout_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout loss and metrics per model and epoch, flagging each model's best epoch."""
    logits = read_table(spark, data_dir, "holdout_logits")
    return trends.compute_epoch_metrics(logits, _read_corpus(spark, data_dir))


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_binary_training_texts(
        read_table(spark, data_dir, "training_rows")
    )


def _truncate_test_texts(test_rows: DataFrame) -> DataFrame:
    return test_rows.withColumn("text", truncate_text("label")).drop("label", "note")
