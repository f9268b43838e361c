"""Training jobs: split labelled texts, fit a model, evaluate it on a holdout set and save it.

Reports are written to ``<models>/<version>/reports`` and logged.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import (
    MODEL_VERSION,
    SEED,
    TEST_FRACTION,
    THRESHOLD,
    TRAINING_EXAMPLE,
)
from cellsieve.jobs.inspection import score_example
from cellsieve.models.base import Model
from cellsieve.models.mean_embedding import Head, MeanEmbeddingModel
from cellsieve.models.store import save_model
from cellsieve.models.text_classifier import TextClassifier
from cellsieve.operators import cleaning, curves, metrics, sampling
from cellsieve.operators.scoring import score_texts
from cellsieve.sources import training_csv
from cellsieve.sources.snapshots import publish_snapshot
from cellsieve.training.fine_tuning import tune_head
from cellsieve.training.logistic import fit_logistic
from cellsieve.workspace import run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

#: Fits a model on rows with ``text`` and a 0/1 ``target``.
FitFunction = Callable[[DataFrame], Model]
#: Adds the features shared by fitting and scoring, so that they are computed only once.
PrepareFunction = Callable[[DataFrame], DataFrame]

# Threshold equivalent to the argmax used in training, where ties resolve to class 0.
ARGMAX_THRESHOLD = float(np.nextafter(THRESHOLD, 1))


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, all rows with their ``split`` and scores, and one row of holdout metrics."""

    model: Model
    scored: DataFrame
    holdout: DataFrame


def split_and_train(
    texts_df: DataFrame,
    key: Sequence[str],
    models_dir: str,
    version: str = MODEL_VERSION,
    fit: FitFunction = TextClassifier.fit,
    threshold: float = ARGMAX_THRESHOLD,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    check: Callable[[DataFrame], None] | None = None,
) -> TrainingResult:
    """Fit on a stratified split of texts with 0/1 targets, score all rows, and save the model."""
    spark = texts_df.sparkSession
    split_df = sampling.stratified_split(texts_df, key, test_fraction, seed, check)
    model = fit(split_df.where("split = 'train'"))

    def evaluate() -> TrainingResult:
        scored_df = stage_to_parquet(
            score_texts(split_df, key, model, threshold).drop("_features")
        )
        metrics_df = _holdout_metrics(scored_df.where("split = 'test'"))
        return TrainingResult(
            model, scored_df, _write_report(metrics_df, models_dir, version, "holdout")
        )

    save = partial(save_model, spark, model, models_dir, version)
    result, _ = run_concurrently(spark, [evaluate, save])
    return result


def train_from_records(
    records_df: DataFrame,
    models_dir: str,
    version: str = MODEL_VERSION,
    fit: FitFunction = TextClassifier.fit,
    prepare: PrepareFunction | None = None,
    missing_text: str | None = cleaning.MISSING_TEXT,
) -> TrainingResult:
    """Train on the valid parsed CSV records, and write the rejected ones to a report."""
    started_at = time.monotonic()
    spark = records_df.sparkSession
    records_df = stage_to_parquet(records_df)
    rejected_df = training_csv.filter_rejected_records(records_df)
    publish_snapshot(rejected_df, _report_path(models_dir, version, "rejected_records"))

    texts_df = cleaning.prepare_training_texts(
        training_csv.filter_valid_records(records_df), missing_text
    )
    key = training_csv.RECORD_KEY
    texts_df = prepare(texts_df) if prepare else texts_df
    result = split_and_train(
        texts_df, key, models_dir, version, fit, check=require_both_classes
    )
    example = score_example(spark, result.model, TRAINING_EXAMPLE, ARGMAX_THRESHOLD)
    log.info("%r is predicted as class %d", TRAINING_EXAMPLE, example.prediction)
    log.info("Training took %.1f s", time.monotonic() - started_at)
    return result


def train_from_folder(
    spark: SparkSession,
    csv_folder: str,
    models_dir: str,
    version: str = MODEL_VERSION,
    fit: FitFunction = TextClassifier.fit,
    prepare: PrepareFunction | None = None,
) -> TrainingResult:
    """Run :func:`train_from_records` on the CSV files in a folder."""
    records_df = training_csv.read_csv_folder(spark, csv_folder)
    return train_from_records(records_df, models_dir, version, fit, prepare)


def require_both_classes(classes: DataFrame) -> None:
    """Raise unless each class in (target, class_size) has enough rows for a train/test split."""
    class_sizes = {0: 0, 1: 0} | dict(classes.where(cleaning.IS_BINARY).collect())
    for target, size in class_sizes.items():
        if size < training_csv.MIN_CLASS_ROWS:
            raise ValueError(
                f"Cannot split: class {target} has {size} rows, fewer than two"
            )


def split_with_report(
    texts_df: DataFrame, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Split the labelled rows, and warn about unlabelled rows and single-row classes."""
    stats_df = (
        texts_df.groupBy("target")
        .count()
        .selectExpr(
            "sum(IF(target IS NULL, count, 0)) AS unlabelled",
            f"count_if(target IS NOT NULL AND count < {training_csv.MIN_CLASS_ROWS}) AS tiny",
        )
    )
    labelled_df = texts_df.where("target IS NOT NULL")
    stats, split_df = run_concurrently(
        texts_df.sparkSession,
        [
            stats_df.first,
            partial(sampling.stratified_split, labelled_df, key, seed=seed),
        ],
    )
    if stats.unlabelled:
        log.warning(
            "%d rows have no note and are left out of the split", stats.unlabelled
        )
    if stats.tiny:
        log.warning(
            "%d classes have fewer than two rows and cannot be in both parts",
            stats.tiny,
        )
    return split_df


def cross_validate(
    texts_df: DataFrame,
    key: Sequence[str],
    models_dir: str,
    version: str = MODEL_VERSION,
    fit: FitFunction = TextClassifier.fit,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for every row, and report the metrics per fold."""
    folds_df = sampling.assign_stratified_folds(texts_df, key, num_folds, seed)

    def score_fold(fold: int) -> DataFrame:
        model = fit(folds_df.where(f"fold != {fold}"))
        return score_texts(
            folds_df.where(f"fold = {fold}"), key, model, ARGMAX_THRESHOLD
        )

    scored_folds = run_concurrently(
        texts_df.sparkSession, [partial(score_fold, f + 1) for f in range(num_folds)]
    )
    columns = [*key, "target", "fold", "prob_unsafe", "prediction"]
    scored_df = stage_to_parquet(
        reduce(DataFrame.unionByName, scored_folds).select(columns)
    )
    _write_report(
        metrics.compute_summary_metrics(scored_df, ["fold"]),
        models_dir,
        version,
        "folds",
    )
    return scored_df


def retrain_head(
    texts_df: DataFrame,
    key: Sequence[str],
    model: MeanEmbeddingModel,
    models_dir: str,
    version: str,
) -> DataFrame:
    """Retrain a model's head, save the final epoch as ``version``, and return one row per epoch."""
    spark = texts_df.sparkSession
    epochs = tune_head(texts_df, key, model)
    if epochs:
        head = Head(version, np.array(epochs[-1].weights), epochs[-1].bias)
        save_model(spark, MeanEmbeddingModel(model.tokens, head), models_dir, version)
    schema = "epoch_no int, row_count bigint, loss double, bias double, weights array<double>"
    return _create_small_df(spark, [asdict(epoch) for epoch in epochs], schema)


def choose_weight_decay(
    train_df: DataFrame,
    validation_df: DataFrame,
    key: Sequence[str],
    models_dir: str,
    version: str = MODEL_VERSION,
    exponents: Sequence[int] = (-4, -3, -2, -1),
) -> DataFrame:
    """Grid-search weight decays ``10 ** exponent`` and save the model with lowest validation loss.

    If the losses are tied or missing, the strongest decay is selected.
    """
    spark = train_df.sparkSession
    fits = fit_logistic(train_df, [10.0**exponent for exponent in exponents])
    losses = fits.losses(validation_df, key)
    best_index = min(
        range(len(exponents)), key=lambda i: (losses[i] or 0, -exponents[i])
    )
    save_model(spark, fits.model(best_index), models_dir, version)
    rows = [
        {
            "decay_exponent": exponent,
            "objective": fits.objectives[i],
            "validation_loss": losses[i],
            "chosen": i == best_index,
        }
        for i, exponent in enumerate(exponents)
    ]
    schema = (
        "decay_exponent int, objective double, validation_loss double, chosen boolean"
    )
    return _create_small_df(spark, rows, schema)


def _holdout_metrics(holdout_df: DataFrame) -> DataFrame:
    keys = ["split"]
    auc_df = curves.compute_auc_metrics(
        curves.compute_binary_curve_points(holdout_df, keys), keys
    ).select(*keys, "roc_auc")
    return metrics.compute_summary_metrics(holdout_df, keys).join(auc_df, keys, "left")


def _report_path(models_dir: str, version: str, name: str) -> str:
    return f"{models_dir}/{version}/reports/{name}"


def _write_report(
    report_df: DataFrame, models_dir: str, version: str, name: str
) -> DataFrame:
    """Write and log a report with one row per split or fold."""
    published_df = publish_snapshot(report_df, _report_path(models_dir, version, name))
    for (row_json,) in published_df.select(F.to_json(F.struct("*"))).collect():
        log.info("Model %s, %s: %s", version, name, row_json)
    return published_df


def _create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows) if rows else [], schema)
