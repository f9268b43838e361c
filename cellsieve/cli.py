"""Train, run and evaluate safe/unsafe text classifiers on Spark."""

import argparse
import inspect
import logging
import sqlite3
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellsieve import defaults
from cellsieve.jobs import evaluate, history, ingest, score, screen, train
from cellsieve.jobs.inspection import describe_model, inspect_models
from cellsieve.models.mean_embedding import MeanEmbeddingModel
from cellsieve.models.store import load_model
from cellsieve.models.text_classifier import (
    NUM_HASHED_FEATURES,
    MAX_ITERATIONS,
    TextClassifier,
)
from cellsieve.models.word_weights import NaiveBayes
from cellsieve.plans import (
    datasets,
    evaluation,
    evaluation_data,
    model_quality,
    runs,
    streams,
    tokens,
    training,
)
from cellsieve.session import build_session
from cellsieve.sources import training_csv
from cellsieve.sources.sqlite import read_database_files
from cellsieve.sources.tables import read_source, stream_folder
from cellsieve.streaming.cells import FindingsJob, HourlyVerdictsJob
from cellsieve.streaming.score_log import (
    FailureWindowsJob,
    LatestScoresJob,
    RunningMetricsJob,
)
from cellsieve.streaming.training import TrainingFolderJob, WordCountsJob
from cellsieve.training.fine_tuning import tune_embeddings
from cellsieve.training.logistic import fit_logistic

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 20
QUERY_MODULES = (
    evaluation_data,
    evaluation,
    runs,
    model_quality,
    tokens,
    training,
    datasets,
    streams,
)
MODEL_KINDS = ("text_classifier", "naive_bayes", "word_weights", "mean_embedding")

# Each streaming job, and the table whose Parquet files it watches for; None stands for CSV files.
STREAMING_JOBS = {
    "training-table": (TrainingFolderJob, None),
    "word-counts": (WordCountsJob, "training_rows"),
    "findings": (FindingsJob, "dataset_cells"),
    "hourly-verdicts": (HourlyVerdictsJob, "dataset_cells"),
    "running-metrics": (RunningMetricsJob, "score_log"),
    "latest-scores": (LatestScoresJob, "score_log"),
    "failure-windows": (FailureWindowsJob, "score_log"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *map(logging.FileHandler, filter(None, [args.log_file])),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("cellsieve").setLevel(logging.INFO)
    try:
        result = args.run(build_session(dict(args.conf)), args)
    except (AnalysisException, FileNotFoundError, ValueError, sqlite3.Error) as error:
        log.error("%s", error)
        return 1
    in_full = args.run is _inspect
    result.show(MAX_DISPLAY_ROWS, truncate=0 if in_full else 60, vertical=in_full)
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`cellsieve.plans` by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a classifier on a folder of CSV files, test it on held-out rows, and save it."""
    fit = _get_fit_function(spark, args)
    prepare = None
    if args.kind == "text_classifier":
        prepare = partial(
            TextClassifier.with_features, hashed_features=args.hashed_features
        )
    folders = args.csv_folder, args.models
    return train.train_from_folder(spark, *folders, args.version, fit, prepare).holdout


def _get_fit_function(
    spark: SparkSession, args: argparse.Namespace
) -> train.FitFunction:
    key = training_csv.RECORD_KEY
    base_models = args.base_models or args.models
    match args.kind:
        case "naive_bayes":
            return NaiveBayes.fit
        case "word_weights":
            return lambda texts: fit_logistic(texts).model(0)
        case "mean_embedding":
            base = load_model(spark, base_models, args.base_version)
            if not isinstance(base, MeanEmbeddingModel):
                raise ValueError(f"Model {args.base_version} has no embeddings to tune")
            return partial(tune_embeddings, key=key, model=base, version=args.version)
        case _:
            return partial(TextClassifier.fit, iterations=args.iterations)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate a saved model on a labelled table, and write the record and the chart data."""
    result = evaluate.evaluate_table(
        spark,
        args.source,
        args.models,
        args.results,
        args.version,
        args.threshold,
        test_set=args.test_set,
        sample_size=args.sample_size,
        seed=args.seed,
        database=args.sqlite or dict(args.jdbc),
    )
    return result.records.select(*evaluate.LOGGED_METRICS)


def _evaluate_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate a saved model on one table of every SQLite file in a folder."""
    databases = read_database_files(spark, args.path)
    results = evaluate.evaluate_databases(
        databases, args.models, args.results, args.table, args.version, args.threshold
    )
    return results.select(*evaluate.LOGGED_METRICS, "error")


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Try an example string on one saved model, or on all that share a vocabulary."""
    if args.version:
        return describe_model(spark, args.models, args.version, args.example)
    return inspect_models(spark, args.models, args.example)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every cell of a table with a saved model."""
    return score.score_table(
        spark, args.source, args.models, args.output, args.version, args.threshold
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every text column of any table, pass the clean rows on, and hold back the others."""
    rows = read_source(spark, args.source)
    model = load_model(spark, args.models, args.version)
    return screen.screen_table(rows, model, args.output, args.threshold).held


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new CSV files of a folder into a typed table and a quarantine."""
    return ingest.ingest_folder(spark, args.csv_folder, args.output).records


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """File a JSON record for every run of a score log."""
    return history.update_history(
        read_source(spark, args.source), args.output, args.threshold
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over a folder of arriving files."""
    job_class, table = STREAMING_JOBS[args.job]
    if table == "dataset_cells":
        model = load_model(spark, args.models, args.version)
        job = job_class(spark, args.output, model, args.threshold)
    else:
        job = job_class(spark, args.output)
    if table is None:
        source = training_csv.stream_csv_paths(spark, args.folder)
    else:
        source = stream_folder(spark, args.folder, table)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
    return job.catch_up(source)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of the standard tables."""
    result = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
        return spark.read.parquet(args.output)
    return result


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    shared = {
        "source": {"help": "a catalog table, or a Parquet path with a slash in it"},
        "csv_folder": {
            "help": "a folder of CSV files with the columns id, label and note"
        },
        "--models": {"default": "models", "help": "the folder of saved models"},
        "--version": {"default": defaults.MODEL_VERSION},
        "--threshold": {"type": float, "default": defaults.THRESHOLD},
        "--output": {"required": True, "help": "the folder to write to"},
    }
    parser = argparse.ArgumentParser(prog="cellsieve", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **settings)
    parser.add_argument("--log-file", help="also write the log to this file")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"), help=run.__doc__
        )
        added.set_defaults(run=run)
        for argument in arguments:
            added.add_argument(argument, **shared[argument])
        return added

    option = command(_train, "csv_folder", "--models", "--version").add_argument
    option("--kind", choices=MODEL_KINDS, default=MODEL_KINDS[0])
    option(
        "--iterations",
        type=int,
        default=MAX_ITERATIONS,
        help="the most for a text_classifier",
    )
    option(
        "--hashed-features",
        type=int,
        default=NUM_HASHED_FEATURES,
        help="its hash buckets",
    )
    option(
        "--base-models", help="where the pretrained embeddings are, if not in --models"
    )
    option("--base-version", default=defaults.MODEL_VERSION)

    option = command(
        _evaluate, "source", "--models", "--version", "--threshold"
    ).add_argument
    option("--results", default="results", help="the folder of evaluation results")
    option("--test-set", help="use only this set of the table")
    option("--sample-size", type=int, help="use this many random rows")
    option("--seed", type=int, default=defaults.SEED)
    option(
        "--sqlite", metavar="FILE", help="read the source table from this SQLite file"
    )
    option(
        "--jdbc", help="an option for reading the source table over JDBC", **settings
    )

    option = command(
        _evaluate_files, "--models", "--version", "--threshold"
    ).add_argument
    option("path", help="an SQLite file, or a folder of them")
    option("--table", default=defaults.MAIN_TEST_SET)
    option("--results", default="results", help="the folder of evaluation results")

    option = command(_inspect, "--models").add_argument
    option("--version")
    option("--example", default=defaults.INSPECTION_EXAMPLE)

    command(_score, "source", "--models", "--version", "--threshold", "--output")
    command(_screen, "source", "--models", "--version", "--threshold", "--output")
    command(_ingest, "csv_folder", "--output")
    command(_history, "source", "--threshold", "--output")

    option = command(
        _watch, "--models", "--version", "--threshold", "--output"
    ).add_argument
    option("job", choices=STREAMING_JOBS)
    option("folder", help="CSV files for training-table, otherwise Parquet files")
    option("--every", help="keep running at this interval, such as '1 minute'")

    option = command(_query).add_argument
    option("name", choices=get_builtin_queries(), metavar="name")
    option("data_dir")
    option("--output", help="a new folder to write the result to as Parquet")
    return parser
