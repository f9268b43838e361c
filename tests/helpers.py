"""Python reference implementations and shared test utilities."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def plain_words(text: str) -> list[str]:
    words = re.findall(r"[A-Za-z0-9]+|[^\x00-\x20]", text)
    return [word.lower() if word.isascii() else word for word in words]


def pairwise_auc(targets, scores) -> float:
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    negatives = np.sort(scores[targets == 0])
    positives = scores[targets == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def mean_log_loss(targets, probabilities) -> float:
    return -np.log(
        np.where(np.asarray(targets) == 1, probabilities, 1 - probabilities)
    ).mean()


def accuracy_and_f1(pdf: pd.DataFrame) -> tuple[float, float]:
    tp = (pdf.target * pdf.prediction).sum()
    return (pdf.target == pdf.prediction).mean(), 2 * tp / (
        pdf.target + pdf.prediction
    ).sum()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
