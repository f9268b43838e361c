"""Check that retrying a task after a mid-run failure does not change results."""

import pytest
from pyspark import TaskContext

from cellsieve.jobs import score
from cellsieve.models.store import load_model
from cellsieve.operators import cleaning, sampling, vocabulary
from cellsieve.sources.tables import read_table
from cellsieve.training.fine_tuning import tune_head
from tests.comparing import assert_same_rows, collect_rows


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def corpus(spark, awkward_dir):
    return cleaning.prepare_binary_training_texts(
        read_table(spark, awkward_dir, "training_rows")
    )


@pytest.mark.parametrize(
    "operator",
    [
        vocabulary.build,
        lambda df: sampling.stratified_split(df, ["id"]),
        lambda df: sampling.sample_rows(df, ["id"], 5),
    ],
)
def test_id_assignment_and_sampling_are_deterministic_on_retry(corpus, operator):
    assert_same_rows(
        operator(fail_first_attempt(corpus)), collect_rows(operator(corpus))
    )


def test_retry_does_not_double_count_gradients(spark, awkward_dir, corpus):
    model = load_model(spark, awkward_dir)
    assert tune_head(fail_first_attempt(corpus), ["id"], model, 1) == tune_head(
        corpus, ["id"], model, 1
    )


def test_retry_does_not_write_duplicate_rows(spark, awkward_dir, tmp_path):
    cells_df = read_table(spark, awkward_dir, "dataset_cells")
    model = load_model(spark, awkward_dir)
    retried_df = score.update_findings(
        fail_first_attempt(cells_df), model, "v1.0", str(tmp_path / "retried")
    )
    baseline_df = score.update_findings(
        cells_df, model, "v1.0", str(tmp_path / "steady")
    )
    assert_same_rows(retried_df, collect_rows(baseline_df))
