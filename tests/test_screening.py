import math

import pytest

from cellsieve.jobs.screen import screen_table
from cellsieve.models.store import load_model
from cellsieve.plans import datasets
from cellsieve.sources.snapshots import get_latest_snapshot
from tests.comparing import assert_same_rows
from tests.helpers import read_table_rows
from tests.worked import write_example_tables

HIGH_PROBABILITY = 1 / (1 + math.exp(-1))
SCHEMA = "id int, text string, `A.b` string, unsafe_columns array<string>"
ROWS = [
    (1, "good", None, ["bad"]),
    (1, "good", None, ["bad"]),
    (2, "BAD", "", None),
    (3, "lost", "good" + " " * 508 + "bad bad", None),
    (None, None, None, None),
]


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_each_row_is_passed_or_quarantined_once_unmodified(
    spark, tmp_path, request, joins
):
    request.getfixturevalue(joins)
    model = load_model(spark, write_example_tables(tmp_path))
    df = spark.createDataFrame(ROWS, SCHEMA)
    result = screen_table(df, model, f"{tmp_path}/out")
    assert_same_rows(
        result.verdicts.select("row.id", "*").drop("row"),
        [
            *[(1, [], [], 1 - HIGH_PROBABILITY, False)] * 2,
            (2, ["A.b", "text"], [], HIGH_PROBABILITY, True),
            (3, [], ["text"], 0.5, False),
            (None, [], [], None, False),
        ],
    )
    assert result.passed.schema == df.schema
    assert_same_rows(result.passed, ROWS[:2] + ROWS[3:])
    assert_same_rows(result.held, [(*ROWS[2], ["A.b", "text"])])


def test_rerun_replaces_output_and_table_without_text_passes(spark, tmp_path):
    model = load_model(spark, write_example_tables(tmp_path))
    for _ in range(2):
        result = screen_table(spark.range(3), model, f"{tmp_path}/out")
    assert get_latest_snapshot(spark, f"{tmp_path}/out") == result.folder
    assert (result.passed.count(), result.held.count()) == (3, 0)


def test_screen_tables_returns_one_result_per_source_row(spark, tiny_dir):
    expected_keys = [
        (name, next(iter(row.values())))
        for name in datasets.SCREENED_TABLES
        for row in read_table_rows(tiny_dir, name)
    ]
    assert_same_rows(
        datasets.screen_tables(spark, tiny_dir).select("table_name", "row_key"),
        expected_keys,
    )
