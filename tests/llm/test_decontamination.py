"""The benchmark items in these tests are synthetic."""

import random

import pytest

from cellsieve.llm import decontamination, queries
from cellsieve.llm.tables import SCHEMAS
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} every morning while {1} walks only {4} {5}. "
    "How much farther than {1} has {2} walked after the last morning?"
)
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, 7, "miles")
SHORT_QUESTION = "name the largest purple vegetable known"
NUMERIC_QUESTION = "add 1 2 3 4 5 6 7 8 9 10 11 12 13"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, None),
        (5, ""),
        (6, "yes"),
    ]
    return spark.createDataFrame(
        [*items, (None, "an item that has no id")], SCHEMAS["benchmark"]
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_flags_only_verbatim_and_reparameterised_matches(
    spark, benchmark, request, joins
):
    request.getfixturevalue(joins)
    filler = generate_text(random.Random(1), 50)
    long_text = generate_text(random.Random(2), 800_000)
    verbatim = ([1], False)
    reparameterised = ([1], True)
    clean = None
    cases = {
        QUESTION: verbatim,
        f"{filler} {QUESTION.upper()} {filler}": verbatim,
        QUESTION.lower().replace(".", "").replace(" ", "\n "): verbatim,
        f"{long_text} {QUESTION}": verbatim,
        " ".join(QUESTION.split()[:13]): verbatim,
        " ".join(QUESTION.split()[:12]): clean,
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Émile", "Mary", "2.5", "twenty-one", "km"
        ): reparameterised,
        QUESTION.replace("12 miles", "40km").replace(
            "7 miles", "40km"
        ): reparameterised,
        QUESTION_TEMPLATE.format("Carol", "Dan", "Eve", 12, 7, "miles"): clean,
        QUESTION_TEMPLATE.format("Carol", "Carol", "Carol", 12, 7, "miles"): clean,
        f"{SHORT_QUESTION}? {QUESTION}": ([1, 2], False),
        SHORT_QUESTION.removesuffix(" known"): clean,
        NUMERIC_QUESTION: ([3], False),
        "add 5 5 5 5 5 5 5 5 5 5 5 5 5": ([3], True),
        "add 5 5 5 5 5 5 5 5 5 5 5 5": clean,
        "sort 5 5 5 5 5 5 5 5 5 5 5 5 5": clean,
        "an item that has no id": ([], False),
        "yes": ([6], False),
        f"yes {filler}": clean,
        long_text: clean,
    } | dict.fromkeys(EDGE_CASE_TEXTS, clean)
    docs_df = create_documents_df(
        spark, list(cases), contaminated="mine", text_key="kept"
    )
    rows = collect_by_id(
        decontamination.with_contamination(docs_df, benchmark).drop("text")
    )
    ordered_rows = map(rows.get, range(len(cases)))
    actual = [
        (r.item_ids, r.reparameterised) if r.contaminated else None
        for r in ordered_rows
    ]
    assert actual == list(cases.values())
    assert (rows[0].matched_words, rows[0].text_key) == (len(QUESTION.split()), "kept")


def test_reparameterised_matches_allow_pronoun_and_plural_changes(spark):
    template = "{0} has {1} of rope and {2} gives {3} {4} more. How much rope does {0} have now?"
    item = template.format("Tom", "3 yards", "Mary", "him", "5 yards")
    cases = {
        template.format("Ann", "7 meters", "Bob", "her", "1 meter"): 20,
        template.format("Ned", "4 feet", "Bob", "him", "1 foot"): 20,
        template.format("Ann", "1 inch", "Bob", "her", "9 inches"): 20,
        template.format("Ann", "1 inch", "Bob", "her", "9 feet"): 0,
        template.format("Ann", "7 meters", "Bob", "away", "1 meter"): 19,
    }
    benchmark_df = spark.createDataFrame([(1, item)], SCHEMAS["benchmark"])
    rows = decontamination.with_contamination(
        create_documents_df(spark, list(cases)), benchmark_df
    ).collect()
    assert {row.text: row.matched_words for row in rows} == cases
    assert all(
        row.reparameterised == row.contaminated == (row.matched_words > 0)
        for row in rows
    )


def test_short_and_numeric_items_require_full_match(spark):
    filler = generate_text(random.Random(4), 30)
    addition_item = "Add 3 km 200 m and 5 km 750 m"
    template = (
        "a runner writes down the length of every single lap and wants the total of {}"
    )
    items = [
        addition_item,
        template.format("1 km 2 km 3 km 4 km"),
        "Halve 18 kg",
        "Define Entropy",
        "12 + 7",
    ]
    items.append("2 3 5 7 11 13")
    cases = {
        addition_item: ([0], 10, False),
        "Add 4 km 100 m and 6 km 250 m": ([0], 10, True),
        f"{filler} add 4 kg 100 g and 6 kg 250 g {filler}": ([0], 10, True),
        "Add 4 km 100 m and 6 kg 250 m": None,
        "Add 4 km 100 m or 6 km 250 m": None,
        "Add 4 km 100 m and 6 km 250": None,
        "m": None,
        template.format("1 km 2 km 9 km 8 km"): ([1], 23, True),
        template.format("1 km 2 km 9 km 8 kg"): ([1], 19, False),
        "HALVE 18 kg.": ([2], 3, False),
        "Halve 6 miles": ([2], 3, True),
        f"Halve 18 kg {filler}": None,
        "Define Entropy": ([3], 2, False),
        "Define Gravity": None,
        "12 + 7": ([4], 2, False),
        "1999 2000": None,
        "1 2 3 4 5 6": None,
    }
    benchmark_df = spark.createDataFrame(list(enumerate(items)), SCHEMAS["benchmark"])
    rows = decontamination.with_contamination(
        create_documents_df(spark, list(cases)), benchmark_df
    ).collect()
    assert cases == {
        row.text: (
            (row.item_ids, row.matched_words, row.reparameterised)
            if row.item_ids
            else None
        )
        for row in rows
    }


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    texts = ["fine", "fine", None, QUESTION, QUESTION]
    docs_df = create_documents_df(
        spark, texts, [1, 1, None, 1, None], text_key="a", found="b"
    )
    assert (
        decontamination.drop_contaminated(docs_df, benchmark).collect()
        == docs_df.collect()[:3]
    )


def test_repeated_phrase_in_item_counts_once(spark):
    phrase = "then she buys {} apples at the market"
    item = " and ".join(map(phrase.format, (3, 5)))
    benchmark_df = spark.createDataFrame([(1, item)], SCHEMAS["benchmark"])
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, [phrase.format(9), item]), benchmark_df
    )
    assert [row.doc_id for row in clean_df.collect()] == [0]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_matches = decontamination._matches
    phrase = "which of the following statements is true about"

    def spy_on_matches(windows_df, item_windows_df):
        pair_counts.append(original_matches(windows_df, item_windows_df).count())
        return original_matches(windows_df, item_windows_df)

    monkeypatch.setattr(decontamination, "_matches", spy_on_matches)
    items = [f"{phrase} item {generate_text(rng, 12)}" for _ in range(300)]
    texts = [
        f"{generate_text(rng, n % 40)} {phrase} {generate_text(rng, 20)}"
        for n in range(2000)
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), SCHEMAS["benchmark"])
    result_df = decontamination.with_contamination(
        create_documents_df(spark, [*texts, items[7]]), benchmark_df
    )
    assert result_df.where("contaminated").select("doc_id", "item_ids").collect() == [
        (2000, [7])
    ]
    assert sum(pair_counts) < 10 * len(items)


def test_empty_tables(spark, benchmark):
    assert (
        decontamination.with_contamination(
            create_documents_df(spark, []), benchmark
        ).collect()
        == []
    )
    docs_df = create_documents_df(spark, [QUESTION])
    assert decontamination.drop_contaminated(docs_df, benchmark.limit(0)).count() == 1


def test_corpus_contamination_matches_substring_search(spark, small_dir):
    items = read_table_rows(small_dir, "benchmark")
    expected = {
        doc["doc_id"]: sorted(
            item["item_id"] for item in items if item["text"] in doc["text"]
        )
        for doc in read_table_rows(small_dir, "documents")
    }
    rows = collect_by_id(queries.benchmark_contamination(spark, small_dir))
    assert {doc_id: row.item_ids for doc_id, row in rows.items()} == expected
    assert any(expected.values())
