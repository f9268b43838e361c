import hashlib
import random
import re

from pyspark.sql import functions as F

from cellsieve.llm import fingerprints
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

LINES = [
    f"{generate_text(random.Random(i), 6)}. {generate_text(random.Random(-i - 1), 7)}!"
    for i in range(60)
]


def reference_phrases(text: str) -> list[str]:
    return re.findall(r"[^.!?\n]{1,32}[^.!?\s]{0,32}[.!?]*|[.!?]+", text, re.ASCII)


def reference_similarity(text_a: str, text_b: str) -> float:
    phrases_a = set(reference_phrases(text_a))
    phrases_b = set(reference_phrases(text_b))
    return len(phrases_a & phrases_b) / len(phrases_a | phrases_b)


def plain_root(text: str | None) -> str:
    def hash_node(level, *parts):
        return hashlib.sha256(":".join([level, *parts]).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        leaves = [hash_node("phrase", phrase) for phrase in reference_phrases(line)]
        sections[-1].append(hash_node("paragraph", *leaves))
        if not line.strip(" \t\r\x0b\x0c") or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *section) for section in sections if section)
    )


def compare_fingerprints(spark, pairs):
    trees_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.merkle_tree("a").alias("a"),
        fingerprints.merkle_tree("b").alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    return trees_df.select(
        fingerprints.tree_similarity(a, b), fingerprints.find_first_edit(a, b)
    ).collect()


def test_root_hashes_match_reference_and_detect_character_changes(spark):
    long_text = "\n".join(f"Line {i}. More." for i in range(60_000))
    texts = [*EDGE_CASE_TEXTS, "\n", "\n\n", "a.b", "a.\nb", "a.b\n", "..a"]
    texts += ["\n".join(LINES), long_text, "x" * 10**6, "😀" * 99]
    result_df = fingerprints.with_fingerprints(
        create_documents_df(spark, texts, tree="mine")
    )
    rows = collect_by_id(result_df.select("doc_id", "fingerprint"))
    assert [rows[i].fingerprint for i in range(len(texts))] == list(
        map(plain_root, texts)
    )
    assert len({row.fingerprint for row in rows.values()}) == len(texts) - 1
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_similarity_and_first_edit_position(spark):
    text = "\n".join(LINES)
    pairs = [
        (text, text),
        (None, ""),
        (text, "\n".join([*LINES[:41], "New. Words.", *LINES[42:]])),
        (text, "\n".join(LINES[:30])),
        ("One. Two. Three.", "One. Two. Four."),
        ("One.\n", "One.\n\nTwo."),
        (text, ""),
        ("", "\n"),
    ]
    similarities, first_edits = zip(*compare_fingerprints(spark, pairs))
    replaced_score, truncated_score = (
        reference_similarity(*pair) for pair in pairs[2:4]
    )
    assert similarities == (1, 1, replaced_score, truncated_score, 0.5, 0.5, 0, 0)
    assert (round(replaced_score, 2), round(truncated_score, 2)) == (0.97, 0.5)
    assert first_edits == (None, None, 41, 30, 0, 2, 0, 1)


def test_unpunctuated_line_remains_similar_after_edit(spark):
    line, other_line = (generate_text(random.Random(seed), 2000) for seed in (1, 2))
    pairs = [(line, f"inserted {line}"), (line, f"{line} appended"), (line, other_line)]
    inserted_score, appended_score, unrelated_score = (
        row[0] for row in compare_fingerprints(spark, pairs)
    )
    assert inserted_score > 0.5 and appended_score > 0.99 and unrelated_score == 0


def test_locate_edits_handles_shifted_paragraphs(spark):
    edited_lines = [
        "Inserted first.",
        *LINES[:20],
        *LINES[21:50],
        "Replaced.",
        *LINES[51:],
    ]
    old = "\n".join(LINES)
    new = "\n".join(edited_lines)
    before_df = create_documents_df(
        spark, [old, old, old, "gone", "no id"], [1, 1, 2, 3, None], change="x"
    )
    after_df = create_documents_df(spark, [new, old, None], [1, 2, 4])
    edits_df = fingerprints.locate_edits(
        *map(fingerprints.with_fingerprints, (before_df, after_df))
    )
    assert sorted(
        (row.doc_id, row.change, row.paragraph) for row in edits_df.collect()
    ) == [
        (1, "added", 0),
        (1, "added", 50),
        (1, "removed", 20),
        (1, "removed", 50),
        (3, "removed", 0),
        (4, "added", 0),
    ]


def test_insertion_preserves_other_section_digests(spark):
    docs_df = create_documents_df(
        spark, ["\n".join(LINES), "\n".join(["Inserted first.", *LINES])]
    )
    rows = (
        fingerprints.with_fingerprints(docs_df).select("tree.sections.digest").collect()
    )
    old_digests, new_digests = (set(row.digest) for row in rows)
    assert len(old_digests) > 3 and len(old_digests - new_digests) <= 1


def test_empty_tables(spark):
    trees_df = fingerprints.with_fingerprints(create_documents_df(spark, []))
    assert fingerprints.locate_edits(trees_df, trees_df).collect() == []
