import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from cellsieve.llm import bloom, queries, suffix_tree
from cellsieve.operators.skew import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.helpers import settings, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    plain_words,
    generate_text,
)

END_TOKEN = ""


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the model, using word tuples as contexts."""

    def __init__(self, texts, depth=0, context_share=0.0, min_count=5):
        self.depth = depth
        self.min_count = min_count
        self.next = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.next[history[start:]][word] += 1
        self.root = self.next[()]
        self.least_context = max(min_count, context_share * self.root.total())
        self.mass = self.root.total() + 0.5 * (len(self.root) + 1)
        self.state = cache(self.state)

    def events(self, text):
        tokens = (END_TOKEN, *plain_words(text), END_TOKEN)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def state(self, context):
        """Return a context's explicit probabilities and backoff weight, or None if it is pruned."""
        counts = self.next[context]
        prior_strength = suffix_tree.PRIOR_STRENGTH
        if (total := counts.total()) < self.least_context:
            return None
        frequent_words = [word for word in counts if counts[word] >= self.min_count]
        parent_probs = {
            word: self.probability(context[1:], word) for word in frequent_words
        }
        probs = {
            w: (counts[w] + prior_strength * p) / (total + prior_strength)
            for w, p in parent_probs.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(p * math.log(p / parent_probs[w]) for w, p in probs.items())
        is_retained = (
            total * (divergence + remaining_mass * math.log(backoff))
            > len(probs) * math.log(total) / 2
        )
        return (probs, backoff) if is_retained else None

    def probability(self, context, word):
        if not context:
            return (self.root[word] + 0.5) / self.mass
        probs, backoff = self.state(context) or ({}, 1)
        return probs.get(word) or backoff * self.probability(context[1:], word)

    def row(self, text):
        events = self.events(text)
        depths = [
            max(
                (
                    len(history) - i
                    for i in range(len(history))
                    if self.state(history[i:])
                ),
                default=0,
            )
            for history, _ in events
        ]
        return (
            len(events),
            sum(word in self.root for _, word in events),
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
            sum(depths) / len(events),
        )


def generate_patterned_text(rng) -> str:
    """Generate text in which the word after "to be" depends on the word three positions earlier."""
    phrases = ["not to be seen", "sure to be late", "Of course"]
    return " ".join(
        f"{rng.choice(phrases)} {generate_text(rng, 3, 150)}" for _ in range(8)
    )


def max_output_rows(plan) -> int:
    """Return the maximum output row count of any operator in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return max_output_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return max_output_rows(plan.plan())
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_scores_match_reference(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(1)
    train_texts = [
        generate_patterned_text(rng) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 3
    texts = [
        *train_texts[:3],
        generate_patterned_text(rng),
        "never seen words",
        *EDGE_CASE_TEXTS,
        "Of course",
        "Of",
    ]
    ids = [*range(len(texts) - 3), None, 0, 0]
    tree = suffix_tree.fit_suffix_tree(
        create_documents_df(spark, train_texts, key="x"), context_share=0.005
    )
    reference = ReferenceSuffixTree(train_texts, 3, 0.005)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in zip(ids, texts)]
    assert_same_rows(
        tree.score(create_documents_df(spark, texts, ids, score="x", rare="y")),
        expected,
    )

    assert reference.state(("not", "to", "be")) and not reference.state(
        ("to", "be", "seen")
    )
    for context in [
        (),
        ("be",),
        ("not", "to", "be"),
        (END_TOKEN, "of"),
        ("never", "to"),
    ]:
        assert sum(
            reference.probability(context, w) for w in [*reference.root, "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("head_bytes, filter_words", [("1000", 2**22), ("0", 1)])
def test_ngram_joins_and_saturated_bloom_filters_preserve_scores(
    spark, monkeypatch, head_bytes, filter_words
):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BUCKET", 5)
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(3)
    train_texts = [
        generate_patterned_text(rng) for _ in range(90)
    ] + EDGE_CASE_TEXTS * 6
    texts = [
        *train_texts[:5],
        generate_patterned_text(rng),
        "never seen words",
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceSuffixTree(train_texts, 3)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    conf_overrides = {
        BROADCAST_SETTING: head_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with settings(spark, conf_overrides):
        tree = suffix_tree.fit_suffix_tree(create_documents_df(spark, train_texts))
        assert_same_rows(tree.score(create_documents_df(spark, texts)), expected)


def test_non_broadcast_ngrams_avoid_one_row_per_occurrence(spark):
    rng = random.Random(4)
    train_texts = [generate_patterned_text(rng) for _ in range(60)]
    texts = [
        " ".join(generate_patterned_text(rng) for _ in range(50)) for _ in range(8)
    ]
    texts += ["of course " * 2000] * 4
    reference = ReferenceSuffixTree(train_texts, 3)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    tree = suffix_tree.fit_suffix_tree(create_documents_df(spark, train_texts))
    with settings(spark, {BROADCAST_SETTING: "0"}):
        scores_df = tree.score(create_documents_df(spark, texts))
        total_tokens = sum(row.n_tokens for row in scores_df.collect())
        assert (
            len(texts)
            <= max_output_rows(scores_df._jdf.queryExecution().executedPlan())
            < total_tokens / 10
        )
        assert_same_rows(scores_df, expected)


def test_five_occurrences_retain_context_in_large_corpus(spark):
    phrase = "quiet owls read maps"
    rare_phrase = "loud hens draw charts"
    train_texts = ["of course " * 50_000] * 60 + [phrase] * 5 + [rare_phrase] * 4
    tree = suffix_tree.fit_suffix_tree(create_documents_df(spark, train_texts))
    rows = collect_by_id(tree.score(create_documents_df(spark, [phrase, rare_phrase])))
    assert (rows[0].mean_depth, rows[1].mean_depth) == (1, 1 / 5)
    assert (
        rows[0].score > rows[0].base_score + 20 and rows[1].score < rows[1].base_score
    )


def test_scores_depend_on_context_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    tree = suffix_tree.fit_suffix_tree(
        create_documents_df(spark, [generate_patterned_text(rng) for _ in range(99)])
    )
    texts = ["not to be seen", "not to be late", "of course " * 500_000]
    rows = collect_by_id(tree.score(create_documents_df(spark, texts)))
    assert (
        rows[0].score > rows[1].score + 0.5 and rows[0].score > rows[0].base_score + 2
    )
    assert rows[2].n_tokens == rows[2].n_known == 1_000_001
    assert tree.score(create_documents_df(spark, [])).collect() == []


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    tree = suffix_tree.fit_suffix_tree(create_documents_df(spark, []))
    assert_same_rows(
        tree.score(create_documents_df(spark, ["a b"])), [(0, 3, 0, 0.0, 0.0, 0.0)]
    )


def test_corpus_baseline_matches_reference_and_held_out_scores_improve(
    spark, large_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(large_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceSuffixTree(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = collect_by_id(queries.language_model_scores(spark, large_dir))
    n_train_tokens = reference.root.total()
    assert rows.keys() == texts.keys() and held_out_ids == {
        i for i in rows if rows[i].held_out
    }
    for doc_id in list(texts)[:300]:
        n_tokens, n_known, base_score, *_ = reference.row(texts[doc_id])
        assert rows[doc_id][2:6] == (
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(base_score),
        )
    assert sum(rows[i].score - rows[i].base_score for i in held_out_ids) > 0
