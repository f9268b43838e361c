import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellsieve.llm import jaccard, parity, queries, queries_sql
from cellsieve.llm.components import connected_components
from tests import helpers
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_text,
)


def shingle_sets(texts, shingle_size) -> list[set]:
    return [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in map(plain_words, texts)
    ]


def find_similar_pairs(sets, threshold_pct) -> list[tuple]:
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_clusters(texts, shingle_size, threshold_pct) -> list[tuple]:
    sets = shingle_sets(texts, shingle_size)
    labels = np.arange(len(texts))
    for i, j, _ in find_similar_pairs(sets, threshold_pct):
        min_label, max_label = sorted(labels[[i, j]])
        labels[labels == max_label] = min_label
    return [(i, len(sets[i]), int(labels[i])) for i in range(len(texts))]


def apply_random_edits(rng, text, n_edits) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, 1, 10**6
        ).split()
    return " ".join(words)


def build_edge_case_corpus() -> list:
    """Build a corpus with dense, sparse and chained clusters, shared boilerplate and edge cases."""
    rng = random.Random(3)
    dense_base, sparse_base, boilerplate = (
        generate_text(rng, n) for n in (130, 64, 60)
    )
    texts = [apply_random_edits(rng, dense_base, 1) for _ in range(40)] + [
        dense_base
    ] * 30
    texts += [
        apply_random_edits(rng, sparse_base, rng.randint(1, 2)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    for n_words in (1, 3, 4, 5, 9, 17, 33, 250, 1030):
        texts.append(generate_text(rng, n_words))
        texts += [texts[-1].upper()] + [
            apply_random_edits(rng, texts[-1], n_words // 50 + 1)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 16))
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


@settings(max_examples=300, deadline=None)
@given(
    union=st.integers(1, 3000),
    percent=st.sampled_from([30, 50, 80, 85, 99, 100]),
    split=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_enough_join_keys(union, percent, split, seed):
    similarity = parity.Similarity(5, Fraction(percent, 100))
    shingles = np.random.default_rng(seed).integers(0, 2**64, union, np.uint64)
    n_different = union * (100 - percent) // 100
    n_only_a = round(split * n_different)
    a = np.sort(shingles[: union - n_different + n_only_a])
    b = np.sort(shingles[n_only_a:])
    band = min(len(a), len(b)).bit_length()
    shared_keys = np.intersect1d(similarity.join_keys(a), similarity.join_keys(b))
    assert (shared_keys % parity.BANDS == band).sum() > similarity.spare_keys(band)
    assert (
        np.bitwise_count(np.bitwise_xor(*parity.bit_sketches([a, b]))).sum()
        <= n_different
    )
    assert similarity.merge_labels([a, b], np.array([9, 4])).tolist() == [4, 4]


@pytest.mark.parametrize(("joins", "chunk_docs"), [("spark", 4), ("no_broadcast", 256)])
def test_groups_match_brute_force_across_join_strategies_and_chunk_sizes(
    spark, request, joins, chunk_docs
):
    request.getfixturevalue(joins)
    texts = build_edge_case_corpus()
    groups_df = jaccard.jaccard_groups(
        create_documents_df(spark, texts, key="x", cell="y"), 4, 0.85, chunk_docs
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, 4, 85))


@pytest.mark.parametrize(("joins", "chunk_docs"), [("spark", 4), ("no_broadcast", 256)])
def test_join_returns_each_similar_pair_once(spark, request, joins, chunk_docs):
    request.getfixturevalue(joins)
    texts = build_edge_case_corpus()
    sets = shingle_sets(texts, 4)
    edges = find_similar_pairs(sets, 85)
    class_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    degrees = Counter(node for edge in edges for node in edge[:2])

    join_result = jaccard.jaccard_join(
        create_documents_df(spark, texts, side="x"), 4, 0.85, chunk_docs
    )
    assert_same_rows(
        join_result.pairs, [edge for edge in edges if set(edge[:2]) <= set(class_ids)]
    )
    expected_counts = [
        (i, len(sets[i]), class_ids[i], degrees[i]) for i in range(len(texts))
    ]
    assert_same_rows(join_result.link_counts(), expected_counts)


def test_join_handles_exact_threshold_duplicates_and_nulls(spark):
    words = generate_text(random.Random(5), 24).split()
    full_text = " ".join(words)
    prefix = " ".join(words[:20])
    ids, texts = zip(
        (1, full_text),
        (1, full_text),
        (1, None),
        (2, prefix),
        (2, ""),
        (None, full_text),
    )
    join_result = jaccard.jaccard_join(create_documents_df(spark, texts, ids))
    assert join_result.pairs.collect() == [(1, 2, 0.8)]
    actual = Counter(
        map(tuple, join_result.link_counts().select("doc_id", "n_links").collect())
    )
    assert actual == Counter([(1, 2), (1, 2), (1, 0), (2, 2), (2, 0), (None, 0)])


@pytest.mark.parametrize(("own_words", "groups", "tiles"), [(0, 1, 10), (60, 2000, 25)])
def test_skewed_group_requires_linear_work(
    spark, monkeypatch, own_words, groups, tiles
):
    """Check near-duplicates and templated pages. Comparing all pairs would need 100 tiles per text."""
    rng = random.Random(4)
    tile_counts = []
    original_links = jaccard._links
    base_text = generate_text(rng, 200)

    def spy_on_links(texts_df, assignments_df, similarity):
        tile_counts.append(
            assignments_df.selectExpr("sum(to_chunk - from_chunk + 1)").first()[0]
        )
        return original_links(texts_df, assignments_df, similarity)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    texts = [
        f"{apply_random_edits(rng, base_text, 1)} {generate_text(rng, own_words)}"
        for _ in range(2000)
    ]
    groups_df = jaccard.jaccard_groups(create_documents_df(spark, texts), chunk_docs=20)
    assert len({row.component_id for row in groups_df.collect()}) == groups
    assert len(tile_counts) == 1 and tile_counts[0] < tiles * 2000


def test_high_fanout_replication_is_distributed_across_tasks(spark):
    assignment_sql = (
        "0L cell, 0L doc_id, 0L component_id, 0L part, 0L chunk, 0L other_part"
    )
    assignments_df = spark.sql(
        f"SELECT {assignment_sql}, 1L from_chunk, 100000L to_chunk"
    )
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tiles_df = jaccard._replicate_to_tiles(
            create_documents_df(spark, ["text", "text"], [0, 0]), assignments_df
        )
        rows = tiles_df.selectExpr("tile", "spark_partition_id() AS task").collect()
    assert len({row.tile for row in rows}) == len(rows) == 100_000
    assert max(Counter(row.task for row in rows).values()) < 20_000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 300_000)
    boundary_words = generate_text(rng, 24).split()
    rows = [
        (5, long_text),
        (2, apply_random_edits(rng, long_text, 50)),
        (10, " ".join(boundary_words)),
        (11, " ".join(boundary_words[:20])),
        (12, " ".join(boundary_words[5:])),
        *[(20, "a repeated row")] * 3,
        (21, "A  repeated\nROW"),
        (None, "a repeated row"),
        (30, None),
        (31, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = create_documents_df(spark, texts, ids, component_id="mine", leads="too")
    deduplicated_df = jaccard.drop_near_duplicates(
        docs_df.select("leads", "text", "doc_id", "component_id")
    )
    assert deduplicated_df.columns == ["leads", "text", "doc_id", "component_id"]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 10, 12, 20, None, 30, 31]
    )


def test_empty_table_has_no_groups(spark):
    assert jaccard.drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert (
        jaccard.jaccard_join(create_documents_df(spark, [])).link_counts().collect()
        == []
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((900, leaf) for leaf in range(500, 600)),
        (900, 500),
        (7777, 7777),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(node, 0) for node in path] + [
        (node, 500) for node in [*range(500, 600), 900]
    ]
    assert_same_rows(components_df, expected)


def test_corpus_groups_match_reference_sql(spark, small_dir):
    groups_df = queries.similar_document_groups(spark, small_dir)
    assert_matches_sql(groups_df, queries_sql.SIMILAR_DOCUMENT_GROUPS, small_dir)
