from collections import Counter
from pathlib import Path

import pytest

from cellsieve.llm import queries, sharding
from tests.helpers import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

SHARD_NAMES = sharding.shard_names(10)


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda name, size: iter(preferences[name])
    )
    assert "".join(sharding.build_lookup_table(["c", "a", "b", "a"], 7)) == "babacca"


def test_slots_are_balanced_and_resharding_moves_few():
    table = sharding.build_lookup_table(SHARD_NAMES)
    assert set(Counter(table).values()) == {6553, 6554}
    for new_shards in (SHARD_NAMES[1:], [*SHARD_NAMES, "new"]):
        pairs = zip(table, sharding.build_lookup_table(new_shards))
        unnecessary_moves = sum(
            old != new and old in new_shards and new in SHARD_NAMES
            for old, new in pairs
        )
        assert unnecessary_moves < 0.01 * len(table)


@pytest.mark.parametrize(
    ("shards", "size"), [(SHARD_NAMES, 100), (SHARD_NAMES, 7), ([], 7), (["a"], 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError, match="prime"):
        sharding.build_lookup_table(shards, size)


def test_rows_are_assigned_by_lookup_table_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "Word", "long " * 10**6]
    sharded_df = sharding.with_shards(
        create_documents_df(spark, texts, shard="x", slot="y"), SHARD_NAMES, "text", 101
    )
    rows = sharded_df.drop("text").collect()
    table = sharding.build_lookup_table(SHARD_NAMES, 101)
    assert [row.shard for row in rows] == [table[row.slot] for row in rows]
    assert (
        len(rows) == len(texts)
        and rows[0][1:] == rows[1][1:]
        and rows[4][1:] == rows[-2][1:]
    )
    assert "hashpartitioning" not in get_executed_plan(sharded_df)


def test_write_shards_writes_each_row_once(spark, tmp_path):
    docs_df = create_documents_df(spark, ["text"] * 303, [*range(300), 5, 5, None])
    written_df = sharding.write_shards(docs_df, str(tmp_path), ["007", "b"])
    assert Counter(written_df.collect()) == Counter(
        sharding.with_shards(docs_df, ["007", "b"]).collect()
    )
    assert {path.name for path in Path(tmp_path).glob("*/shard=*")} == {
        "shard=007",
        "shard=b",
    }
    assert (
        sharding.write_shards(docs_df.limit(0), str(tmp_path), SHARD_NAMES).collect()
        == []
    )


def test_corpus_is_balanced_across_shards(spark, large_dir):
    sizes = Counter(
        row.shard for row in queries.document_shards(spark, large_dir).collect()
    )
    mean_size = sizes.total() / queries.SHARDS
    assert len(sizes) == queries.SHARDS and all(
        0.7 < n / mean_size < 1.3 for n in sizes.values()
    )
