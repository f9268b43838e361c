"""Exact n-gram Jaccard similarity join and near-duplicate removal using parity sketches.

Two documents are *linked* if their Jaccard similarity meets the threshold.

1. Compute each text's sketch and join keys in a single pass (:mod:`cellsieve.llm.parity`). Texts
   with identical shingle sets are deduplicated to one representative.
2. Drop each set's most frequent keys, which is safe because linked sets share several keys. This
   removes candidates caused only by boilerplate.
3. Select a leader among the documents that have each key. Keys with the same leader form a *cell*.
   Linked documents share a cell, so a text is shuffled once per cell instead of per key or pair.
4. Verify cells in *tiles* of bounded size, each returning enough edges to connect its groups. A
   large cell is first compared against one of its own chunks, which connects near-duplicates in
   linear time. After that, documents are compared only if they are still in different components
   and enough of their shingles occur in other documents. This prunes pages that only share a
   template, also in linear time.

:func:`jaccard_join` uses the same first three steps, then returns every link instead of only a
spanning subset. There are no false negatives, barring a collision of 64-bit shingle hashes.
"""

import hashlib
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellsieve.functions.batch_words import split_by_sizes
from cellsieve.llm.batches import select_id_and_text, map_slices
from cellsieve.llm.columns import quoted_column_names
from cellsieve.llm.components import connected_components
from cellsieve.llm.parity import BANDS, Similarity
from cellsieve.operators.skew import is_hot_key, lookup_join, sample_keys
from cellsieve.workspace import stage_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A tile is a pair of chunks. Target chunk size in documents and shingles; the tighter one applies.
CHUNK_DOCS = 64
CHUNK_SHINGLES = 2**18
# Maximum tiles a row is replicated to. A text that needs more is first split into several rows.
TILES_PER_ROW = 256


class JaccardJoin(NamedTuple):
    """All links in a corpus. Documents with identical shingle sets are grouped into one *class*."""

    #: Each row's doc_id, n_shingles and class_id (the minimum id with the same shingle set).
    members: DataFrame
    #: One row per pair of linked classes: class_id, other_class_id (the larger id) and jaccard.
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row is linked to."""
        linkable = "n_shingles > 0 AND class_id IS NOT NULL"
        class_sizes = stage_to_parquet(
            self.members.where(linkable).groupBy("class_id").count()
        )
        edges = self.pairs.selectExpr(
            "stack(2, class_id, other_class_id, other_class_id, class_id) AS (owner, class_id)"
        )
        neighbor_sizes = lookup_join(edges, class_sizes, ["class_id"]).selectExpr(
            "owner AS class_id", "count"
        )
        totals = stage_to_parquet(
            class_sizes.union(neighbor_sizes)
            .groupBy("class_id")
            .agg(F.sum("count").alias("reach"))
        )
        return lookup_join(self.members, totals, ["class_id"], "left").selectExpr(
            *self.members.columns, f"IF({linkable}, reach - 1, 0) AS n_links"
        )


def jaccard_join(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_docs: int = CHUNK_DOCS,
) -> JaccardJoin:
    """Find all linked pairs of distinct shingle sets, with their exact Jaccard similarity.

    Edge cases are handled as in :func:`jaccard_groups`. If an id has multiple texts, a pair gets
    the maximum similarity across them. Exact duplicates add no pairs, but n distinct, mutually
    similar texts produce n(n-1)/2. If only their group is needed, :func:`jaccard_groups` finds it
    in linear time.
    """
    similarity = _build_similarity(words, threshold)
    texts = select_id_and_text(docs)
    sketches = _sketch_shingle_sets(texts, similarity)
    members = _assign_cell_members(sketches.where("represents"), similarity, chunk_docs)
    large_cell_members = _prune_unlinkable_members(
        members.where("chunks > 2"), texts, similarity
    )
    candidates = members.where("chunks <= 2").unionByName(large_cell_members)
    singletons = stage_to_parquet(
        candidates.selectExpr("cell", "doc_id", "capacity", "doc_id AS component_id")
    )
    return JaccardJoin(
        sketches.selectExpr("doc_id", "n_shingles", "original AS class_id"),
        stage_to_parquet(
            _pairs(texts, _pair_across_components(singletons), similarity)
        ),
    )


def jaccard_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. ``threshold`` is inclusive. Texts
    without words and rows with a null id are never linked, and the latter get a null component.
    Duplicate rows are preserved, and an id gets the links of all of its texts. Other columns are
    ignored. ``chunk_docs`` only affects how the work is partitioned.
    """
    similarity = _build_similarity(words, threshold)
    texts = select_id_and_text(docs)
    sketches = _sketch_shingle_sets(texts, similarity)
    members = _assign_cell_members(sketches.where("represents"), similarity, chunk_docs)

    components = connected_components(
        _links(texts, _pair_with_first_chunk(members), similarity)
    )
    unresolved = _find_unresolved_members(members, components)
    if not unresolved.isEmpty():
        unresolved = _prune_unlinkable_members(unresolved, texts, similarity)
    if not unresolved.isEmpty():
        extra_links = _links(texts, _pair_across_components(unresolved), similarity)
        components = connected_components(components.union(extra_links))

    component_lookup = components.withColumnRenamed("doc_id", "original")
    doc_classes = sketches.select("doc_id", "n_shingles", "original")
    return lookup_join(doc_classes, component_lookup, ["original"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate each :func:`jaccard_groups` group to one unmodified row with the minimum id.

    Rows without words or with a null id each form their own group and are kept.
    """
    groups = jaccard_groups(docs, words, threshold).where("doc_id IS NOT NULL")
    id_flags = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS leads"),
        F.expr("count(*) > 1 AS repeated"),
    )
    affected_ids = stage_to_parquet(id_flags.where("repeated OR NOT leads"))
    result = lookup_join(docs, affected_ids.select("doc_id"), ["doc_id"], "anti")
    repeated_ids = affected_ids.where("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = lookup_join(
            docs, repeated_ids, ["doc_id"], "semi"
        ).dropDuplicates(["doc_id"])
        result = result.unionByName(deduplicated)
    return result.select(quoted_column_names(docs))


def _build_similarity(words: int, threshold: float) -> Similarity:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("Shingles need a word, and the threshold must be in (0, 1]")
    return Similarity(words, Fraction(threshold).limit_denominator(10**6))


def _sketch_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle count and join keys, and pick a representative per shingle set.

    ``original`` is the representative's id, and ``represents`` flags the representative row.
    """

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = similarity.shingle_sets(batch["text"])
        keys = [similarity.join_keys(shingles) for shingles in sets]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, sets)),
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "keys": split_by_sizes(
                pa.array(np.concatenate(keys)), np.array(list(map(len, keys)))
            ),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"
    dedup_columns = {
        "row_no": F.monotonically_increasing_id(),
        "digest": F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)"),
    }
    sketches = stage_to_parquet(
        map_slices(texts, sketch_batch, schema).withColumns(dedup_columns)
    )
    duplicate_digests = stage_to_parquet(
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(doc_id, row_no)) AS first"), F.expr("count(*) AS copies")
        )
        .where("copies > 1")
        .drop("copies")
    )
    return lookup_join(sketches, duplicate_digests, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "keys",
        "coalesce(first.doc_id, doc_id) AS original",
        "digest IS NOT NULL AND coalesce(first.row_no = row_no, true) AS represents",
    )


def _assign_cell_members(
    sketches: DataFrame, similarity: Similarity, chunk_docs: int
) -> DataFrame:
    """Return cell, doc_id, the document's ``chunk``, and the cell's ``chunks`` and ``capacity``."""
    band = F.pmod("key", F.lit(BANDS)).cast("int").alias("band")
    n_spare_keys = F.lit([similarity.spare_keys(i) for i in range(BANDS)])[
        F.col("band")
    ]
    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    rarest_keys = (
        _with_group_aggregates(keys, "key", holders="count(*)")
        .where("holders > 1")
        .groupBy("doc_id", band)
        .agg(
            F.expr("sort_array(collect_list(struct(holders, key))).key AS keys"),
            F.sum("holders").alias("weight"),
        )
        .withColumn("kept", F.size("keys") - n_spare_keys)
        .where("kept > 0")
        .selectExpr("doc_id", "weight", "slice(keys, 1, int(kept)) AS keys")
    )
    # Pick the document with the most key overlap as leader, so that a group spans few cells.
    probes = stage_to_parquet(rarest_keys).select(
        "doc_id", "weight", F.explode("keys").alias("key")
    )
    with_leader = _with_group_aggregates(
        probes, "key", leader="max(struct(weight, doc_id))"
    )
    members = stage_to_parquet(
        with_leader.select("doc_id", band, F.col("leader.doc_id").alias("leader"))
        .distinct()
        .withColumn("cell", F.xxhash64("leader", "band"))
    )
    return stage_to_parquet(
        _with_group_aggregates(members, "cell", size="count(*)")
        .where("size > 1")
        .selectExpr(
            "cell",
            "doc_id",
            f"least({chunk_docs}, shiftright({CHUNK_SHINGLES}, band) + 1) AS capacity",
            "ceil(size / capacity) AS chunks",
            "IF(doc_id = leader, 0, pmod(xxhash64(doc_id, cell), chunks)) AS chunk",
        )
    )


def _pair_with_first_chunk(members: DataFrame) -> DataFrame:
    """Pair chunk 0 with every other chunk. This fully resolves cells of up to two chunks."""
    return members.selectExpr(
        "cell",
        "doc_id",
        "doc_id AS component_id",
        "0L AS part",
        "chunk",
        "0L AS other_part",
        "IF(chunk = 0, least(1, chunks - 1), 0) AS from_chunk",
        "IF(chunk = 0, chunks - 1, 0) AS to_chunk",
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members not yet compared with their entire cell, labeled by component.

    Cells in which these members all belong to one component are excluded.
    """
    labeled = stage_to_parquet(
        members.where("chunks > 2 AND chunk > 0")
        .join(components, "doc_id", "left")
        .selectExpr(
            "cell",
            "doc_id",
            "capacity",
            "coalesce(component_id, doc_id) AS component_id",
        )
    )
    cell_flags = labeled.groupBy("cell").agg(
        F.expr("min(component_id) < max(component_id) divided")
    )
    return lookup_join(
        labeled, stage_to_parquet(cell_flags.where("divided")), ["cell"], "semi"
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members that cannot meet the threshold because too many shingles are unique to them."""

    def count_shingles(batch: pa.RecordBatch) -> dict:
        """Return each shingle's document frequency in a slice and the first document with it."""
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).view(np.int64)
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        rows = np.repeat(np.arange(len(sets)), sizes)[first_indices]
        first_doc = {"doc_id": batch["doc_id"].take(rows), "size": sizes[rows]}
        return {"shingle": distinct, "holders": counts} | first_doc

    member_texts = stage_to_parquet(
        lookup_join(texts, members.select("doc_id"), ["doc_id"], "semi")
    )
    single_text_ids = member_texts.groupBy("doc_id").count().where("count = 1")
    numerator, denominator = similarity.threshold.as_integer_ratio()
    schema = "shingle bigint, holders bigint, doc_id bigint, size bigint"
    unlinkable = (
        map_slices(member_texts, count_shingles, schema)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(c).alias(c) for c in ("doc_id", "size")),
        )
        .where("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(f"{denominator} * (size - count) < {numerator} * size")
        .join(single_text_ids, "doc_id", "semi")
    )
    return lookup_join(
        members, stage_to_parquet(unlinkable.select("doc_id")), ["doc_id"], "anti"
    )


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Pair up all members of a cell that may belong to different components.

    A component that fills a chunk gets its own *part* and needs no internal comparisons. Smaller
    components share the null part, which must also be compared with itself.
    """
    keys = ["cell", "component_id"]
    size_flags = members.groupBy(*keys).agg(
        F.expr("count(*) >= min(capacity) AS large")
    )
    large_components = stage_to_parquet(
        size_flags.where("large").selectExpr(*keys, "component_id AS part")
    )
    with_part = stage_to_parquet(lookup_join(members, large_components, keys, "left"))
    cell_parts = stage_to_parquet(
        with_part.groupBy("cell", "part")
        .agg(F.expr("ceil(count(*) / min(capacity)) AS chunks"))
        .groupBy("cell")
        .agg(
            F.expr(
                "collect_list(struct(part AS other_part, chunks - 1 AS to_chunk)) AS parts"
            )
        )
    )
    n_chunks_expr = "filter(parts, other -> other.other_part <=> part)[0].to_chunk + 1"
    return (
        lookup_join(with_part, cell_parts, ["cell"])
        .selectExpr(
            "cell",
            "doc_id",
            "component_id",
            "part",
            f"pmod(xxhash64(doc_id), {n_chunks_expr}) AS chunk",
            "0L AS from_chunk",
            "inline(parts)",
        )
        .where("coalesce(part != other_part, true)")
    )


def _links(
    texts: DataFrame, assignments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify the candidates in each tile and return edges between linked components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["component_id"].to_numpy()
        sets = similarity.shingle_sets(tile["text"].combine_chunks())
        merged = similarity.merge_labels(sets, labels)
        return pa.table(
            {"one": labels[labels != merged], "other": merged[labels != merged]}
        )

    tiles = _replicate_to_tiles(texts, assignments).drop("side").groupBy("tile")
    return tiles.applyInArrow(verify_tile, "one bigint, other bigint")


def _pairs(
    texts: DataFrame, assignments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify the candidates in each tile and return all links, deduplicated across cells."""
    schema = pa.schema(
        {"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["component_id"].to_pylist()
        sides = tile["side"].to_numpy()
        sets = similarity.shingle_sets(tile["text"].combine_chunks())
        # Each chunk is self-joined in its own tile, so other tiles only compare across sides.
        labels = np.arange(len(sets)) if (sides == sides[0]).all() else sides
        pairs = similarity.linked_pairs(sets, labels)
        rows = [
            {"one": ids[a], "other": ids[b], "jaccard": score} for a, b, score in pairs
        ]
        return pa.Table.from_pylist(rows, schema)

    return (
        _replicate_to_tiles(texts, assignments)
        .groupBy("tile")
        .applyInArrow(verify_tile, from_arrow_schema(schema))
        .where("one != other")
        .groupBy(
            F.least("one", "other").alias("class_id"),
            F.greatest("one", "other").alias("other_class_id"),
        )
        .agg(F.max("jaccard").alias("jaccard"))
    )


def _replicate_to_tiles(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each text, with its ``component_id`` and ``side``, to every ``tile`` it is in.

    An assignment pairs a document in (part, chunk) with a range of chunks in ``other_part``.
    """
    assigned_texts = _split_chunk_ranges(
        lookup_join(texts, assignments, ["doc_id"])
    ).distinct()
    side = "xxhash64(string(part), chunk)"
    other_side = "xxhash64(string(other_part), other_chunk)"
    exploded = assigned_texts.withColumn(
        "other_chunk", F.expr("explode(sequence(from_chunk, to_chunk))")
    )
    return exploded.selectExpr(
        f"xxhash64(cell, least({side}, {other_side}), greatest({side}, {other_side})) AS tile",
        f"{side} AS side",
        "component_id",
        "text",
    )


def _split_chunk_ranges(assignments: DataFrame) -> DataFrame:
    """Split each chunk range into subranges that the next shuffle distributes across all tasks.

    Otherwise the few tasks that hold a hot cell's first chunk would write half of all its tiles.
    """
    starts = F.expr(f"explode(sequence(from_chunk, to_chunk, {TILES_PER_ROW}))")
    ends = F.expr(f"least(to_chunk, from_chunk + {TILES_PER_ROW - 1})")
    return assignments.withColumn("from_chunk", starts).withColumn("to_chunk", ends)


def _with_group_aggregates(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add per-key aggregate columns, shuffling each row at most once.

    Rows with hot keys are not shuffled. The number of hot keys is bounded, so their aggregates are
    added with a broadcast join.
    """
    is_hot = is_hot_key(sample_keys(df, [key]), [key])
    agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    window_exprs = (
        f"{expr} OVER (PARTITION BY {key}) {name}" for name, expr in aggregates.items()
    )
    hot_rows = df.where(is_hot).join(
        F.broadcast(df.where(is_hot).groupBy(key).agg(*agg_exprs)), key
    )
    return df.where(~is_hot).selectExpr("*", *window_exprs).unionByName(hot_rows)
