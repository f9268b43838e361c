"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Documents and items are converted to templates (:mod:`cellsieve.llm.templates`), and their sliding
windows of ``WINDOW`` words are joined by hash. A size-bounded Bloom filter drops nearly all corpus
windows before the join. Matching windows with the same offset between item and document form an
*alignment*. An alignment counts only if its slots are consistent: the item's names and units must
map one-to-one to their replacement values. Numbers are unconstrained, since equal numbers in a
question are often a coincidence.

An item that is very short, or has a window with too few ordinary words, is also indexed as a single
whole-item window. Texts are checked for these only where the template of the item's prefix, the
*lead*, matches.

Texts with the same matching windows at the same relative positions are deduplicated into one
*case*, which is evaluated once. This avoids a many-to-many join explosion on boilerplate phrases
shared by many texts and many items.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.llm.batches import (
    sizes_to_offsets,
    configure_arrow_batch_size,
    slice_batches,
)
from cellsieve.llm.bloom import build_bloom_filter, might_contain
from cellsieve.llm.columns import quoted_column_names, text_or_empty, unique_column_name
from cellsieve.llm.templates import NAME, NUMBER, Template, Windows, build_templates
from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import stage_to_parquet

WINDOW = 8
# Items shorter than a window must match in full. Below this length they are too common to be
# meaningful within a longer text, so they must match the entire text.
MIN_ITEM_WORDS = 5
MIN_MATCHED_WORDS = 13
FILTER_WORDS_PER_WINDOW = 4

WINDOW_SCHEMA = (
    "id bigint, words bigint, reading bigint, width bigint, place bigint, template bigint, "
    "literal bigint, slots array<string>, lead bigint"
)
WINDOW_KEY = ["reading", "width", "template"]

#: Windows, paired with their prefix hashes if they span whole items.
WindowSelections = Iterator[tuple[Windows, np.ndarray | None]]


def with_contamination(
    docs_df: DataFrame, benchmark: DataFrame, min_words: int = MIN_MATCHED_WORDS
) -> DataFrame:
    """Add or replace the columns contaminated, item_ids, matched_words and reparameterised.

    ``benchmark`` has item_id and text. A document contains an item if consistent alignments cover
    ``min_words`` words of both, or the item's length if it is shorter. matched_words is the maximum
    over matched items, and reparameterised is true if any of them occurs only with substituted
    values. The verdict depends only on the full text, so rows with equal texts get the same result,
    even with duplicate or null ids. Null and empty texts are clean, as are all texts if the
    benchmark is empty.

    Two rules limit false positives. A window with fewer than four ordinary words matches
    substituted values only as part of the whole item, and never if the item is all numbers and
    names. An item of fewer than five words matches only a document that contains nothing else.
    """
    join_key = unique_column_name(docs_df, "text_key")
    result_col = unique_column_name(docs_df, "found")
    contaminated_df = stage_to_parquet(
        _find_contaminated_texts(docs_df, benchmark, min_words)
    ).toDF(join_key, result_col)
    keyed_df = docs_df.withColumn(join_key, F.xxhash64(text_or_empty("text")))
    verdict_cols = {
        "contaminated": F.col(result_col).isNotNull(),
        "item_ids": F.coalesce(f"{result_col}.item_ids", F.array()),
        "matched_words": F.coalesce(f"{result_col}.matched_words", F.lit(0)),
        "reparameterised": F.coalesce(f"{result_col}.reparameterised", F.lit(False)),
    }
    joined_df = lookup_join(keyed_df, contaminated_df, [join_key], "left").select(
        *quoted_column_names(docs_df), result_col
    )
    return joined_df.withColumns(verdict_cols).drop(result_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, min_words: int = MIN_MATCHED_WORDS
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving all columns unchanged."""
    join_key = unique_column_name(docs_df, "text_key")
    contaminated_df = stage_to_parquet(
        _find_contaminated_texts(docs_df, benchmark, min_words).select("text_key")
    ).toDF(join_key)
    keyed_df = docs_df.withColumn(join_key, F.xxhash64(text_or_empty("text")))
    return lookup_join(keyed_df, contaminated_df, [join_key], "anti").select(
        quoted_column_names(docs_df)
    )


def _find_contaminated_texts(
    docs_df: DataFrame, benchmark: DataFrame, min_words: int
) -> DataFrame:
    """Return the hash of each contaminated text, with a struct of match details."""
    items_df = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty("text"))
    item_index_df = stage_to_parquet(
        _extract_windows(items_df, _select_item_windows).distinct()
    )
    num_hashes, widths, whole_item_widths = item_index_df.selectExpr(
        "count(*) + count(lead)",
        "collect_set(width) FILTER (WHERE lead IS NULL)",
        "collect_set(width) FILTER (WHERE lead IS NOT NULL)",
    ).first()
    hashes_df = item_index_df.selectExpr(
        "explode(array_compact(array(template, lead))) AS hash"
    )
    bloom = build_bloom_filter(hashes_df, "hash", FILTER_WORDS_PER_WINDOW * num_hashes)
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(bloom)
    item_windows_df = item_index_df.drop("lead")
    texts = docs_df.select(F.xxhash64(text_or_empty("text")), text_or_empty("text"))
    hits_df = _extract_windows(
        texts,
        lambda *args: _select_candidate_windows(
            *args, bloom_broadcast.value, widths, whole_item_widths
        ),
    )
    hits_df = stage_to_parquet(hits_df.drop("lead"))
    cases_df = _group_hits_into_cases(hits_df, item_windows_df)
    case_windows_df = stage_to_parquet(
        cases_df.dropDuplicates(["case_key"]).selectExpr("case_key", "inline(windows)")
    )
    verdicts_df = stage_to_parquet(
        _filter_contaminated_cases(
            _matches(case_windows_df, item_windows_df), min_words
        )
    )
    contaminated_df = lookup_join(
        cases_df.select("text_key", "case_key"), verdicts_df, ["case_key"]
    )
    return contaminated_df.select("text_key", "found")


def _group_hits_into_cases(hits_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Collect and hash each text's matching ``windows``, with positions relative to the first."""
    item_keys_df = item_windows_df.select(WINDOW_KEY).distinct()
    window_struct = F.struct(*WINDOW_KEY, "place", "literal", "slots")
    return stage_to_parquet(
        lookup_join(hits_df, item_keys_df, WINDOW_KEY, "semi")
        .distinct()
        .withColumn(
            "place", F.expr("place - min(place) OVER (PARTITION BY id, reading)")
        )
        .groupBy(F.col("id").alias("text_key"))
        .agg(F.sort_array(F.collect_list(window_struct)).alias("windows"))
        .withColumn("case_key", F.xxhash64("windows"))
    )


def _matches(windows: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join each window to every ``item`` window with the same template."""
    item_struct = F.struct(*item_windows_df.drop(*WINDOW_KEY).columns).alias("item")
    return lookup_join(
        windows, item_windows_df.select(*WINDOW_KEY, item_struct), WINDOW_KEY
    )


def _filter_contaminated_cases(matches_df: DataFrame, min_words: int) -> DataFrame:
    """Return the cases whose consistent alignments cover enough words, with their match details."""

    def build_coverage_sql(positions_col: str) -> str:
        return f"size(array_distinct(flatten(collect_set({positions_col}))))"

    alignments_df = (
        matches_df.withColumns(
            {"item_id": F.col("item.id"), "shift": F.expr("place - item.place")}
        )
        .groupBy("case_key", "item_id", "reading", "width", "shift")
        .agg(
            F.expr("max(item.words) AS item_words"),
            F.expr(
                "flatten(collect_set(sequence(item.place, item.place + width - 1))) AS places"
            ),
            F.expr(
                "flatten(collect_set(sequence(place, place + width - 1))) AS text_places"
            ),
            F.expr(
                "flatten(collect_set(zip_with(item.slots, slots, (a, b) -> (a, b)))) AS fills"
            ),
            F.expr("every(literal = item.literal) AS verbatim"),
        )
    )
    pair_count_sql = "size(array_distinct(transform(fills, fill -> xxhash64(fill))))"
    is_consistent = f"{pair_count_sql} = least(size(array_distinct(fills.a)), size(array_distinct(fills.b)))"
    matched_items_df = (
        alignments_df.where(is_consistent)
        .groupBy("case_key", "item_id", "reading")
        .agg(
            F.expr(
                f"least({build_coverage_sql('places')}, {build_coverage_sql('text_places')}) AS matched"
            ),
            F.expr("max(item_words) AS item_words"),
            F.expr(
                "max_by(verbatim, (size(array_distinct(places)), verbatim)) AS verbatim"
            ),
        )
        .where(f"matched >= least({min_words}, item_words)")
    )
    result_sql = """struct(
        sort_array(collect_set(item_id)) AS item_ids,
        max(matched) AS matched_words,
        NOT every(verbatim) AS reparameterised
    ) AS found"""
    return matched_items_df.groupBy("case_key").agg(F.expr(result_sql))


def _select_item_windows(template: Template, sizes: np.ndarray) -> WindowSelections:
    """Yield the items' sliding windows, plus whole-item windows where those are insufficient."""
    needs_full_match = (sizes > 0) & (sizes < MIN_ITEM_WORDS)
    for width in range(MIN_ITEM_WORDS, WINDOW + 1):
        windows = template.windows(width)
        windows = windows.where(
            np.minimum(sizes[template.owners[windows.starts]], WINDOW) == width
        )
        uninformative_starts = windows.starts[~template.telling(width)[windows.starts]]
        needs_full_match[template.owners[uninformative_starts]] = True
        yield windows, None

    # Consecutive names collapse to their first word, so literal items are left to the
    # case-insensitive template variant.
    name_counts, number_counts = (
        np.bincount(template.owners[template.kinds == kind], minlength=len(sizes))
        for kind in (NAME, NUMBER)
    )
    needs_full_match &= (name_counts == 0) | (name_counts + number_counts < sizes)
    item_starts = sizes_to_offsets(sizes)[:-1]
    prefix_hashes = template.shapes(MIN_ITEM_WORDS)
    for width in np.unique(sizes[needs_full_match]):
        windows = template.wholes(
            item_starts[needs_full_match & (sizes == width)], width
        )
        yield windows, (
            windows.hashes if width < MIN_ITEM_WORDS else prefix_hashes[windows.starts]
        )


def _select_candidate_windows(
    template: Template,
    sizes: np.ndarray,
    bloom: np.ndarray,
    widths: Sequence[int],
    whole_item_widths: Sequence[int],
) -> WindowSelections:
    """Yield the document windows that may match an item window or a whole item."""
    for width in widths:
        windows = template.windows(width)
        yield windows.where(might_contain(bloom, windows.hashes)), None
    if not whole_item_widths:
        return
    doc_starts = sizes_to_offsets(sizes)[:-1]
    prefix_hits = np.flatnonzero(might_contain(bloom, template.shapes(MIN_ITEM_WORDS)))
    for width in whole_item_widths:
        windows = template.wholes(
            doc_starts[sizes == width] if width < MIN_ITEM_WORDS else prefix_hits, width
        )
        yield windows.where(might_contain(bloom, windows.hashes)), None


def _extract_windows(
    texts: DataFrame, selector: Callable[[Template, np.ndarray], WindowSelections]
) -> DataFrame:
    """Extract windows from (id, text), calling ``selector`` with each template and its word counts."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for variant, template in enumerate(build_templates(batch["text"])):
                sizes = np.bincount(template.owners, minlength=len(batch))
                for (width, starts, hashes, literal_hashes), prefix_hashes in selector(
                    template, sizes
                ):
                    row_indices = template.owners[starts]
                    null_hashes = pa.nulls(len(starts), pa.int64())
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(row_indices),
                            "words": sizes[row_indices],
                            "reading": np.full(len(starts), variant),
                            "width": np.full(len(starts), width),
                            "place": starts - sizes_to_offsets(sizes)[row_indices],
                            "template": hashes.view(np.int64),
                            "literal": literal_hashes.view(np.int64),
                            "slots": template.slots(starts, width),
                            "lead": (
                                null_hashes
                                if prefix_hashes is None
                                else prefix_hashes.view(np.int64)
                            ),
                        }
                    )

    configure_arrow_batch_size(texts.sparkSession)
    return texts.toDF("id", "text").mapInArrow(extract, WINDOW_SCHEMA)
