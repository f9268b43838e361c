"""Merkle-tree fingerprints of documents, as native column expressions.

The root hashes its sections, a section its paragraphs, and a paragraph (a line) its phrases. Every
character is covered, so roots are equal if and only if texts are. Sections use content-defined
chunking: they end at a blank line, or at a paragraph whose digest is below ``SECTION_BREAK``. An
edit therefore changes only its ancestor nodes, even if it adds or removes paragraphs, and can be
located by comparing two trees top-down.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.llm.columns import let, text_or_empty
from cellsieve.workspace import stage_to_parquet

# A phrase ends at a sentence boundary, after the word that reaches 32 characters, or at 64
# characters. Boundaries resynchronise soon after an edit, even without any punctuation.
PHRASE_PATTERN = r"[^.!?]{1,32}+[^.!?\s]{0,32}+[.!?]*+|[.!?]++"
# A digest below this ends a section, so sections average eight paragraphs without blank lines.
SECTION_BREAK = "2"


def merkle_tree(text: Column | str) -> Column:
    """Return a struct of ``root`` and ``sections``, treating null text as an empty string.

    Each section has a digest, the zero-based index of its ``first`` paragraph, and ``paragraphs``.
    Each paragraph has a digest and the digests of its ``phrases``. Digests are hex-encoded SHA-256.
    """

    def build_paragraph(line: Column) -> Column:
        phrases = F.regexp_extract_all(line, F.lit(PHRASE_PATTERN), 0)
        return let(
            F.transform(phrases, lambda phrase: _digest("phrase", phrase)),
            lambda leaves: F.struct(
                _digest("paragraph", leaves).alias("digest"),
                line.rlike(r"\A\s*\z").alias("blank"),
                leaves.alias("phrases"),
            ),
        )

    def build_sections(paragraphs: Column) -> Column:
        def is_section_end(end: Column) -> Column:
            last = paragraphs[end - 1]
            return (
                last["blank"]
                | (last["digest"] < SECTION_BREAK)
                | (end == F.size(paragraphs))
            )

        def build_section(start: Column, end: Column) -> Column:
            children = F.slice(paragraphs, start + 1, end - start)
            digest = _digest("section", children["digest"]).alias("digest")
            return F.struct(digest, start.alias("first"), children.alias("paragraphs"))

        return let(
            F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
            lambda ends: F.transform(
                ends,
                lambda end, i: build_section(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), end
                ),
            ),
        )

    return let(
        let(
            F.transform(F.split(text_or_empty(text), "\n"), build_paragraph),
            build_sections,
        ),
        lambda sections: F.struct(
            _digest("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 for equal roots, otherwise the Jaccard similarity of the trees' leaf sets."""
    left_leaves, right_leaves = (
        F.flatten(_paragraphs(t)["phrases"]) for t in (left, right)
    )
    jaccard = F.size(F.array_intersect(left_leaves, right_leaves)) / F.greatest(
        F.size(F.array_union(left_leaves, right_leaves)), F.lit(1)
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(jaccard)


def find_first_edit(left: Column, right: Column) -> Column:
    """Return the index of the first paragraph where two trees differ, or null for equal roots."""

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        is_equal = F.zip_with(
            left_nodes["digest"], right_nodes["digest"], lambda a, b: a.eqNullSafe(b)
        )
        return (F.array_position(is_equal, False) - 1).cast("int")

    def find_edit_in_section(index: Column) -> Column:
        left_section = F.get(left["sections"], index)
        right_section = F.get(right["sections"], index)
        offset = find_first_mismatch(
            left_section["paragraphs"], right_section["paragraphs"]
        )
        return F.coalesce(left_section["first"], right_section["first"]) + F.coalesce(
            offset, F.lit(0)
        )

    return let(
        find_first_mismatch(left["sections"], right["sections"]), find_edit_in_section
    )


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add or replace ``tree`` and ``fingerprint`` (its root digest), independently for each row."""
    trees_df = docs_df.withColumn("tree", merkle_tree("text"))
    return trees_df.withColumn("fingerprint", F.col("tree.root"))


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two tables of ``doc_id`` and ``tree``, listing the paragraphs present in only one.

    Returns doc_id, change ('removed' or 'added'), section and paragraph, indexed within the
    version that contains them. Matching roots and then matching sections are pruned before
    paragraphs are compared; a paragraph that only moved is not an edit. A document present in only
    one table is listed in full. Duplicate rows count once, and rows with a null id are skipped.
    """

    def filter_unmatched(nodes_df: DataFrame) -> DataFrame:
        """Keep the nodes whose digest appears in only one version of the document."""
        return (
            nodes_df.groupBy("doc_id", "digest")
            .agg(F.collect_set(F.struct(*nodes_df.columns)).alias("nodes"))
            .where("size(array_distinct(nodes.change)) = 1")
            .selectExpr("inline(nodes)")
        )

    old_roots_df, new_roots_df = (
        trees_df.selectExpr(
            "doc_id", f"'{change}' AS change", "tree.root AS digest", "tree.sections"
        )
        for trees_df, change in ((before_df, "removed"), (after_df, "added"))
    )
    roots_df = stage_to_parquet(
        old_roots_df.union(new_roots_df).where("doc_id IS NOT NULL")
    )
    changed_df = filter_unmatched(roots_df.drop("sections"))
    section_key = ["doc_id", "change", "section"]
    sections_df = (
        roots_df.join(changed_df, changed_df.columns, "semi")
        .selectExpr("doc_id", "change", "posexplode(sections) AS (section, node)")
        .selectExpr(
            *section_key, "node.digest", "node.first", "node.paragraphs.digest AS below"
        )
    )
    paragraphs_df = filter_unmatched(sections_df).selectExpr(
        *section_key, "first", "posexplode(below) AS (i, digest)"
    )
    return filter_unmatched(paragraphs_df).selectExpr(
        *section_key, "first + i AS paragraph"
    )


def _paragraphs(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _digest(level: str, content: Column) -> Column:
    """Hash a string or an array of digests, prefixed with ``level`` for domain separation."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)
