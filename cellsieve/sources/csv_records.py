"""Parse CSV text into numbered records and fields, in parallel even within a single file.

Line endings may be LF, CRLF or a mix of both. A double-quoted field may contain commas, line breaks
and doubled quotes. A quote is only special at the start of a field; other quotes, backslashes and
spaces are treated as literal data.

The same JVM regexes parse files read from a directory and files stored as table rows. Spark's CSV
reader cannot read table rows or split a file with quoted line breaks, and ``from_csv`` does not
reliably report field count mismatches.

A *block* is a sequence of complete records. Its columns are ``FILE_KEY``, ``content``, ``first_no``
(the index of its first record in the file) and ``opening`` (the file's text through the header).
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.workspace import stage_to_parquet

# file_stamp distinguishes versions of a file delivered under the same name.
FILE_KEY = ["file_id", "file_name", "file_stamp"]
MAX_UNCUT_BYTES = 4 * 2**20
RECORDS_PER_BLOCK = 5000

QUOTED_PATTERN = r'(?:"[^"]*+")*+'
FIELD_PATTERN = rf"{QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
HEADER_PREFIX_PATTERN = rf"\A\ufeff?((?:\r?\n)*+{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
# Match a newline-terminated record with no unclosed quotes.
CLOSED_FIELD_PATTERN = rf'{QUOTED_PATTERN}(?!")[^,\n]*+'
CLOSED_RECORD_PATTERN = rf"{CLOSED_FIELD_PATTERN}(?:,{CLOSED_FIELD_PATTERN})*+\n"


def with_header_prefix(texts: DataFrame) -> DataFrame:
    """Add an ``opening`` column: the prefix of ``content`` through its first non-empty record."""
    return texts.withColumn(
        "opening", F.regexp_extract("content", HEADER_PREFIX_PATTERN, 1)
    )


def split_files_into_blocks(files_df: DataFrame) -> DataFrame:
    """Convert whole files to blocks. Only large files are split and repartitioned."""
    files_df = with_header_prefix(files_df).withColumn("file_stamp", F.lit(""))
    file_cols = [*FILE_KEY, "opening"]
    is_large = F.expr(f"(octet_length(content) > {MAX_UNCUT_BYTES}) IS TRUE")
    blocks = F.regexp_extract_all(
        "content", F.lit(f"(?:{RECORD_PATTERN}){{1,{RECORDS_PER_BLOCK}}}+"), 0
    )
    split_df = (
        files_df.where(is_large)
        .select(*file_cols, F.posexplode(blocks).alias("block_no", "content"))
        .selectExpr(
            *file_cols, "content", f"block_no * {RECORDS_PER_BLOCK}L AS first_no"
        )
        .repartition(*FILE_KEY, "first_no")
    )
    return (
        files_df.where(~is_large)
        .selectExpr(*file_cols, "content", "0L AS first_no")
        .union(split_df)
    )


def group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into chunks.

    The input must come directly from the file scan, with ``offset`` as the start of each split.
    """
    binary_df = lines_df.select(*FILE_KEY, "offset", F.col("content").cast("binary"))
    return binary_df.mapInPandas(_join_lines, binary_df.schema).withColumns(
        {
            "content": F.col("content").cast("string"),
            "chunk_no": F.monotonically_increasing_id(),
        }
    )


def merge_chunks_into_blocks(chunks_df: DataFrame) -> DataFrame:
    """Convert chunks of lines to blocks, merging chunks where a record spans their boundary.

    A task cannot know whether a chunk starts inside a quoted field, so each chunk is parsed for
    both cases. A sequential pass over one summary row per chunk then resolves the quote state.
    """
    chunks_df = stage_to_parquet(chunks_df)
    chunk_key = [*FILE_KEY, "offset", "chunk_no"]
    variants = [F.col("content"), F.concat(F.lit('"'), "content")]
    record_counts = [
        F.regexp_count(text, F.lit(rf"\G{CLOSED_RECORD_PATTERN}")) for text in variants
    ]
    ends_outside_quotes = [
        text.rlike(rf"^(?:{CLOSED_RECORD_PATTERN})*+\z") for text in variants
    ]
    summaries_df = with_header_prefix(chunks_df).select(
        *chunk_key,
        F.expr("IF(offset = 0, opening, NULL) AS opening"),
        F.array(*record_counts).alias("records"),
        F.array(*ends_outside_quotes).alias("ends_outside"),
    )
    boundaries_df = summaries_df.groupBy(*FILE_KEY).applyInPandas(
        _resolve_chunk_boundaries, f"{summaries_df.schema.toDDL()}, first_no bigint"
    )
    sorted_contents = F.expr(
        "sort_array(collect_list(struct(offset, chunk_no, content))).content"
    )
    by_block = chunks_df.join(boundaries_df, chunk_key).groupBy(
        *FILE_KEY, "opening", "first_no"
    )
    return by_block.agg(F.array_join(sorted_contents, "").alias("content"))


def split_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into ``record`` and ``record_no``, including empty records.

    A file with null content produces a single null record.
    """
    records = F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 1)
    )
    exploded_df = blocks_df.select("*", records.alias("place", "record")).drop(
        "content"
    )
    return exploded_df.withColumn("record_no", F.expr("first_no + place"))


def split_fields(record: Column) -> Column:
    """Split a record into an array of raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        by_split = batch.groupby([*FILE_KEY, "offset"], as_index=False)
        yield by_split.agg(lambda lines: b"\n".join(lines) + b"\n")


def _resolve_chunk_boundaries(summaries: pd.DataFrame) -> pd.DataFrame:
    """Assign each chunk the ``first_no`` of its block.

    A chunk that starts inside a quoted field belongs to the same block as the previous chunk.
    """
    summaries = summaries.sort_values(["offset", "chunk_no"])
    in_quotes, record_count, block_starts = 0, 0, []
    for chunk in summaries.itertuples():
        block_starts.append(block_starts[-1] if in_quotes else record_count)
        record_count += int(chunk.records[in_quotes])
        in_quotes = int(not chunk.ends_outside[in_quotes])
    return summaries.assign(first_no=block_starts, opening=summaries.opening.iloc[0])
