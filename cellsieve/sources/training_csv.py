"""Read and validate incoming CSV files of labelled strings.

The header must contain ``id``, ``label`` and ``note``, matched exactly but in any order. Other
columns are ignored. If the header is invalid, every record in the file, including the first, is
rejected as ``bad_header``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.sources import csv_records
from cellsieve.sources.csv_records import FILE_KEY

MAX_WHOLE_FILE_BYTES = 32 * 2**20
MAX_FILES_PER_BATCH = 10_000

# Strings that common CSV writers use to represent null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

COLUMNS = ("id", "label", "note")
# Excludes the header and empty lines.
IS_DATA_RECORD = "record != '' AND record_no > layout.header_no"
RECORD_KEY = [*FILE_KEY, "record_no"]
KEY_SCHEMA = "file_id bigint, file_name string, file_stamp string, record_no bigint"
VALID_SCHEMA = f"{KEY_SCHEMA}, id bigint, label string, note int, header string"
REJECTED_SCHEMA = f"{KEY_SCHEMA}, reason string, record string"

# Rules are evaluated in order; the first match is the record's rejection reason.
REJECTION_RULES = {
    "bad_fields": "size(fields) != layout.width",
    "bad_id": r"NOT id RLIKE r'^[0-9]{1,18}\z'",
    "bad_note": "note NOT IN ('0', '1')",
}
BAD_HEADER = "bad_header"
MIN_CLASS_ROWS = 2
FILE_STATUS = f"""CASE
    WHEN lost THEN 'lost'
    WHEN records = 0 THEN 'empty'
    WHEN unnamed THEN '{BAD_HEADER}'
    WHEN least(safe_rows, unsafe_rows) < {MIN_CLASS_ROWS} THEN 'too_few'
    ELSE 'ok'
END"""


def read_csv_folder(
    spark: SparkSession,
    paths: str | list[str],
    file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse the ``*.csv`` files in a directory or list of paths, as in :func:`parse_records`.

    A file of up to ``max_whole_bytes`` is read by a single task without a shuffle. Larger files are
    read in parallel. ``file_filter`` can filter rows by ``FILE_KEY`` before parsing.
    """
    is_small = f"_metadata.file_size <= {max_whole_bytes}"
    small_files_df = spark.read.text(
        paths, wholetext=True, pathGlobFilter="*.csv"
    ).where(is_small)
    lines_df = spark.read.text(paths, lineSep="\n", pathGlobFilter="*.csv").where(
        f"NOT {is_small}"
    )
    blocks_df = csv_records.with_header_prefix(
        file_filter(_with_file_key(small_files_df, "0L AS first_no"))
    )
    if not lines_df.isEmpty():
        keyed_lines_df = _with_file_key(
            lines_df, "_metadata.file_block_start AS offset"
        )
        chunks_df = file_filter(csv_records.group_lines_into_chunks(keyed_lines_df))
        blocks_df = blocks_df.unionByName(
            csv_records.merge_chunks_into_blocks(chunks_df)
        )
    return _cast_records(_validate_records(blocks_df))


def stream_csv_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each new ``*.csv`` file in a directory without reading its content.

    Spark processes each path only once, so a redelivered file needs a new name. If the producer
    overwrites its files, run :func:`cellsieve.jobs.ingest.ingest_folder` on a schedule instead.
    """
    options = {"pathGlobFilter": "*.csv", "maxFilesPerTrigger": MAX_FILES_PER_BATCH}
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(input_dir, "binaryFile", schema, **options).select(
        "path"
    )


def read_csv_paths(batch_df: DataFrame) -> DataFrame:
    """Parse the files listed in one micro-batch of :func:`stream_csv_paths`."""
    # Spark treats input paths as glob patterns, so escape any special characters.
    escaped_path = F.regexp_replace("path", r"[*?\[\]{}\\]", r"\\$0")
    paths = [path for (path,) in batch_df.select(escaped_path).collect()]
    return read_csv_folder(batch_df.sparkSession, paths)


def parse_records(files_df: DataFrame) -> DataFrame:
    """Return all valid and invalid records after the header, keyed by ``RECORD_KEY``.

    Valid records have typed id, label and note columns; labels in ``NULL_MARKERS`` become null.
    Invalid records have a ``reason`` from :data:`REJECTION_RULES` and their raw text in ``record``.
    """
    return _cast_records(
        _validate_records(csv_records.split_files_into_blocks(files_df))
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records_df.where("reason IS NULL").select(*RECORD_KEY, *COLUMNS, "header")


def filter_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw text of invalid records with their source file and rejection reason."""
    return records_df.where("reason IS NOT NULL").select(
        *RECORD_KEY, "reason", "record"
    )


def file_report(files_df: DataFrame) -> DataFrame:
    """Count each file's records by rejection reason and class.

    The ``status`` column indicates whether the file is usable for a train/holdout split.
    """
    conditions = {
        "records": "true",
        **{reason: f"reason = '{reason}'" for reason in REJECTION_RULES},
        "safe_rows": "reason IS NULL AND note = '0'",
        "unsafe_rows": "reason IS NULL AND note = '1'",
        "missing_texts": "reason IS NULL AND label IS NULL",
    }
    records_df = _validate_records(csv_records.split_files_into_blocks(files_df))
    file_stats_df = records_df.groupBy(*FILE_KEY).agg(
        F.expr("count(record) = 0 AS lost"),
        F.expr(f"any(reason = '{BAD_HEADER}') AS unnamed"),
        *(
            F.expr(f"count_if({IS_DATA_RECORD} AND {cond}) AS {name}")
            for name, cond in conditions.items()
        ),
    )
    return file_stats_df.selectExpr(
        "file_id", "file_name", *conditions, f"{FILE_STATUS} AS status"
    )


def _with_file_key(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add ``FILE_KEY``, which orders files by the last number in the name, then modification time."""
    modified_micros = "unix_micros(_metadata.file_modification_time)"
    file_number = r"regexp_extract(_metadata.file_name, r'([0-9]+)[^0-9]*$', 1)"
    return text_df.selectExpr(
        f"coalesce(try_cast({file_number} AS bigint), 0) AS file_id",
        "_metadata.file_name AS file_name",
        f"format_string('%020d-%d', {modified_micros}, _metadata.file_size) AS file_stamp",
        "value AS content",
        *extra_exprs,
    )


def _parse_header(header_prefix: Column) -> Column:
    """Parse a header into its text, record number, field count and 1-based column positions."""
    names = F.transform(
        csv_records.split_fields(F.ltrim(header_prefix, F.lit("\r\n"))),
        csv_records.unquoted,
    )
    positions = F.transform(
        F.lit(list(COLUMNS)), lambda name: F.array_position(names, name)
    )
    blank_line_count = F.regexp_count(header_prefix, F.lit(r"\G\r?\n"))
    return F.struct(
        F.array_join(names, ",").alias("header"),
        F.when(F.array_min(positions) > 0, blank_line_count)
        .otherwise(-1)
        .alias("header_no"),
        F.size(names).alias("width"),
        positions.cast("array<int>").alias("places"),
    )


def _validate_records(blocks_df: DataFrame) -> DataFrame:
    """Return every record with id, label and note as strings, plus any rejection ``reason``."""
    value_cols = {
        name: csv_records.unquoted(F.expr(f"get(fields, layout.places[{i}] - 1)"))
        for i, name in enumerate(COLUMNS)
    }
    rules = {BAD_HEADER: "layout.header_no < 0"} | REJECTION_RULES
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{reason}'" for reason, cond in rules.items()
    )
    # Wrapping a value in explode(array(...)) makes Spark compute it once, not in every filter.
    with_layout_df = blocks_df.withColumn(
        "layout", F.explode(F.array(_parse_header(F.col("opening"))))
    )
    return (
        csv_records.split_records(with_layout_df)
        .withColumn(
            "fields", F.explode(F.array(csv_records.split_fields(F.col("record"))))
        )
        .withColumns(value_cols)
        .withColumn("reason", F.expr(f"CASE {when_clauses} END"))
        .withColumn(
            "label", F.when(~F.col("label").isin(*NULL_MARKERS), F.col("label"))
        )
        .drop("fields")
    )


def _cast_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(IS_DATA_RECORD).selectExpr(
        *RECORD_KEY,
        "try_cast(id AS bigint) AS id",
        "label",
        "try_cast(note AS int) AS note",
        "layout.header",
        "reason",
        "nvl2(reason, record, NULL) AS record",
    )
