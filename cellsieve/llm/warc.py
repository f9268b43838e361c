"""Read WARC archives, write them with deduplicated payloads, and resolve revisit records.

A *capture* has page_id, url, date, http_head and payload. :func:`pages_to_captures` builds captures
from pages, and :func:`resolve_revisits` builds them from archive records, so
``write_deduplicated(resolve_revisits(read_archives(...)), ...)`` merges crawls.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellsieve.llm import warc_format
from cellsieve.llm.batches import SLICE_BYTES, to_utf8_bytes
from cellsieve.llm.columns import text_or_empty
from cellsieve.operators.skew import lookup_join
from cellsieve.sources import files
from cellsieve.sources.snapshots import new_snapshot
from cellsieve.workspace import run_concurrently, stage_to_parquet

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_FIELDS = {
    "archive": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "error": pa.string(),
}
CONTENT_FIELDS = {"http_head": pa.binary(), "payload": pa.binary()}
RECORDS_PER_ARCHIVE = 20_000
MAX_WHOLE_FILE_BYTES = 64 * 2**20


def pages_to_captures(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert (page_id, url, html) rows to HTTP captures. Null html becomes an empty payload."""
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_deduplicated(captures: DataFrame, table: str, min_bytes: int = 0) -> str:
    """Write captures as ``.warc.gz`` files with new headers; return the new snapshot directory.

    Payloads of at least ``min_bytes`` are deduplicated: the capture with the lowest page_id (nulls
    last, ties broken by date and record id) becomes the response, and the others become revisit
    records. Only headers are shuffled to select it. Identical rows produce identical records. A
    null or empty URL is written as about:blank, and spaces and control characters in URLs are
    percent-encoded. A null payload (e.g. an unresolved revisit) fails the job. If http_head is null
    or empty (e.g. a DNS lookup), only the payload is stored. Other columns are ignored.
    """
    spark = captures.sparkSession
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-a$4-$5"
    )
    payload = F.coalesce("payload", F.raise_error("A capture has no payload"))
    records = (
        captures.select("page_id", "url", "date", "http_head", "payload")
        .withColumn("digest", F.unhex(F.sha1(payload)))
        .withColumn("record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")))
    )
    first_capture = F.expr(
        "min(struct(page_id IS NULL AS last, page_id, date, record_id, url))"
    )
    originals = stage_to_parquet(
        records.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    with_originals = lookup_join(records, originals, ["digest"], "left").withColumn(
        "original", F.expr("IF(original.record_id != record_id, original, NULL)")
    )
    with new_snapshot(spark, table) as snapshot_dir:
        # Spark's text writer commits each task once on any file system. It passes bytes through,
        # and its line separator supplies the last byte of each record.
        gzip_members = with_originals.mapInArrow(_compress, "value binary").selectExpr(
            "string(value)"
        )
        writer = gzip_members.write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        writer.text(
            snapshot_dir, compression="none", lineSep=warc_format.MEMBER_END.decode()
        )
        _rename_to_warc_gz(spark, snapshot_dir)
    return snapshot_dir


def read_archives(
    spark: SparkSession,
    path: str,
    content: bool = True,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from gzipped WARC files of any size and uncompressed files of up to 2 GB.

    Digests and sizes are computed from the bytes read; a revisit has only its declared digest.
    If ``content`` is false, http_head and payload are omitted. A corrupt file yields its intact
    records followed by one row with only ``archive`` and ``error`` set.

    A ``.gz`` file larger than ``max_whole_bytes`` is streamed and decompressed by Spark, not loaded
    into memory. Corrupt gzip data then fails the job; raise the limit to recover such a file.
    """
    schema = pa.schema(RECORD_FIELDS | (CONTENT_FIELDS if content else {}))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path, chunks in groupby(_chunks(batches), itemgetter(0)):
            buffer, buffered_bytes = [], 0
            for record in warc_format.parse_records(chunk for _, chunk in chunks):
                buffer.append(record | {"archive": archive_path})
                buffered_bytes += record.get("payload_bytes") or 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    records = _pieces(spark, path, max_whole_bytes).mapInArrow(
        parse, from_arrow_schema(schema)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling each revisit's size and payload from its original.

    The original is the response with the same payload digest, with ties broken by lowest page_id.
    ``refers_to`` is its page_id and ``refers_to_record`` its record id. Unmatched revisits are kept
    with nulls. Only responses referenced by a revisit are included in the join.
    """
    records = stage_to_parquet(records.where("record_type IN ('response', 'revisit')"))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]

    revisit_digests = stage_to_parquet(revisits.select("payload_digest").distinct())
    original_struct = f"(page_id AS refers_to, record_id AS refers_to_record, {', '.join(payload_cols)})"
    originals = stage_to_parquet(
        lookup_join(responses, revisit_digests, ["payload_digest"], "semi")
        .groupBy("payload_digest")
        .agg(
            F.expr(
                f"min_by({original_struct}, (page_id IS NULL, page_id, date, record_id)) AS first"
            )
        )
        .select("payload_digest", "first.*")
    )
    resolved = lookup_join(
        revisits.drop(*payload_cols), originals, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _pieces(spark: SparkSession, path: str, max_whole_bytes: int) -> DataFrame:
    """Read files whole or by line. Gzip is not splittable, so one task reads the lines in order."""
    should_stream = F.expr(
        f"_metadata.file_size > {max_whole_bytes} AND endswith(_metadata.file_name, '.gz')"
    )
    archive_path = F.col("_metadata.file_path").alias("archive")
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(~should_stream)
        .select(archive_path, "content")
    )
    lines = spark.read.text(path, lineSep="\n").where(should_stream)
    # Restore the stripped newlines by prepending them; the extra leading blank line is harmless.
    return whole_files.union(
        lines.select(
            archive_path, F.concat(F.lit(b"\n"), F.col("value").cast("binary"))
        )
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    """Concatenate the content of consecutive rows from the same archive within each batch."""
    for batch in batches:
        runs, (data, offsets) = pc.run_end_encode(batch["archive"]), to_utf8_bytes(
            batch["content"]
        )
        byte_ranges = pairwise([0, *offsets[runs.run_ends.to_numpy()]])
        yield from zip(
            runs.values.to_pylist(),
            (data[start:end].data for start, end in byte_ranges),
        )


def _rename_to_warc_gz(spark: SparkSession, directory: str) -> None:
    names = files.list_directory(spark, directory)
    parts = [
        f"{directory}/{name.removesuffix('.txt')}"
        for name in names
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark, [partial(files.rename, spark, f"{p}.txt", f"{p}.warc.gz") for p in parts]
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = (
            warc_format.format_record(row.as_py()) for row in batch.to_struct_array()
        )
        lines = [record.removesuffix(warc_format.MEMBER_END) for record in records]
        yield pa.record_batch({"value": pa.array(lines, pa.binary())})
