import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from cellsieve.llm import queries, queries_sql, warc
from cellsieve.llm.tables import SCHEMAS
from tests.comparing import assert_matches_sql
from tests.helpers import settings
from tests.llm.corpus import collect_by_id

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
# Synthetic pages; the second contains text that looks like another WARC record.
PAGES = [
    (7, "https://a.example/7", "<p>same ✓</p>"),
    (
        1,
        "https://a.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
    ),
    (3, "https://a.example/3", "<p>same ✓</p>"),
    (None, "https://a.example/none", "<p>same ✓</p>"),
    (4, None, None),
    (5, "https://a.example/é", ""),
]


def write_archive(spark, pages, output_dir, **options) -> str:
    pages_df = spark.createDataFrame(pages, SCHEMAS["pages"]).selectExpr(
        "*", "1 payload", "2 digest"
    )
    return warc.write_deduplicated(
        warc.pages_to_captures(pages_df, FETCHED_AT), str(output_dir), **options
    )


def read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def members(archive_dir) -> list[bytes]:
    decompressed_members = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            decompressed_members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return decompressed_members


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_deduplicated_payloads_round_trip(spark, tmp_path, request, joins):
    request.getfixturevalue(joins)
    records_df = read_resolved_archives(spark, write_archive(spark, PAGES, tmp_path))
    rows_by_id = collect_by_id(records_df.select("page_id", "*"))
    assert {k: row.refers_to for k, row in rows_by_id.items()} == {
        7: 3,
        1: None,
        3: None,
        None: 3,
        4: None,
        5: 4,
    }
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows_by_id[page_id]
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert rows_by_id[1].url == "https://a.example/a%20b%0D%0AWARC-Type:%20x"
    assert rows_by_id[4].url == "about:blank"
    assert rows_by_id[7].refers_to_record == rows_by_id[3].record_id


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    records = {}
    for member in members(write_archive(spark, PAGES, tmp_path, min_bytes=1)):
        raw_headers, _, block = member.partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        assert raw_headers.startswith(b"WARC/1.1\r\n")
        assert block[int(headers["Content-Length"]) :] == b"\r\n" * 2
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])
        records[headers.get("WARC-Page-ID")] = headers | {"block": block}
    assert len(records) == len(PAGES)
    assert records["7"]["WARC-Refers-To"] == records["3"]["WARC-Record-ID"]
    assert records["7"]["WARC-Refers-To-Target-URI"] == "https://a.example/3"
    assert records["7"]["WARC-Date"] == "2025-01-02T03:04:05Z"
    assert b"same" in records["3"]["block"] and b"same" not in records["7"]["block"]
    assert records["4"]["WARC-Type"] == records["5"]["WARC-Type"] == "response"


def test_two_crawls_merge_into_one_deduplicated_archive(spark, tmp_path):
    write_archive(spark, PAGES, tmp_path / "crawls")
    write_archive(
        spark, [(2, "https://b.example/", "<p>same ✓</p>")] * 2, tmp_path / "crawls"
    )
    merged_dir = warc.write_deduplicated(
        read_resolved_archives(spark, tmp_path / "crawls/*"), str(tmp_path / "all")
    )
    rows = (
        read_resolved_archives(spark, merged_dir)
        .where("string(payload) LIKE '%same%'")
        .collect()
    )
    assert sorted((str(row.page_id), row.refers_to) for row in rows) == [
        ("2", None),
        ("2", None),
        ("3", 2),
        ("7", 2),
        ("None", 2),
    ]


def test_large_page_and_empty_input_round_trip(spark, tmp_path):
    html = "long page " * 2_000_000
    archive_dir = write_archive(spark, [(1, "u:1", html)], tmp_path)
    assert read_resolved_archives(spark, archive_dir).first().payload == html.encode()
    assert (
        read_resolved_archives(spark, write_archive(spark, [], tmp_path)).collect()
        == []
    )


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    # Synthetic binary payloads covering every byte value and many line endings.
    payloads = [
        bytes(range(256)) * 300,
        b"\n" * 50,
        b"\r",
        b"\xef\xbb\xbf\xff\n",
        b"",
        b"\r",
    ]
    http_head = b"HTTP/1.1 200 OK\r\n\r\n"
    rows = [
        (i, f"u:{i}", "2025-01-02T03:04:05Z", http_head, body)
        for i, body in enumerate(payloads)
    ]
    captures_df = spark.createDataFrame(
        rows, ["page_id", "url", "date", "http_head", "payload"]
    )
    archive_dir = warc.write_deduplicated(captures_df.repartition(3), str(tmp_path))
    Path(archive_dir, "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\nContent-Length: 3\n\nab")
    )

    whole_file_rows = warc.read_archives(spark, archive_dir).collect()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        streamed_df = warc.read_archives(spark, archive_dir, max_whole_bytes=0)
        assert sorted(streamed_df.collect(), key=str) == sorted(
            whole_file_rows, key=str
        )
        pages = warc.resolve_revisits(streamed_df).orderBy("page_id").collect()
    assert [page.payload for page in pages] == payloads
    assert sum(row.error is not None for row in whole_file_rows) == 1


def test_failed_write_attempt_leaves_no_duplicate_records(spark, tmp_path, monkeypatch):
    original_compress = warc._compress

    def compress_and_fail_first_attempt(batches):
        yield from original_compress(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(warc, "_compress", compress_and_fail_first_attempt)
    assert len(members(write_archive(spark, PAGES, tmp_path))) == len(PAGES)


def test_reads_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    # Synthetic archives, deliberately corrupted.
    revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI:\r\n http://x.example/\r\n"
        b"WARC-Payload-Digest: sha1:gone\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(
        revisit + b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(revisit)[:30])
    (tmp_path / "other.warc").write_bytes(b"no archive")
    records_df = warc.read_archives(spark, str(tmp_path))
    assert records_df.where("error IS NOT NULL").count() == 3
    (orphan,) = warc.resolve_revisits(records_df).collect()
    assert (orphan.url, orphan.payload_digest) == ("http://x.example/", "GONE")
    assert orphan.payload is orphan.refers_to is None


def test_preserves_payloads_of_captures_without_http_headers(spark, tmp_path):
    captures = [
        (1, b"", b"lookup\n\nanswer"),
        (2, None, b"one line"),
        (3, b"", b"one line"),
    ]
    captures_df = spark.createDataFrame(
        captures, "page_id bigint, http_head binary, payload binary"
    )
    enriched_df = captures_df.selectExpr(
        "*", "'dns:a.example' AS url", "'2025-01-02T03:04:05Z' AS date"
    )
    records_df = read_resolved_archives(
        spark, warc.write_deduplicated(enriched_df, str(tmp_path))
    ).orderBy("page_id")
    payloads, referenced_ids = zip(*records_df.select("payload", "refers_to").collect())
    assert list(payloads) == [payload for *_, payload in captures]
    assert referenced_ids == (None, None, 2)


def test_resolves_hex_digest_and_reports_oversized_content_length(spark, tmp_path):
    # Synthetic archive; the last Content-Length is deliberately invalid.
    hex_digest = hashlib.sha1(b"body").hexdigest()
    (tmp_path / "foreign.warc").write_text(
        "WARC/1.0\nWARC-Type: response\nContent-Length: 4\n\nbody\n\n"
        f"WARC/1.0\nWARC-Type: revisit\nWARC-Payload-Digest: sha1:{hex_digest}\nContent-Length: 0\n\n"
        f"WARC/1.0\nWARC-Type: response\nContent-Length: {10**18}\n\nshort"
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    assert records_df.where("error IS NOT NULL").count() == 1
    assert [row.payload for row in warc.resolve_revisits(records_df).collect()] == [
        b"body"
    ] * 2


def test_archived_pages_matches_reference_sql(spark, small_dir):
    archived_pages_df = queries.archived_pages(spark, small_dir)
    assert_matches_sql(archived_pages_df, queries_sql.ARCHIVED_PAGES, small_dir)
