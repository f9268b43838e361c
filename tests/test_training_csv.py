"""Test CSV parsing against Python's csv module. The malformed records are synthetic."""

import csv
import io
import os
import random
import re

import pytest

from cellsieve.jobs import ingest
from cellsieve.sources import csv_records, training_csv
from cellsieve.sources.tables import read_table
from tests.awkward import CSV_FILES, HEADER
from tests.comparing import assert_same_rows, collect_rows
from tests.helpers import settings

CSV_FRAGMENTS = [
    "a",
    "1",
    " ",
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\t",
    "#",
    "\x00",
    "￿",
    "é",
    "🌰",
]


def generate_malformed_csv(num_records: int) -> str:
    rng = random.Random(1)

    def format_field(value: str) -> str:
        should_quote = (
            rng.random() < 0.3 or value.startswith('"') or set(value) & set(",\r\n")
        )
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    def generate_record(row_id: int) -> str:
        label = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
        values = [str(row_id), label, rng.choice("0101012"), label][
            : rng.choice([2, 3, 3, 3, 4])
        ]
        return ",".join(map(format_field, values)) + rng.choice(
            ["\n", "\r\n", "\n\n", "\r\n\r\n"]
        )

    return f"{HEADER}\r\n" + "".join(map(generate_record, range(num_records)))


def reference_valid_rows(content: str) -> list[tuple]:
    return [
        (
            int(row[0]),
            None if row[1] in training_csv.NULL_MARKERS else row[1],
            int(row[2]),
        )
        for row in csv.reader(io.StringIO(content, newline=""))
        if len(row) == 3
        and re.fullmatch("[0-9]{1,18}", row[0])
        and row[2] in ("0", "1")
    ]


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for file_id, content in enumerate(
        [generate_malformed_csv(3000), *filter(None, CSV_FILES)]
    ):
        (folder / f"marked_{file_id}.csv").write_bytes(content.encode())
    (folder / "notes.txt").write_text(f"{HEADER}\n1,not a delivery,0\n")
    return folder


def test_parsed_records_match_csv_module(spark, csv_folder):
    expected = [
        (int(path.stem.removeprefix("marked_")), *record)
        for path in csv_folder.glob("*.csv")
        for record in reference_valid_rows(path.read_bytes().decode())
    ]
    valid_df = training_csv.filter_valid_records(
        training_csv.read_csv_folder(spark, str(csv_folder))
    )
    assert_same_rows(valid_df.select("file_id", "id", "label", "note"), expected)


@pytest.mark.parametrize("lines_per_chunk", ["3", "10000"])
def test_partitioned_read_matches_whole_file_read(spark, csv_folder, lines_per_chunk):
    expected = collect_rows(training_csv.read_csv_folder(spark, str(csv_folder)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_chunk,
    }
    with settings(spark, small_partition_conf):
        partitioned_df = training_csv.read_csv_folder(
            spark, str(csv_folder), max_whole_bytes=50
        )
    assert_same_rows(partitioned_df, expected)


def test_splitting_files_into_blocks_preserves_records_and_report(spark, monkeypatch):
    files = [
        (i, "a.csv", content)
        for i, content in enumerate([generate_malformed_csv(500), *CSV_FILES])
    ]
    files_df = spark.createDataFrame(files, ["file_id", "file_name", "content"])
    readers = (training_csv.parse_records, training_csv.file_report)
    unsplit_results = [collect_rows(reader(files_df)) for reader in readers]
    monkeypatch.setattr(csv_records, "MAX_UNCUT_BYTES", 14)
    monkeypatch.setattr(csv_records, "RECORDS_PER_BLOCK", 3)
    for reader, expected in zip(readers, unsplit_results):
        assert_same_rows(reader(files_df), expected)


def test_parser_preserves_large_field_and_unescaped_quote(spark):
    long_label = '",\n' * 200_000
    escaped_label = long_label.replace('"', '""')
    content = f'{HEADER}\n1,"{escaped_label}",0\n2,5" disk,1\n3,next,0\n'
    files_df = spark.createDataFrame(
        [(1, "a.csv", content)], ["file_id", "file_name", "content"]
    )
    labels_df = training_csv.parse_records(files_df).select("id", "label")
    assert_same_rows(labels_df, [(1, long_label), (2, '5" disk'), (3, "next")])


def test_incremental_ingest_adds_only_new_files(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "training_files")
    for batch_df in (files_df.where("file_id < 6"), files_df, files_df):
        parsed_df = training_csv.parse_records(batch_df)
        result = ingest.ingest_deliveries(batch_df, str(tmp_path))
        assert_same_rows(
            result.records, collect_rows(training_csv.filter_valid_records(parsed_df))
        )
        assert_same_rows(
            result.quarantine,
            collect_rows(training_csv.filter_rejected_records(parsed_df)),
        )
    reasons = dict(result.quarantine.select("record", "reason").collect())
    assert [reasons[r] for r in ("13,few", HEADER, "15,x,2")] == list(
        training_csv.REJECTION_RULES
    )


def test_ingest_folder_is_idempotent(spark, csv_folder, tmp_path):
    first, second = (
        ingest.ingest_folder(spark, str(csv_folder), str(tmp_path)) for _ in range(2)
    )
    assert first.records.count() == second.records.count() > 1000


def test_ingest_appends_modified_file_and_skips_unchanged_file(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()

    def ingest_and_get_labels() -> list[str]:
        result = ingest.ingest_folder(spark, str(input_dir), str(tmp_path / "table"))
        return sorted(row.label for row in result.records.collect())

    for mtime, label, expected in [(1000, "a", ["a"]), (2000, "b", ["a", "b"])]:
        (input_dir / "words.csv").write_text(f"{HEADER}\n1,{label},0\n")
        os.utime(input_dir / "words.csv", (mtime, mtime))
        assert ingest_and_get_labels() == ingest_and_get_labels() == expected


@pytest.mark.parametrize("max_whole_bytes", [0, 1000])
def test_resolves_columns_by_name_and_rejects_invalid_headers(
    spark, tmp_path, max_whole_bytes
):
    files = {
        "turned.csv": "id,note,label\n3,1,0\n",
        "wider.csv": '\ufeff\r\n"label",by,note,id\r\nx,me,0,4\ny,1,5\n',
        "bare.csv": "6,a,0\n7,b,1\n",
        "cased.csv": "id,Label,note\n8,c,0",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    records_df = training_csv.read_csv_folder(
        spark, str(tmp_path), max_whole_bytes=max_whole_bytes
    )
    assert_same_rows(
        training_csv.filter_valid_records(records_df).drop(*training_csv.RECORD_KEY),
        [(3, "0", 1, "id,note,label"), (4, "x", 0, "label,by,note,id")],
    )
    assert_same_rows(
        training_csv.filter_rejected_records(records_df).select(
            "file_name", "reason", "record"
        ),
        [
            ("wider.csv", "bad_fields", "y,1,5"),
            *(
                ("bare.csv", "bad_header", record)
                for record in files["bare.csv"].split()
            ),
            *(
                ("cased.csv", "bad_header", record)
                for record in files["cased.csv"].split()
            ),
        ],
    )
