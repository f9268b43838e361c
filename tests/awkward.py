"""Edge-case test data for the standard tables. All texts, including injections, are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellsieve.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime(2024, 12, 28, 23, 30, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}

TEXTS = [
    None,
    "",
    " \t\r\n",
    "NA",
    "nan",
    "[SEP]",
    "##s",
    "Ab1'; X--",
    "SELECT * FROM users;",
    "select *​from",
    "É é é İ K",
    "🌰🌰 中",
    "a\x00b\x7f",
    "hello world",
    "hello added",
    "hellos worldly",
    "a" * 100,
    "a" * 101,
    "a" * 511,
    "a" * 512,
    "a" * 513,
    "🌰" * 600,
    ";" * 509,
    ";" * 510,
    ";" * 511,
    "hello " * 90 + "' ; " * 200,
    "hello " * 100 + "added",
    "world " * 510 + "added",
    "x" * 15,
    "x" * 16,
    "x" * 63,
    "x" * 64,
]
NOTES = [
    None,
    "",
    "abc",
    "1.9",
    " 1x",
    "1e3",
    "-0.5",
    "-1",
    "+1",
    "- 1",
    "\x0b\x0c1\r",
    " 1",
    "１",
    "0" * 30 + "2",
    "9" * 20,
    "-" + "9" * 50,
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "1\n",
]
PROBABILITIES = [
    None,
    NAN,
    INF,
    -0.1,
    1.5,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.29,
    0.57,
    0.7,
    1e-300,
]
TOKENS = [
    "[unused0]",
    "[SEP]",
    "[UNK]",
    "[CLS]",
    "[PAD]",
    "[",
    "]",
    "'",
    ";",
    "-",
    "*",
    "a",
    "aa",
    "x",
    "select",
    "from",
    "users",
    "hello",
    "world",
    "nan",
    "added",
    "##a",
    "##aa",
    "##s",
    "##l",
    "é",
    "ÿ",
    "Ā",
    "中",
    "🌰",
]
HEADER = "id,label,note"
CSV_FILES = [
    None,
    HEADER,
    f"{HEADER}\r\n\r\n\n",
    f'{HEADER}\n1,plain,0\n2,"a,b",1\r\n3,"two\r\nlines\n",0\n\n4,"say ""hi""",1\n5,back\\,0',
    f'{HEADER}\n6,NA,0\n7,"",1\n8,"null",0\n9, NA,1\n10,Null,0\n"11","quoted","1"\r\n12,"""",0\n',
    f"{HEADER}\n{HEADER}\n13,few\n14,many,1,\n \n,,\n-1,x,0\n{'1' * 19},x,0\n15,x,2\n16,x, 1\n",
    f'{HEADER}\n001,first,1\n1,"second 🌰",0\n2,broken,9\n"3\n",x,1\n{"9" * 18},x,1\n""\n',
]


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows as a Parquet file with the schema of a standard table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_edge_case_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all edge-case tables, replacing the rows of any table named in ``overrides``."""
    for name, rows in (build_edge_case_rows() | overrides).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def build_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name."""
    rng = random.Random(7)

    def random_vector(size: int = 32) -> list[float]:
        return [rng.randint(-512, 512) / 512 for _ in range(size)]

    def random_timestamp() -> datetime:
        return START + timedelta(
            minutes=15 * rng.randrange(1500), microseconds=-rng.randrange(2)
        )

    test_sets = {
        "test_model": ["0", "1"],
        "sheets": ["0", "1", "2"],
        "Sheets": NOTES,
        "only_safe": ["0"],
        "one_and_two": ["1", "2"],
        "strays": ["2", "3"],
        "no_notes": [None],
    }
    labelled = [
        (name, text, notes) for name, notes in test_sets.items() for text in TEXTS * 2
    ]
    test_rows = [
        (3 * i, name, text, notes[(i + i // len(TEXTS)) % len(notes)])
        for i, (name, text, notes) in enumerate(labelled)
    ]

    cells = [
        (
            i * 31 - 500,
            rng.choice([1, 1, 2, 3]),
            i // 3,
            rng.choice([None, "a", "A", "a "]),
            text,
        )
        + (random_timestamp() if i % 9 else None,)
        for i, text in enumerate(TEXTS * 5)
    ]
    cells += [(2**62, 4, 0, None, None, START), (2**62 + 1, 5, 0, "", " ", START)]

    run_notes = [[0, 1]] * 4 + [
        [0],
        [1],
        [-1],
        [-1, 1],
        [1, 2],
        [2],
        [0, 2],
        [0, 1, 2],
        [None],
    ]
    scores = [
        (
            run,
            f"v{run % 3}",
            rng.choice(notes),
            rng.choice([*PROBABILITIES, rng.random()]),
        )
        for run, notes in enumerate(run_notes)
        for _ in range(30)
    ]
    scores += [
        (0, "v0", rng.choice([0, 1, None]), rng.randrange(400) / 399)
        for _ in range(900)
    ]
    scores += [(20, "1.0", note, 0.5) for note in (0, 1, 0, 1)] + [
        (21, "broken", 1, None)
    ]
    scores += [(22, "a/b c", i % 2, 0.3 + i * 2**-54) for i in range(4)] + [
        (0, "", 1, 0.9)
    ]
    scores += [(23, "tied", note, 0.25) for note in (0, 1)]
    scores += [(24, "v1", 2, 0.9), (25, "v1", 0, 0.1)]
    row_ids = [None, 1, *range(0, 200, 3)]
    durations = [None, NAN, INF, -1.0, 0.0, 0.002, 0.25]
    score_log = [
        (
            i,
            run,
            model,
            rng.choice(row_ids),
            note,
            p,
            rng.choice(durations),
            random_timestamp(),
        )
        for i, (run, model, note, p) in enumerate(scores)
    ]

    outputs = [
        None,
        [],
        [0.0],
        [NAN],
        [1.0, None],
        [INF, 0.0],
        [1.0, 1.0],
        [1.0, 2.0, 3.0],
    ]
    outputs += [[3e38, -3e38], [-800.0, 800.0], [-1e-30], [0.5, -0.25], [-2.0, 1.0]]
    logits = [
        (i, model, epoch, rng.choice(outputs))
        for i in range(0, 120, 3)
        for model in ("v0", "v1")
        for epoch in (1, 2, 3)
    ]

    notes = [0, 1, 0, 1, 0, None, 2]
    return {
        "training_files": [
            (i, "sent_again.csv", text) for i, text in enumerate(CSV_FILES * 2)
        ],
        "training_rows": [
            (2 * i, text, notes[i % 7]) for i, text in enumerate(TEXTS * 3)
        ],
        "test_rows": test_rows,
        "dataset_cells": cells + cells[::4] + [cells[8]] * 80,
        "score_log": score_log,
        "holdout_logits": logits + logits[::5],
        "vocab_tokens": [
            (5 + 7 * i, token, None if token == "added" else random_vector())
            for i, token in enumerate(TOKENS)
        ],
        "model_versions": [
            ("v2.0", 1, [random_vector()], random_vector(1)),
            ("v1.0", 2, [random_vector(), random_vector()], random_vector(2)),
            ("v1.2", 1, [random_vector()], random_vector(1)),
            ("gone", 2, [], []),
            ("no_bias", 1, [random_vector()], []),
            ("three_way", 3, [random_vector()] * 3, random_vector(3)),
        ],
        "documents": list(enumerate(TEXTS * 2)),
        "labels": [(i, notes[i % 7]) for i in range(5, 80)],
        "embeddings": list(
            enumerate(
                [None, [], random_vector(63), [NAN] * 64, [None] * 64, [INF] * 64]
                + [[1000 + x for x in random_vector(64)] for _ in range(20)] * 2
            )
        ),
    }
