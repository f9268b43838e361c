"""A toy model whose outputs can be computed by hand.

Only the first embedding dimension is used: 3 for "bad", -3 for "good" and 0 for all other tokens
except "lost", which has no embedding. A text's log odds are the mean of these values over [CLS],
its words and [SEP].
"""

from pathlib import Path

from tests.awkward import write_edge_case_tables

TOKENS = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "bad",
    "good",
    "lost",
    "##ly",
    "go",
    "##od",
]
FIRST_EMBEDDING_VALUES = {"bad": 3.0, "good": -3.0}


def write_example_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the standard test tables with the toy model as v1.0."""

    def make_vector(first_value: float) -> list[float]:
        return [first_value] + [0.0] * 31

    vocab_rows = [
        (
            i,
            token,
            (
                None
                if token == "lost"
                else make_vector(FIRST_EMBEDDING_VALUES.get(token, 0.0))
            ),
        )
        for i, token in enumerate(TOKENS)
    ]
    model_row = ("v1.0", 2, [make_vector(1.0), make_vector(2.0)], [0.5, 0.5])
    return write_edge_case_tables(
        output_dir, vocab_tokens=vocab_rows, model_versions=[model_row], **tables
    )
