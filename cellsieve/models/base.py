"""The common model interface used by the scoring operators."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

SUPPORTED_OUTPUTS = (1, 2)
NULL_TEXT_ERROR = "the text is null"


@dataclass(frozen=True)
class ModelDescription:
    """Model metadata and the encoding of an example text. Unavailable fields are left empty."""

    settings: dict[str, object] = field(default_factory=dict)
    #: Number of learned parameters in each parameter group.
    parameters: dict[str, int] = field(default_factory=dict)
    vocab_size: int | None = None
    special_tokens: dict[str, int] = field(default_factory=dict)
    tokens: list[str] = field(default_factory=list)
    input_ids: list[int] = field(default_factory=list)


class Model(ABC):
    """A safe/unsafe classifier."""

    #: Whether scoring needs no shuffle and is cheaper than shuffling the text.
    is_cheap = False

    @abstractmethod
    def with_logits(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``logit``, the log odds that ``text`` is unsafe, and ``error``.

        A row that cannot be scored has a null logit and the reason in ``error``. ``key`` names the
        columns that identify a row.
        """

    @abstractmethod
    def anatomy(self, example: str) -> ModelDescription:
        """Return the model's metadata and its encoding of ``example``."""


def validate_output_count(name: str, num_outputs: int) -> None:
    """Raise ``ValueError`` if the model is not a binary classifier, before any rows are scored."""
    if num_outputs not in SUPPORTED_OUTPUTS:
        raise ValueError(
            f"Model {name} has {num_outputs} outputs; a classifier must have one or two"
        )
