"""Helpers for operators that are written as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of a non-empty integer array.

    Appending to an array would be O(n^2). Using blocks of size sqrt(n) is O(n^1.5).
    """

    def scan_blockwise(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")

        def sum_block_prefix(block: Column, count: Column) -> Column:
            return total(F.slice(values, block * block_size + 1, count))

        def sum_prefix(index: Column, block_sums: Column) -> Column:
            block = F.floor(index / block_size).cast("int")
            return total(F.slice(block_sums, 1, block)) + sum_block_prefix(
                block, index % block_size
            )

        return let(
            F.transform(
                F.sequence(F.lit(0), block_size - 1),
                lambda block: sum_block_prefix(block, block_size),
            ),
            lambda block_sums: F.transform(
                values, lambda _, index: sum_prefix(index, block_sums)
            ),
        )

    return let(numbers, scan_blockwise)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names, quoted so that names with dots or backticks resolve correctly."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
