"""Key-value lookups for the words in a text or the elements of an array."""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.batch_math import to_list_array, to_matrix
from cellsieve.functions.batch_words import (
    list_lengths,
    owners,
    lookup_indices,
    split_by_sizes,
    split_words,
)
from cellsieve.functions.text import words
from cellsieve.functions.udfs import batch_udf
from cellsieve.functions.vectors import vector_literal
from cellsieve.operators.skew import (
    fits_broadcast,
    sample_keys,
    skew_join,
    sample_for_skew,
)


class Lookup:
    """A two-column lookup table that maps unique keys to values.

    A table within the broadcast limit is broadcast and applied to Arrow batches without a shuffle.
    For a larger table, the input is exploded, joined and regrouped by ``row_key``. Both strategies
    return the same values. Rows that share a ``row_key`` must be exact duplicates; the join
    strategy deduplicates them.
    """

    def __init__(self, table: DataFrame):
        self._table = table.toDF("_key", "_value")
        self._list_type = (
            f"array<{self._table.schema['_value'].dataType.simpleString()}>"
        )
        #: Broadcast of (keys, key index, values), or None if the table is too large.
        self.shared: Broadcast[tuple[pa.Array, pd.Index, pa.Array]] | None = None
        if fits_broadcast(self._table):
            keys, values = (
                column.combine_chunks() for column in self._table.toArrow().columns
            )
            index = pd.Index(keys.to_numpy(zero_copy_only=False))
            self.shared = table.sparkSession.sparkContext.broadcast(
                (keys, index, values)
            )

    @property
    def in_place(self) -> bool:
        """Whether the table is broadcast, so lookups need no shuffle and support streaming."""
        return self.shared is not None

    def entries(self, keys: Sequence[str]) -> dict[str, Any]:
        """Return the values for a small set of keys, omitting keys that are not found."""
        if not self.in_place:
            return dict(self._table.where(F.col("_key").isin(*keys)).collect())
        _, index, values = self.shared.value
        return {key: values[index.get_loc(key)].as_py() for key in keys if key in index}

    def with_values(
        self, df: DataFrame, row_key: Sequence[str], output_col: str, items: Column
    ) -> DataFrame:
        """Add the lookup value of each array element, in order, with null for unmatched ones."""
        if not self.in_place:
            return self._joined(df, row_key, output_col, items)
        broadcast = self.shared

        def lookup_items(lists: pa.Array) -> pa.Array:
            return _lookup_values(lists, *broadcast.value)

        return df.withColumn(
            output_col, batch_udf(lookup_items, self._list_type)(items)
        )

    def with_word_values(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        output_col: str,
        **word_options: Any,
    ) -> DataFrame:
        """Add the lookup value of each word in ``text``, in order, with null for unknown words.

        ``word_options`` takes the same options as :func:`cellsieve.functions.text.words`.
        """
        if not self.in_place:
            return self._joined(df, row_key, output_col, words("text", **word_options))
        broadcast = self.shared

        def lookup_words(texts: pa.Array) -> pa.Array:
            return _lookup_values(split_words(texts, **word_options), *broadcast.value)

        return df.withColumn(
            output_col, batch_udf(lookup_words, self._list_type)("text")
        )

    def with_word_sums(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        output_col: str,
        default: Sequence[float],
        **word_options: Any,
    ) -> DataFrame:
        """Add the sum of the word vectors in ``text``, using ``default`` for unknown words.

        Vectors are summed in word order, so identical texts produce identical sums.
        """
        if not self.in_place:
            vector_sum = F.aggregate(
                output_col,
                vector_literal([0] * len(default)),
                lambda acc, vector: F.zip_with(
                    acc, F.coalesce(vector, vector_literal(default)), lambda a, b: a + b
                ),
            )
            vectors_df = self.with_word_values(df, row_key, output_col, **word_options)
            return vectors_df.withColumn(output_col, vector_sum)
        broadcast = self.shared

        def sum_word_vectors(texts: pa.Array) -> pa.Array:
            return _sum_lookup_values(
                split_words(texts, **word_options), *broadcast.value, default
            )

        return df.withColumn(
            output_col, batch_udf(sum_word_vectors, "array<double>")("text")
        )

    def _joined(
        self, df: DataFrame, row_key: Sequence[str], output_col: str, items: Column
    ) -> DataFrame:
        exploded_items = F.posexplode_outer(items).alias("_position", "_key")
        # Attach the original columns to the first element only, so they are not shuffled repeatedly.
        exploded_df = df.select("*", exploded_items).select(
            *row_key,
            "_position",
            "_key",
            F.when(F.expr("coalesce(_position, 0) = 0"), F.struct(*df.columns)).alias(
                "_row"
            ),
        )
        key_sample = sample_keys(sample_for_skew(df).select(exploded_items), ["_key"])
        indexed_value = F.expr("nvl2(_position, struct(_position, _value), NULL)")
        regrouped_df = (
            skew_join(exploded_df, self._table, ["_key"], "left", key_sample)
            .groupBy(*row_key)
            .agg(
                F.first("_row", True).alias("_row"),
                F.collect_set(indexed_value).alias("_found"),
            )
        )
        return regrouped_df.selectExpr(
            "_row.*", f"sort_array(_found)._value AS {output_col}"
        )


def _lookup_values(
    lists: pa.ListArray, keys: pa.Array, index: pd.Index, values: pa.Array
) -> pa.ListArray:
    positions = lookup_indices(keys, index, lists.flatten())
    return split_by_sizes(
        values.take(pa.array(positions, mask=positions < 0)), list_lengths(lists)
    )


def _sum_lookup_values(
    lists: pa.ListArray,
    keys: pa.Array,
    index: pd.Index,
    values: pa.Array,
    default: Sequence[float],
) -> pa.ListArray:
    positions = lookup_indices(keys, index, lists.flatten())
    parent_indices = owners(lists)
    # Zero-copy view of the broadcast table; only the rows this batch needs are copied.
    matrix = (
        to_matrix(values, len(default)) if len(values) else np.zeros((1, len(default)))
    )
    sums = [
        np.bincount(
            parent_indices,
            np.where(positions < 0, fill, matrix[positions, i]),
            len(lists),
        )
        for i, fill in enumerate(default)
    ]
    return to_list_array(np.column_stack(sums).astype(float))
