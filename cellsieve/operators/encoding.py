"""Encode text to token ids and decode it again using a saved vocabulary."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import MAX_TOKENS
from cellsieve.functions.batch_words import truncate_lists, split_words
from cellsieve.functions.text import words
from cellsieve.functions.udfs import batch_udf
from cellsieve.operators.lookup import Lookup

PAD, UNKNOWN, START, END = SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
SUBWORD_PREFIX = "##"
MAX_WORD_LENGTH = 100


def get_special_token_values(token_lookup: Lookup) -> dict:
    """Return the values of the four required special tokens, raising if any are missing."""
    entries = token_lookup.entries(SPECIAL_TOKENS)
    if missing := [token for token in SPECIAL_TOKENS if token not in entries]:
        raise ValueError(f"The tokenizer lacks the special tokens {', '.join(missing)}")
    return entries


class Tokenizer:
    """Encodes a DataFrame's ``text`` column using a (token, token_id) vocabulary.

    ``key`` lists the columns that uniquely identify a row.
    """

    def __init__(self, vocab_df: DataFrame, max_tokens: int = MAX_TOKENS):
        self._vocabulary = vocab_df
        self._ids = Lookup(vocab_df.select("token", "token_id"))
        self.special_ids = get_special_token_values(self._ids)
        self.max_tokens = max_tokens

    def encode(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add word-level ``input_ids`` and ``complete`` (no truncation and no unknown words)."""
        max_length = self.max_tokens - 2
        ids_df = self._ids.with_word_values(df, key, "_ids", max_words=max_length + 1)
        ids_expr = f"transform(slice(_ids, 1, {max_length}), i -> coalesce(i, {self.special_ids[UNKNOWN]}))"
        return ids_df.selectExpr(
            *df.columns,
            f"{self._framed(ids_expr)} AS input_ids",
            f"size(_ids) <= {max_length} AND forall(_ids, i -> i IS NOT NULL) AS complete",
        )

    def encode_subwords(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add WordPiece ``input_ids`` (greedy longest-match-first) and ``unknown_count``."""
        max_length = self.max_tokens - 2
        unk_id = self.special_ids[UNKNOWN]
        broadcast_vocab = self._ids.shared

        def encode_with_broadcast(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, tokens, ids = broadcast_vocab.value
            vocab = dict(zip(tokens, ids.to_numpy().tolist()))
            for texts in batches:
                yield _encode_subword_batch(texts, vocab, unk_id, max_length)

        def encode_with_candidates(
            texts: pa.Array, subwords: pa.Array, ids: pa.Array
        ) -> pa.Array:
            matched_subwords = subwords.flatten().filter(ids.flatten().is_valid())
            vocab = dict(
                zip(matched_subwords.to_pylist(), ids.flatten().drop_null().to_pylist())
            )
            return _encode_subword_batch(texts, vocab, unk_id, max_length)

        if self._ids.in_place:
            encoded_df = df.withColumn(
                "_ids", batch_udf(encode_with_broadcast, "array<bigint>")("text")
            )
        else:
            candidates_df = df.withColumn("_pieces", self._candidate_pieces())
            subword_ids = batch_udf(encode_with_candidates, "array<bigint>")(
                "text", "_pieces", "_ids"
            )
            candidate_ids_df = self._ids.with_values(
                candidates_df, key, "_ids", F.col("_pieces")
            )
            encoded_df = candidate_ids_df.withColumn("_ids", subword_ids)
        return encoded_df.selectExpr(
            *df.columns,
            f"{self._framed('_ids')} AS input_ids",
            f"size(_ids) - size(array_remove(_ids, {unk_id}L)) AS unknown_count",
        )

    def pad(self, encoded_df: DataFrame) -> DataFrame:
        """Pad ``input_ids`` to max_tokens; add token_count, attention_mask and token_type_ids."""
        pad_length = f"{self.max_tokens} - size(input_ids)"
        column_exprs = {
            "token_count": "size(input_ids)",
            "input_ids": f"input_ids || array_repeat({self.special_ids[PAD]}L, {pad_length})",
            "attention_mask": f"array_repeat(1, size(input_ids)) || array_repeat(0, {pad_length})",
            "token_type_ids": f"array_repeat(0, {self.max_tokens})",
        }
        return encoded_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )

    def decode(self, encoded_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``decoded``, the tokens of ``input_ids`` joined with spaces."""
        token_lookup = Lookup(self._vocabulary.select("token_id", "token"))
        tokens_df = token_lookup.with_values(
            encoded_df, key, "decoded", F.col("input_ids")
        )
        return tokens_df.withColumn("decoded", F.array_join("decoded", " ", UNKNOWN))

    def describe(self, text: str) -> dict:
        """Return vocab_size, special_tokens, and the tokens and input_ids for ``text``."""
        single_row_df = self._vocabulary.sparkSession.range(1, numPartitions=1)
        ids = (
            self.encode(single_row_df.withColumn("text", F.lit(text)), ["id"])
            .first()
            .input_ids
        )
        tokens_df = self._vocabulary.where(F.col("token_id").isin(ids)).select(
            "token_id", "token"
        )
        return {
            "vocab_size": self._vocabulary.count(),
            "special_tokens": self.special_ids,
            "tokens": list(map(dict(tokens_df.collect()).get, ids)),
            "input_ids": ids,
        }

    def _framed(self, ids_expr: str) -> str:
        return f"array({self.special_ids[START]}L) || {ids_expr} || array({self.special_ids[END]}L)"

    def _candidate_pieces(self) -> Column:
        """Return the distinct subwords of a text, up to the length of the longest token."""
        max_token_length = self._vocabulary.agg(F.max(F.length("token"))).first()[0]

        def get_subwords_at(word: Column, start: Column) -> Column:
            prefix = F.when(start > 1, SUBWORD_PREFIX).otherwise("")
            lengths = F.sequence(
                F.lit(1), F.least(F.length(word) - start + 1, F.lit(max_token_length))
            )
            return F.transform(
                lengths, lambda length: F.concat(prefix, word.substr(start, length))
            )

        def get_subwords(word: Column) -> Column:
            starts = F.sequence(F.lit(1), F.length(word))
            return F.flatten(
                F.transform(starts, lambda start: get_subwords_at(word, start))
            )

        valid_words = F.filter(
            words("text", distinct=True), lambda w: F.length(w) <= MAX_WORD_LENGTH
        )
        return F.array_distinct(F.flatten(F.transform(valid_words, get_subwords)))


def _encode_subword_batch(
    texts: pa.Array, vocab: Mapping[str, int], unk_id: int, max_length: int
) -> pa.ListArray:
    """Tokenize each distinct word in a batch once, then reassemble the subword ids per text."""
    word_lists = split_words(texts, max_words=max_length)
    dict_encoded = word_lists.flatten().dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    subword_ids = pa.array(
        [_split_into_subwords(word, vocab) or [unk_id] for word in distinct_words],
        pa.list_(pa.int64()),
    )
    ids_per_word = subword_ids.take(dict_encoded.indices)
    ids_per_text = pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )
    return truncate_lists(ids_per_text, max_length)


def _split_into_subwords(word: str, vocab: Mapping[str, int]) -> list[int] | None:
    if len(word) > MAX_WORD_LENGTH:
        return None
    subword_ids, prefix = [], ""
    while word:
        for length in range(len(word), 0, -1):
            if (subword_id := vocab.get(prefix + word[:length])) is not None:
                break
        else:
            return None
        subword_ids.append(subword_id)
        word, prefix = word[length:], SUBWORD_PREFIX
    return subword_ids
