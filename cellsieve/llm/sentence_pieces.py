"""SentencePiece encoding and decoding for BPE models with byte fallback.

Pieces never span a word and the following space, so each distinct word in a batch is encoded once
and its ids are reused for every occurrence. Each batch is validated against the sentencepiece
library: all distinct words, plus a sample of full texts. Rows are processed without a shuffle, and
only the model file is broadcast.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellsieve.functions.batch_words import list_lengths, split_by_sizes
from cellsieve.llm.batches import (
    sizes_to_offsets,
    from_utf8_bytes,
    configure_arrow_batch_size,
    iter_text_slices,
    to_utf8_bytes,
)
from cellsieve.llm.piece_merges import NO_SYMBOL, MergeRule
from cellsieve.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20
SPACE_MARK = "▁"
# Larger slices benefit more from word deduplication, but use more memory.
SLICE_BYTES = 2 * 2**20
CHECK_EVERY = 32
WORDS_PER_CHECKED_LINE = 32


class Codec:
    """Vectorized SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in all_ids]
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self._is_control = np.array([processor.is_control(i) for i in all_ids])
        reserved_ids = {
            processor.unk_id(),
            *self._byte_ids,
            *np.flatnonzero(self._is_control),
        }
        vocab = {piece: i for i, piece in enumerate(pieces) if i not in reserved_ids}
        if processor.unk_id() in self._byte_ids or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                "The model needs byte fallback, and pieces that stay within a word"
            )

        self._rule = MergeRule(
            vocab, np.array([processor.get_score(i) for i in all_ids])
        )
        self._character_ids = np.full(0x110000, NO_SYMBOL, np.int32)
        characters = [piece for piece in vocab if len(piece) == 1]
        self._character_ids[list(map(ord, characters))] = [vocab[c] for c in characters]

        surfaces = [piece.encode() for piece in pieces]
        initial_surfaces = [surface.removeprefix(b" ") for surface in surfaces]
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = initial_surfaces[i] = bytes([byte])
        unk_id = processor.unk_id()
        surfaces[unk_id] = initial_surfaces[unk_id] = processor.decode(
            [unk_id]
        ).encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array, check_every: int) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        data, offsets = to_utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 32)
        offsets = offsets + sizes_to_offsets(non_empty)

        # A word is a run of spaces followed by a run of non-space characters.
        is_space = data == 32
        is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_utf8_bytes(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids_by_word.offsets.take(word_offsets.searchsorted(offsets))
        ids = pa.ListArray.from_arrays(token_offsets, ids_by_word.values)
        self._check_ids(texts[::check_every].to_pylist(), ids[::check_every])
        return ids

    def decode(self, ids: pa.ListArray, check_every: int) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_control)
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < vocab_size:
            raise ValueError(f"Token ids must be from 0 to {vocab_size - 1}")
        offsets = sizes_to_offsets(list_lengths(ids))
        control_indices = np.flatnonzero(self._is_control[flat_ids])
        flat_ids = np.delete(flat_ids, control_indices)
        offsets = offsets - control_indices.searchsorted(offsets)
        flat_ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = to_utf8_bytes(self._surfaces.take(flat_ids))
        texts = _decode_utf8(
            from_utf8_bytes(data, piece_offsets[offsets]).view(pa.large_binary())
        )
        expected = [
            self._library.decode(row) if row else ""
            for row in ids[::check_every].tolist()
        ]
        if expected != texts[::check_every].to_pylist():
            raise ValueError(
                "Decoded texts differ from those of the sentencepiece library"
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        is_fallback = char_ids == NO_SYMBOL
        symbols = np.where(is_fallback, self._byte_ids[data], char_ids)[
            is_lead_byte | is_fallback
        ]
        offsets = sizes_to_offsets(is_lead_byte | is_fallback)[offsets]
        merged = self._rule.apply(symbols, offsets)
        is_token = merged != NO_SYMBOL
        ids = split_by_sizes(
            pa.array(merged[is_token], pa.int32()),
            np.diff(sizes_to_offsets(is_token)[offsets]),
        )

        # Exclude trailing spaces from validation: once concatenated, they would join the next word.
        non_blank = pc.invert(pc.ends_with(words, " "))
        data, offsets = to_utf8_bytes(words.filter(non_blank))
        lines = from_utf8_bytes(
            data, np.append(offsets[:-1:WORDS_PER_CHECKED_LINE], offsets[-1])
        )
        self._check_ids([line[1:] for line in lines.to_pylist()], ids.filter(non_blank))
        return ids

    def _check_ids(self, texts: list[str], ids: pa.ListArray) -> None:
        expected = chain.from_iterable(self._library.encode(texts, num_threads=1))
        if not np.array_equal(
            np.fromiter(expected, np.int32), ids.flatten().to_numpy()
        ):
            raise ValueError(
                "Token ids differ from those of the sentencepiece library; "
                "only BPE models that leave the text unnormalised are supported"
            )


def load_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model from any file system, defaulting to the local model in ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    if files.get_size_bytes(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return files.read_bytes(spark, path)


def encode(docs: DataFrame, model: bytes, check_every: int = CHECK_EVERY) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text``, without BOS or EOS tokens.

    Null or empty texts produce an empty list. All rows and other columns are preserved. One in
    every ``check_every`` texts is validated in full; a mismatch fails the job.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts, check_every)]

    return _with_columns(docs, model, "text", {"token_ids": "array<int>"}, encode_batch)


def decode(df: DataFrame, model: bytes, check_every: int = CHECK_EVERY) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``.

    Null lists are treated as empty. Control tokens are skipped, and each invalid UTF-8 byte is
    replaced with U+FFFD. A null or out-of-vocabulary id fails the job.
    """

    def decode_batch(codec: Codec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids.fill_null([]), check_every)]

    return _with_columns(df, model, "token_ids", {"decoded": "string"}, decode_batch)


def round_trip(
    docs: DataFrame, model: bytes, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, without serializing ids in between."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts, check_every)
        return [ids, codec.decode(ids, check_every)]

    output_types = {"token_ids": "array<int>", "decoded": "string"}
    return _with_columns(docs, model, "text", output_types, round_trip_batch)


def _with_columns(
    df: DataFrame,
    model: bytes,
    input_col: str,
    output_types: dict[str, str],
    transform: Callable[[Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Compute the columns in ``output_types`` from ``input_col``, using one codec per task."""
    configure_arrow_batch_size(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    padded = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
    )
    # Temporarily rename columns by position to support arbitrary column names.
    renamed = padded.toDF(*(f"_{index}" for index in range(len(padded.columns))))
    input_index, *output_indices = map(
        [name.lower() for name in padded.columns].index, [input_col, *output_types]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(broadcast_model.value)
        for batch in batches:
            slices = (
                iter_text_slices(batch[input_index], SLICE_BYTES)
                if input_col == "text"
                else [slice(None)]
            )
            for row_slice in slices:
                columns = batch[row_slice].columns
                for index, values in zip(
                    output_indices, transform(codec, columns[input_index])
                ):
                    columns[index] = values.cast(columns[index].type)
                yield pa.record_batch(columns, batch.schema)

    return renamed.mapInArrow(process_batches, renamed.schema).toDF(*padded.columns)


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        return pa.array(
            [
                b.decode(errors="surrogateescape").translate(replacements)
                for b in raw.tolist()
            ]
        )
