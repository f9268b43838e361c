"""Vectorized word tokenization over the UTF-8 bytes of an Arrow string batch."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def split_words(
    texts: pa.Array, max_words: int | None = None, distinct: bool = False
) -> pa.ListArray:
    """Tokenize like :func:`cellsieve.functions.text.words`; null texts yield empty lists."""
    # A batch may be a slice of a larger array; concatenating copies it into its own buffers.
    lowered = pc.ascii_lower(
        pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")
    )
    _, offset_buffer, data_buffer = lowered.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64, len(lowered) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])

    is_word_byte = data > ord(" ")
    is_alnum = _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9")
    prev_is_alnum = np.append(False, is_alnum)
    prev_is_alnum[text_offsets] = False
    is_continuation_byte = data & 0xC0 == 0x80
    is_word_start = (
        is_word_byte & ~is_continuation_byte & ~(is_alnum & prev_is_alnum[:-1])
    )

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    word_lists = pa.ListArray.from_arrays(
        np.flatnonzero(is_word_start).searchsorted(text_offsets), words
    )
    if max_words is not None:
        word_lists = truncate_lists(word_lists, max_words)
    return _deduplicate_lists(word_lists) if distinct else word_lists


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of items in each list."""
    return np.diff(lists.offsets.to_numpy())


def owners(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each item in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def split_by_sizes(items: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split the flat ``items`` array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), items
    )


def lookup_indices(keys: pa.Array, key_index: pd.Index, items: pa.Array) -> np.ndarray:
    """Return each item's index in ``keys``, or -1 if it is missing.

    Arrow is faster per item but rehashes the keys on every call. When keys outnumber items, look up
    the distinct items in ``key_index``, which holds the same keys and caches its hash table.
    """
    if len(keys) <= len(items):
        return (
            pc.index_in(items, keys.cast(items.type))
            .fill_null(-1)
            .to_numpy()
            .astype(int)
        )
    encoded = items.dictionary_encode(null_encoding="encode")
    positions = key_index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    return positions[encoded.indices.to_numpy()]


def truncate_lists(lists: pa.ListArray, max_items: int) -> pa.ListArray:
    """Truncate each list to at most ``max_items`` items."""
    sizes = list_lengths(lists)
    if sizes.max(initial=0) <= max_items:
        return lists
    new_sizes = np.minimum(sizes, max_items)
    run_lengths = np.column_stack([new_sizes, sizes - new_sizes]).ravel()
    return split_by_sizes(
        lists.flatten().filter(np.tile([True, False], len(lists)).repeat(run_lengths)),
        new_sizes,
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _deduplicate_lists(lists: pa.ListArray) -> pa.ListArray:
    items = lists.flatten()
    parent_indices = owners(lists)
    codes = items.dictionary_encode().indices.to_numpy()
    is_first = ~pd.Index(parent_indices * len(items) + codes).duplicated()
    return split_by_sizes(
        items.filter(is_first),
        np.bincount(parent_indices[is_first], minlength=len(lists)),
    )
