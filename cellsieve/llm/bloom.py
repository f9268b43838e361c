"""A size-bounded blocked Bloom filter for prefiltering 64-bit hashes before an exact join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 2**22
# Offsets of the 6-bit hash fields that each select a bit within one 64-bit filter word.
FILTER_SHIFTS = (58, 52, 46)


def build_bloom_filter(df: DataFrame, column: str, words: int) -> np.ndarray:
    """Build a filter of about ``words`` 64-bit words. Overfilling only adds false positives."""
    num_words = min(2 ** words.bit_length(), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {s}) & 63))" for s in FILTER_SHIFTS
    )
    words_df = df.groupBy(F.expr(f"{column} & {num_words - 1}")).agg(
        F.expr(f"bit_or({mask_sql})")
    )
    indices, values = (array.to_numpy() for array in words_df.toArrow().columns)
    bloom = np.zeros(num_words, np.int64)
    bloom[indices] = values
    return bloom.view(np.uint64)


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned hashes that may be in the filter, with no false negatives."""
    words = bloom[(hashes & (len(bloom) - 1)).view(np.int64)]
    indices = np.flatnonzero(words)
    words = words[indices]
    candidates = hashes[indices]
    all_bits_set = np.uint64(1)
    for shift in FILTER_SHIFTS:
        all_bits_set = all_bits_set & (words >> (candidates >> shift & 63))
    maybe_present = np.zeros(len(hashes), bool)
    maybe_present[indices] = all_bits_set
    return maybe_present
