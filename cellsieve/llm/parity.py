"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle is XORed into one sketch bucket, chosen by its hash. Shared shingles cancel out, so the
Hamming distance between two sketches (the number of differing buckets) is at most the size of the
sets' symmetric difference. Sketches come in two granularities:

* 64-bit *blocks* as buckets. If there are more blocks than linked sets can differ in, the
  pigeonhole principle guarantees that some blocks are equal. These serve as join keys.
* Many single *bits* as buckets. Their distance closely approximates the symmetric difference, and
  prunes most candidates before the sets are compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cellsieve.llm.batches import (
    STEP,
    sizes_to_offsets,
    mix_hashes,
    tokenize_whitespace,
    hash_strings,
    hash_windows,
)

# Band b holds the sets whose size has bit length b. A join key encodes its band in its low bits.
BANDS = 32
BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of ``words``-word shingles. Texts that meet ``threshold`` are linked."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes. A text with too few words is one shingle."""
        tokens = tokenize_whitespace(texts)
        hashes = hash_strings(tokens.distinct)[tokens.codes]
        windows = hash_windows(hashes, self.words)
        sets = []
        for start, end in pairwise(tokens.bounds.tolist()):
            if end - start < self.words:
                sets.append(hash_windows(hashes[start:end], max(end - start, 1)))
            else:
                shingles = np.sort(windows[start : end - self.words + 1])
                sets.append(
                    shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
                )
        return sets

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference of two linked sets, given the size of either."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def spare_keys(self, band: int) -> int:
        """Return the guaranteed number of join keys shared by linked sets in a band, minus one."""
        return self.most_differences(2**band) // 4 + 3

    def join_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return join keys for every band that could hold a linked set of equal or smaller size."""
        if len(shingles) == 0:
            return np.empty(0, np.int64)
        min_band = math.ceil(len(shingles) * self.threshold).bit_length()
        bands = range(min_band, len(shingles).bit_length() + 1)
        return np.concatenate([self._band_keys(shingles, band) for band in bands]).view(
            np.int64
        )

    def _band_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        min_shared = self.spare_keys(band) + 1
        n_blocks = (self.most_differences(2**band) + min_shared) * 9 // 8
        # The high bits select the block, so each block's shingles are contiguous in the sorted set.
        block_sizes = np.bincount(
            ((shingles >> 32) * n_blocks >> 32).view(np.int64), minlength=n_blocks
        )
        prefix_xors = np.bitwise_xor.accumulate(
            np.concatenate([[np.uint64(0)], shingles])
        )
        boundary_xors = prefix_xors[sizes_to_offsets(block_sizes)]
        parities = boundary_xors[1:] ^ boundary_xors[:-1]
        keys = (
            mix_hashes(parities + np.arange(n_blocks, dtype=np.uint64) * STEP) * BANDS
            + band
        )
        # Prefix filtering: all sets sort their blocks the same way, largest first. Only differing
        # blocks can precede the first common blocks of linked sets, so later ones are not needed.
        prefix_length = self.most_differences(min(len(shingles), 2**band)) + min_shared
        return keys[np.argsort(-block_sizes, kind="stable")[:prefix_length]]

    def merge_labels(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Assign linked sets their minimum label. Sets that share a label are not compared."""
        labels = labels.copy()
        for i, j in self._candidates(sets, labels):
            if labels[j] != labels[i] and jaccard(sets[i], sets[j]) >= self.threshold:
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
        return labels

    def linked_pairs(
        self, sets: list[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and similarity of each pair of linked sets with different labels."""
        for i, j in self._candidates(sets, labels):
            if (similarity := jaccard(sets[i], sets[j])) >= self.threshold:
                yield i, j, float(similarity)

    def _candidates(
        self, sets: list[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that pass the bit sketch filter and whose current labels differ."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.array(list(map(len, sets)))
        sketches = bit_sketches(sets)
        for i in range(len(sets) - 1):
            others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            distances = np.bitwise_count(sketches[others] ^ sketches[i]).sum(
                axis=1, dtype=int
            )
            max_distances = (
                (sizes[others] + sizes[i])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            yield from ((i, j) for j in others[distances <= max_distances].tolist())


def jaccard(left: np.ndarray, right: np.ndarray) -> Fraction:
    """Return the exact Jaccard similarity of two sets, or 0 if both are empty."""
    n_common = len(np.intersect1d(left, right, assume_unique=True))
    return Fraction(n_common, max(len(left) + len(right) - n_common, 1))


def bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, built by toggling one bit per shingle."""
    width = max(map(len, sets)) * BITS_PER_SHINGLE // 64 + 1
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    word_indices = rows * width + ((shingles >> 6) % width).view(np.int64)
    sketches = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), width)
