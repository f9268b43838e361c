"""Multi-pattern glob matching with a multiword Shift-And automaton.

Each pattern uses one start bit plus one bit per token, and all patterns are packed consecutively
into 64-bit words. A set bit means the input so far matches the pattern up to that position. Each
input character shifts the state by one bit and masks out the tokens that do not match. A star uses
no bit: it is a self-loop on the preceding bit (Baeza-Yates and Gonnet, 1992; Navarro and Raffinot,
2002).
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cellsieve.llm.batches import sizes_to_offsets

GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
# The masks are sent to every task. Texts are matched in batches whose states fit in the CPU cache.
MAX_MASK_BYTES = 256 * 2**20
STATE_WORDS = 2**16
# Up to this many texts and total state words, vectorized operations are dominated by overhead.
FEW_TEXTS, FEW_WORDS = 8, 512


class GlobAutomaton:
    r"""Automaton that matches entire texts against a list of glob patterns.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**``
    matches any sequence, including ``/``, and ``\`` escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        # Characters that appear in no pattern map to class 0.
        alphabet = {c: n for n, c in enumerate(sorted({"/", *"".join(patterns)}), 1)}
        self._classes = np.zeros(max(map(ord, alphabet)) + 2, np.int32)
        self._classes[list(map(ord, alphabet))] = list(alphabet.values())
        shape = len(alphabet) + 1, (sum(map(len, patterns)) + len(patterns)) // 64 + 1
        if 16 * shape[0] * shape[1] > MAX_MASK_BYTES:
            raise ValueError(
                "Too many patterns for one automaton; apply them in several lists"
            )

        self._advance, self._stay = np.zeros((2, *shape), np.uint64)
        self._start = np.zeros(shape[1], np.uint64)
        end_bits = []
        bit = -1
        not_slash = np.arange(shape[0]) != alphabet["/"]
        wildcards = {"**": slice(None), "*": not_slash, "?": not_slash}
        for pattern in patterns:
            bit += 1
            self._start[bit // 64] |= np.uint64(1 << bit % 64)
            for token in GLOB_TOKEN_PATTERN.findall(pattern):
                bit += token[0] != "*"
                masks = self._stay if token[0] == "*" else self._advance
                matching_classes = wildcards.get(token, alphabet[token[-1]])
                masks[matching_classes, bit // 64] |= np.uint64(1 << bit % 64)
            end_bits.append(bit)
        self._ends = np.array(end_bits, np.uint64)

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none matches."""
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
        classes = self._classes.take(code_points, mode="clip")
        sizes = np.array(list(map(len, strings)), int)
        starts = sizes_to_offsets(sizes)
        longest_first = np.argsort(-sizes)
        pattern_ids = np.zeros(len(sizes), np.int32)
        batch_size = STATE_WORDS // len(self._start) + 1
        for offset in range(0, len(sizes), batch_size):
            rows = longest_first[offset : offset + batch_size]
            states = self._run(classes, starts[rows], sizes[rows])
            matched = states[:, self._ends // 64] >> self._ends % 64 & 1 == 1
            pattern_ids[rows] = np.column_stack(
                [matched, np.ones(len(rows), bool)]
            ).argmax(axis=1)
        return pa.array(pattern_ids, mask=pattern_ids == len(self._ends))

    def _run(
        self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the final state of each text. Texts must be sorted by descending length.

        Matching is vectorized until only the longest few remain, which are finished individually.
        """
        states = np.tile(self._start, (len(sizes), 1))
        n_steps = sizes[min(FEW_TEXTS, FEW_WORDS // len(self._start)) :].max(initial=0)
        for pos, n_active in enumerate(np.searchsorted(-sizes, -np.arange(n_steps))):
            state = states[:n_active]
            class_ids = classes[starts[:n_active] + pos]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (
                shifted & self._advance[class_ids] | state & self._stay[class_ids]
            )
        for row in np.flatnonzero(sizes > n_steps):
            states[row] = self._finish(
                states[row], classes[starts[row] :][n_steps : sizes[row]]
            )
        return states

    def _finish(self, state_words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Consume the rest of one text, with its state words packed into a single integer."""
        masks = {
            class_id: (
                _words_to_int(self._advance[class_id]),
                _words_to_int(self._stay[class_id]),
            )
            for class_id in np.unique(classes).tolist()
        }
        state = _words_to_int(state_words)
        for advance_mask, loop_mask in map(masks.get, classes.tolist()):
            state = state << 1 & advance_mask | state & loop_mask
        return np.frombuffer(state.to_bytes(state_words.nbytes, "little"), "<u8")


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")
