"""Text templates: word sequences with numbers, names and units replaced by typed placeholders.

Gendered pronouns are also placeholders, since they change with the name they refer to.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellsieve.functions.batch_words import split_by_sizes
from cellsieve.llm.batches import (
    STEP,
    dictionary_encode_words,
    mix_hashes,
    hash_strings,
    hash_windows,
)

WORD, PRONOUN, NUMBER, NAME, UNIT = range(5)
# A window with fewer ordinary words would match unrelated texts, so it must match literally,
# unless the entire item containing it matches.
MIN_ORDINARY_WORDS = 4

PUNCTUATION = "".join(set(string.punctuation) - set("$%")) + "¡¿«»‘’“”„…–—"
# English number words.
NUMBER_WORD_PATTERN = (
    "(zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|"
    "fifteen|sixteen|seventeen|eighteen|nineteen|twenty|thirty|forty|fifty|sixty|seventy|eighty|"
    "ninety|hundred|thousand|million|billion|dozen)"
)
NUMBER_PATTERN = rf"^([0-9][0-9.,:/]*|{NUMBER_WORD_PATTERN}(-{NUMBER_WORD_PATTERN})*)$"
# Units of length, mass, volume, time, speed, money and proportion, without a plural s.
UNITS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inche foot feet ft yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l milliliter liter litre gallon pint
    cup second sec minute min hour h day week month year mph km/h $ € £ ¥ dollar euro cent yen %
    percent degree °c °f
""".split()
# Irregular unit plurals after stemming, and their singular forms.
PLURALS = ["feet", "inche"]
SINGULARS = ["foot", "inch"]
# Gendered English third-person singular pronouns.
PRONOUNS = "he him his himself she her hers herself".split()
# Common English sentence starters, which are not treated as names even when capitalized.
SENTENCE_STARTERS = """
    a after an and are as at be before but by calculate can compute do does each every find for from
    given he her his how i if in is it its let of on she so solve suppose that the their then there
    these they this to was we what when where which while who why with you
""".split()


class Windows(NamedTuple):
    """Windows of ``width`` words, each with its start index, template hash and literal hash."""

    width: int
    starts: np.ndarray
    hashes: np.ndarray
    literal: np.ndarray

    def where(self, mask: np.ndarray) -> "Windows":
        return Windows(
            self.width, self.starts[mask], self.hashes[mask], self.literal[mask]
        )


class Template(NamedTuple):
    """The flattened words of a batch of texts, with one array entry per word."""

    owners: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    #: The normalized slot value for each code: lowercased, without a plural or possessive s.
    values: pa.Array

    def shapes(self, width: int) -> np.ndarray:
        """Hash each sliding window with placeholders substituted for their values."""
        return hash_windows(
            np.where(self.kinds == WORD, self.hashes, self.kinds), width
        )

    def telling(self, width: int) -> np.ndarray:
        """Return a mask of the windows with at least ``MIN_ORDINARY_WORDS`` ordinary words."""
        prefix_sums = np.append(
            np.int32(0), np.cumsum(self.kinds <= PRONOUN, dtype=np.int32)
        )
        return prefix_sums[width:] - prefix_sums[:-width] >= MIN_ORDINARY_WORDS

    def windows(self, width: int) -> Windows:
        """Return all sliding windows that do not cross a text boundary."""
        literal_hashes = hash_windows(self.hashes, width)
        hashes = np.where(self.telling(width), self.shapes(width), literal_hashes)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return Windows(width, starts, hashes[starts], literal_hashes[starts])

    def wholes(self, starts: np.ndarray, width: int) -> Windows:
        """Hash windows as whole items, literally only if all their words are numbers or names."""
        starts = starts[starts + width <= len(self.owners)]
        starts = starts[self.owners[starts] == self.owners[starts + width - 1]]
        template_hashes = literal_hashes = np.zeros(len(starts), np.uint64)
        is_distinctive = np.zeros(len(starts), bool)
        for offset in range(width if len(starts) else 0):
            kinds = self.kinds[starts + offset]
            hashes = self.hashes[starts + offset]
            template_hashes = template_hashes * STEP + np.where(
                kinds == WORD, hashes, kinds
            )
            literal_hashes = literal_hashes * STEP + hashes
            is_distinctive |= (kinds != NUMBER) & (kinds != NAME)
        hashes = mix_hashes(np.where(is_distinctive, template_hashes, literal_hashes))
        return Windows(width, starts, hashes, mix_hashes(literal_hashes))

    def slots(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the names and units of each window, in order."""
        indices = starts[:, None] + np.arange(width)
        is_slot = self.kinds[indices] >= NAME
        return split_by_sizes(
            self.values.take(self.codes[indices[is_slot]]), is_slot.sum(axis=1)
        )


def build_templates(texts: pa.Array) -> list[Template]:
    """Build two templates: one treating capitalized words as names, and one case-insensitive.

    The second matches copies with different casing. Punctuation around words is ignored, and
    consecutive names are collapsed into one.
    """
    spaced_texts = pc.replace_substring_regex(
        texts, r"([0-9])([A-Za-z%€°])|([$€£¥])([0-9])", r"\1\3 \2\4"
    )
    words = dictionary_encode_words(pc.utf8_split_whitespace(spaced_texts))
    trimmed = pc.utf8_trim(words.distinct, PUNCTUATION)
    lowered = pc.utf8_lower(trimmed)
    stems = pc.utf8_rtrim(lowered, "s'’")
    singulars = pa.array(SINGULARS, stems.type).take(
        pc.index_in(stems, pa.array(PLURALS))
    )
    values = pc.coalesce(singulars, stems)

    def to_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)

    uncased_kinds = np.zeros(len(trimmed), np.uint8)
    uncased_kinds[to_mask(pc.is_in(lowered, pa.array(PRONOUNS)))] = PRONOUN
    uncased_kinds[to_mask(pc.is_in(values, pa.array(UNITS)))] = UNIT
    uncased_kinds[to_mask(pc.match_substring_regex(lowered, NUMBER_PATTERN))] = NUMBER
    is_name = to_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(trimmed, 0, 1))) & (
        uncased_kinds == WORD
    )
    cased_kinds = np.where(
        is_name & ~to_mask(pc.is_in(lowered, pa.array(SENTENCE_STARTERS))),
        NAME,
        uncased_kinds,
    )

    non_empty = to_mask(pc.not_equal(trimmed, ""))[words.codes]
    codes = words.codes[non_empty]
    text_indices = words.owners[non_empty]
    hashes = hash_strings(lowered)
    templates = []
    for kinds in (cased_kinds[codes], uncased_kinds[codes]):
        mask = np.ones(len(codes), bool)
        mask[1:] = (
            (kinds[1:] != NAME)
            | (kinds[:-1] != NAME)
            | (text_indices[1:] != text_indices[:-1])
        )
        filtered_codes = codes[mask]
        templates.append(
            Template(
                text_indices[mask],
                kinds[mask],
                hashes[filtered_codes],
                filtered_codes,
                values,
            )
        )
    return templates
