"""PII detection and redaction using native column expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower their scores. The patterns are possessive and start only where a match
can begin, so that long or repetitive input cannot cause backtracking or a stack overflow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.llm.columns import let, exclusive_prefix_sums, text_or_empty, total

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``needs`` is a prefilter: every match contains one of its items, so other texts are skipped.
    ``supporting`` and ``doubting`` are regex alternations of lowercase context words that raise
    and lower the score, respectively, when found within ``CONTEXT_CHARS`` of a span.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "order|invoice|serial|tracking|isbn|sku"
    needs: Sequence[str] = "0123456789"


def passes_luhn_check(digits: Column) -> Column:
    """Validate the Luhn checksum (ISO/IEC 7812) of a string of digits."""

    def weight_digit(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97_check(iban: Column) -> Column:
    """Validate the checksum (ISO 7064) of an IBAN without spaces.

    With the first four characters moved to the end, the value modulo 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ipv4(span: Column) -> Column:
    return span.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}+\z")


def _is_ipv6(span: Column) -> Column:
    """Check that an address has eight groups, or fewer with exactly one ``::`` (RFC 4291)."""
    n_groups = F.size(F.split(span, ":+"))
    n_double_colons = F.regexp_count(span, F.lit("::"))
    return n_double_colons == (n_groups < 8).cast("int")


def _is_card(span: Column) -> Column:
    return let(
        _extract_digits(span),
        lambda d: F.when(F.length(d).between(13, 19), passes_luhn_check(d)),
    )


def _is_phone(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


def _is_iban(span: Column) -> Column:
    iban = F.replace(span, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97_check(iban)


def _is_ssn(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000")


def _is_routing_number(span: Column) -> Column:
    weights = F.lit([3, 7, 1])
    terms = F.transform(
        F.split(span, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
    )
    return total(terms) % 10 == 0


def _always_valid(_: Column) -> Column:
    return F.lit(True)


PHONE_CONTEXT_WORDS = (
    "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call"
)
CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta"
IP_CONTEXT_WORDS = "ip|ipv4|ipv6|address|host|server|client"
# Sixteen digits grouped 4-4-4-4, or fifteen grouped 4-6-5.
CARD_TAIL_PATTERN = "[0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
# IBAN lengths that are multiples of four, with their countries (ISO 13616). These have no short
# final group, so only the length separates them from a following uppercase word or number.
EVEN_IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
EVEN_IBAN_ACCOUNT_PATTERN = "|".join(
    rf"(?<=(?:{countries})..)(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in EVEN_IBAN_LENGTHS.items()
)
# Variants are redacted with the same tag as their base kind.
VARIANT_PREFIX = "^(?:adjoined|local)_"
# All but the last three score high enough to be reported even with negative context. The last three
# are prone to false positives, so they are reported only with supporting context.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        "e-?mail|contact|courriel|correo|kontakt",
        "placeholder|sample",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4,
        0.75,
        IP_CONTEXT_WORDS,
        "version|release|section|chapter|build",
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, CARD_CONTEXT_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    # The two patterns above greedily consume an adjacent number, such as an expiry date.
    Recognizer(
        "adjoined_card",
        rf"[2-6](?<![0-9].)(?:(?<=[0-9][ -].){CARD_TAIL_PATTERN}(?![0-9])"
        rf"|{CARD_TAIL_PATTERN}(?=[ -][0-9]))",
        _is_card,
        0.7,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?=[ ().-]++[0-9])",
        _always_valid,
        0.7,
        PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{EVEN_IBAN_ACCOUNT_PATTERN}"
        r"|(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Global, unique local and link-local addresses; other prefixes would match code like add::face.
    Recognizer(
        "ipv6",
        r"(?i)(?=[23f])(?<!\w|::|\b[0-9a-f]{1,4}:)(?:[23][0-9a-f]{2}|f[cd][0-9a-f]|fe[89ab])"
        r"[0-9a-f](?:::?[0-9a-f]{1,4}){1,7}+(?!\w|:[\w:]|\.[0-9])",
        _is_ipv6,
        0.75,
        IP_CONTEXT_WORDS,
        "fingerprint|checksum",
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        "ssn|social security",
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<!\w.)[0-9]{8}\b",
        _is_routing_number,
        0.3,
        "routing|aba|transit",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _always_valid,
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the kind, start, end and score of each PII span, ordered by recognizer, then start.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of the same kind
    never overlap; those of different kinds may. Matches that fail validation are dropped without a
    retry, and ``min_score`` is inclusive. Null or empty text has no spans.
    """

    def run_recognizers(text_col: Column) -> Column:
        return F.concat(
            *(
                _find_recognizer_spans(text_col, recognizer)
                for recognizer in recognizers
            )
        )

    return F.filter(
        let(text_or_empty(text), run_recognizers),
        lambda span: span["score"] >= min_score,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans with tags like [EMAIL]. Overlapping spans are merged under the first's tag."""

    def build_redacted_text(inputs: Column) -> Column:
        sorted_spans = inputs["ordered"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), encoded), "UTF-32")

        # With starts and ends sorted independently, a gap occurs exactly when start i >= end i-1.
        def render_gap_and_tag(span: Column, i: Column) -> Column:
            kind = F.regexp_replace(span["kind"], VARIANT_PREFIX, "")
            tag = F.format_string("[%s]", F.upper(kind))
            gap = slice_text(ends[i], span["start"])
            return F.when(span["start"] >= ends[i], F.concat(gap, tag))

        suffix = slice_text(F.array_max(ends), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, render_gap_and_tag), suffix)

    # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
    input_struct = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("ordered"),
        F.sort_array(F.array_prepend(spans["end"], 0)).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(input_struct, build_redacted_text)).otherwise(
        text
    )


def with_pii(docs: DataFrame, **options) -> DataFrame:
    """Add or replace the ``pii`` column with the result of :func:`find_spans` on ``text``."""
    return docs.withColumn("pii", find_spans("text", **options))


def redact_pii(docs: DataFrame, **options) -> DataFrame:
    """Redact PII in the ``text`` column. Nulls are preserved, and other columns are unchanged."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", let(find_spans(text, **options), lambda s: redact(text, s))
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's spans, deriving offsets and context from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            n_chars = F.lit(CONTEXT_CHARS)
            context = F.lower(
                F.concat_ws(
                    " ", F.right(gaps[i], n_chars), F.left(gaps[i + 1], n_chars)
                )
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                (start + matches[i]["length"]).alias("end"),
                _score_match(recognizer, context).alias("score"),
            )
            return F.when(matches[i]["confirmed"], span)

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + match["length"]
        )
        return F.array_compact(F.transform(exclusive_prefix_sums(strides), build_span))

    def build_spans_if_any_valid(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.array_contains(matches["confirmed"], True), spans)

    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda m: F.struct(
            F.length(m).alias("length"), recognizer.confirms(m).alias("confirmed")
        ),
    )
    passes_prefilter = F.exists(
        F.lit(list(recognizer.needs)), lambda substr: text.contains(substr)
    )
    spans = F.when(passes_prefilter, let(candidates, build_spans_if_any_valid))
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT * contains_any(recognizer.supporting) - DOUBT * contains_any(
        recognizer.doubting
    )
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
