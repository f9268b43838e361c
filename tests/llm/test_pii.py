"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import ipaddress
import random
import re

from cellsieve.llm import pii, queries
from tests.helpers import get_executed_plan, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


def reference_pii_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda s, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s, d: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s, d: 13 <= len(d) <= 19 and is_luhn_valid(d),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]


def collect_pii_spans(spark, texts) -> list[list]:
    rows = collect_by_id(
        pii.with_pii(create_documents_df(spark, texts, pii="mine")).select(
            "doc_id", "pii"
        )
    )
    return [rows[i].pii for i in range(len(texts))]


def test_main_pii_kinds_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"0125. -+@_()a😀\n",
        "255",
        "256",
        "0000",
        "a@b.c",
        "1.2.3.4",
        CARD,
        "+1 555 0100 22",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"{CARD} 1",
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [
            s[:3] for s in spans if s.kind in queries.COUNTED_PII_KINDS
        ] == reference_pii_spans(text), text


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        f"pay {IBAN} now": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        IBAN.replace("82", "83"): [],
        f"{CARD}": [("card", 0.8)],
        f"{CARD} (Visa)": [("card", 1.0)],
        f"order {CARD}": [("card", 0.6)],
        f"visa{' ' * 41}{CARD} revisable": [("card", 0.8)],
        "4111 1111 1111 1112": [],
        f"{CARD} 12/29": [("adjoined_card", 0.7)],
        f"7000000000000001 {CARD}": [("adjoined_card", 0.7)],
        f"+1 (555) 555-0100 {CARD}": [("adjoined_card", 0.7), ("adjoined_phone", 0.7)],
        "version 1.2.3.4": [("ip", 0.55)],
        "SSN: 219-09-9999": [("ssn", 0.75)],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "routing 123456780": [("routing_number", 0.65)],
        "routing 123456781": [],
        "call (555) 555-0100": [("local_phone", 0.65)],
        "call +1 (555) 555-0100": [("phone", 1.0)],
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_adjacent_words_and_numbers_do_not_prevent_redaction(spark):
    cases = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "AT611904300234573201 2025": "[IBAN] 2025",
        "ES91 2100 0418 4502 0005 1332 EUR 5": "[IBAN] EUR 5",
        "PL61 1090 1014 0000 0712 1981 2874 A": "[IBAN] A",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
        "3782 822463 10005 12/29": "[CARD] 12/29",
        f"{CARD} 12/29": "[CARD] 12/29",
        "call (555) 555-0100": "call [PHONE]",
    }
    rows = pii.redact_pii(create_documents_df(spark, list(cases))).collect()
    assert [row.text for row in rows] == list(cases.values())


def test_ipv6_detection_matches_standard_library(spark):
    def is_ipv6_address(text: str) -> bool:
        try:
            return ipaddress.ip_address(text).version == 6
        except ValueError:
            return False

    rng = random.Random(2)
    groups = [":0", ":db8", ":FF00", ":42", ":a", "::1", ":12345"]
    texts = ["2001" + "".join(rng.choices(groups, k=1 + n % 9)) for n in range(2000)]
    expected = [
        [("ipv6", 0, len(text))] if is_ipv6_address(text) else [] for text in texts
    ]
    assert [
        [span[:3] for span in spans] for spans in collect_pii_spans(spark, texts)
    ] == expected

    text = (
        "host:fe80::1: down at 2025:12:30, [2001:db8::2]:80, feed::add, 1::2001:db8::1"
    )
    redacted = "host:[IPV6]: down at 2025:12:30, [[IPV6]]:80, feed::add, 1::2001:db8::1"
    assert pii.redact_pii(create_documents_df(spark, [text])).first().text == redacted


def test_very_long_and_repetitive_texts(spark):
    repeated_emails = "x@y.z " * 20_000
    texts = ["a" * 10**6 + "@", "1" * 10**6, "1 " * 300_000, "+1" + " " * 10**6]
    spans_per_text = collect_pii_spans(
        spark, [*texts, "a@b" + ".c" * 200_000, repeated_emails]
    )
    assert list(map(len, spans_per_text)) == [0, 0, 0, 0, 1, 20_000]
    assert spans_per_text[-1][-1][:3] == (
        "email",
        len(repeated_emails) - 6,
        len(repeated_emails) - 1,
    )
    assert (
        pii.redact_pii(create_documents_df(spark, [repeated_emails])).first().text
        == "[EMAIL] " * 20_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        None: None,
        "": "",
        "\ufeff😀 a@b.example\ufeff, é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, é [IP]",
        "x10.0.0.1y@b.example!": "[EMAIL]!",
        f"{CARD}+1 555 555 0100": "[CARD][PHONE]",
        "nothing in 2025": "nothing in 2025",
    }
    docs_df = create_documents_df(spark, list(cases), [1, 1, None, 2, 3, 4], pii="mine")
    rows = pii.redact_pii(docs_df).collect()
    assert [row.text for row in rows] == list(cases.values())
    assert {row.pii for row in rows} == {"mine"}
    assert pii.redact_pii(create_documents_df(spark, [])).collect() == []


def test_corpus_pii_report_matches_reference(spark, small_dir):
    result_df = queries.personal_data_report(spark, small_dir)
    rows = collect_by_id(result_df)
    for doc in read_table_rows(small_dir, "documents"):
        spans, row = reference_pii_spans(doc["text"]), rows.pop(doc["doc_id"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.COUNTED_PII_KINDS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(formatted_spans)
    assert not rows and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(result_df)
    )
