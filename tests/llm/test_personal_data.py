"""Test the PII parsers against reference regexes. All addresses and numbers are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_random_texts,
    make_text_batch,
)
from tickerloom.llm.personal_data import (
    BASIC_PII_TYPES,
    find_personal_data,
    find_pii_spans,
)
from tickerloom.llm.spans import replace_spans


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(extract_digits(str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_basic_pii_types_match_reference_regexes():
    parts = [
        *"@@..  -+()_é😀\n٣",
        "A.b",
        "x@y",
        "1.2.",
        "0",
        "255",
        "256",
        "0007",
        "+44 ",
        "4242",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *generate_random_texts(parts, 30_000, 24),
        *generate_random_texts(parts[-8:], 5000, 9),
    ]
    detected_kinds = set()
    for text, spans in zip(texts, find_pii_spans(make_text_batch(texts))):
        assert [
            span for span in spans if span[0] in BASIC_PII_TYPES
        ] == brute_force_pii_spans(text), text
        detected_kinds.update(span[0] for span in spans)
    assert detected_kinds == set(BASIC_PII_TYPES)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "write to ann [at] example [dot] org.",
            "spelled_email",
            "ann [at] example [dot] org",
        ),
        ("see ftp://ann:letmein@host/x", "login", "ann:letmein"),
        ("from 2001:DB8::8a2e:370 today", "ipv6", "2001:DB8::8a2e:370"),
        ("Phone no.: (555) 010-9999.", "local_phone", "(555) 010-9999"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 please",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("my SSN is 123-45-6789", "ssn", "123-45-6789"),
        ("Account number: 0012-3456-78.", "account", "0012-3456-78"),
        ("at 12 Old Mill Road, upstairs", "address", "12 Old Mill Road"),
    ],
)
def test_detects_additional_pii_types_from_context(text, kind, value):
    (spans,) = find_pii_spans(make_text_batch([text]))
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in spans
    ] == [(kind, value)]


def test_no_false_positives_on_pii_lookalikes():
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 33",
        "ssn 000-45-6789",
        "the hotel 5550109999 and accounting 12345678",
        "at 12:30:45, call std::vector::add",
        "https://example.org/a and the long road",
        "version 1.2.3 or 1.2.3.256",
    ]
    assert find_pii_spans(make_text_batch(texts)) == [[]] * len(texts)


def test_scans_long_repetitive_text_fully_in_linear_time():
    text = "".join(
        part * 50_000 + "\n" for part in ("1", "1.", "a@", "a:", "+1", "tel ", "://")
    )
    (spans,) = find_pii_spans(make_text_batch([f"{text}ann@example.org"]))
    assert spans[-1] == ("email", len(text), len(text) + 15)


def test_masking_merges_overlapping_spans(spark):
    detected = find_personal_data(
        make_documents(spark, ["é😀 x@10.0.0.1 and 4242 4242 4242 4242", None])
    )
    masked = detected.withColumn("text", replace_spans(col("text"), col("spans"), "#"))
    assert collect_sorted_by_id(masked, "text") == [("é😀 # and #",), (None,)]
